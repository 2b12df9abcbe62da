-- Change of each programme's outcomes from the previous campaign it has answered outcomes for.
SELECT o.id_form, CAST(c.annee AS SMALLINT) AS annee, o.taux_emploi_18m, o.salaire_median,
       CAST(lag(c.annee) OVER w AS SMALLINT) AS prev_annee,
       CAST(o.taux_emploi_18m - lag(o.taux_emploi_18m) OVER w AS DECIMAL(6, 2)) AS delta_taux,
       CAST(o.salaire_median AS BIGINT) - lag(o.salaire_median) OVER w AS delta_salaire
FROM outcome_stats o
JOIN campaigns c ON c.id_campagne = o.id_campagne
WHERE o.nb_repondants >= 5
WINDOW w AS (PARTITION BY o.id_form ORDER BY c.annee)
