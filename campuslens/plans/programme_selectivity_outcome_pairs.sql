-- Each programme's selectivity beside its outcomes for the same campaign.
SELECT a.id_form, CAST(c.annee AS SMALLINT) AS annee, a.taux_acces, a.nb_voeux,
       o.taux_emploi_18m, o.salaire_median, o.nb_repondants
FROM admission_stats a
JOIN outcome_stats o ON o.id_form = a.id_form AND o.id_campagne = a.id_campagne
JOIN campaigns c ON c.id_campagne = a.id_campagne
WHERE o.nb_repondants >= 5
