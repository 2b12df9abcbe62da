-- Exact interpolated quartiles of the access rate per field, campaign 2023.
SELECT f.libelle AS domaine, CAST(count(*) AS BIGINT) AS n,
       CAST(min(a.taux_acces) AS DOUBLE) AS min,
       quantile_cont(CAST(a.taux_acces AS DOUBLE), 0.25) AS q25,
       quantile_cont(CAST(a.taux_acces AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(a.taux_acces AS DOUBLE), 0.75) AS q75,
       CAST(max(a.taux_acces) AS DOUBLE) AS max
FROM admission_stats a
JOIN programmes p ON p.id_form = a.id_form
JOIN study_fields f ON f.id_domaine = p.id_domaine
JOIN campaigns c ON c.id_campagne = a.id_campagne
WHERE c.annee = 2023 AND a.taux_acces IS NOT NULL
GROUP BY 1
