-- Unrounded mean admitted-student shares per district, campaign 2023.
SELECT i.academie, CAST(count(*) AS BIGINT) AS n_rows,
       sum(a.pct_femmes)::DOUBLE / count(a.pct_femmes) AS mean_pct_femmes,
       sum(a.pct_boursiers)::DOUBLE / count(a.pct_boursiers) AS mean_pct_boursiers,
       sum(a.pct_mention_tb)::DOUBLE / count(a.pct_mention_tb) AS mean_pct_mention_tb,
       CAST(sum(a.nb_admis) AS BIGINT) AS total_admis
FROM admission_stats a
JOIN programmes p ON p.id_form = a.id_form
JOIN institutions i ON i.id_etab = p.id_etab
JOIN campaigns c ON c.id_campagne = a.id_campagne
WHERE c.annee = 2023 AND i.academie IS NOT NULL
GROUP BY 1
