-- Graduate employment and salary per district over well-answered surveys.
SELECT i.academie, CAST(count(*) AS BIGINT) AS n_facts, CAST(count(DISTINCT p.id_etab) AS BIGINT) AS n_institutions,
       sum(o.taux_emploi_18m)::DOUBLE / count(o.taux_emploi_18m) AS mean_taux_emploi,
       sum(o.salaire_median)::DOUBLE / count(o.salaire_median) AS mean_salaire
FROM outcome_stats o
JOIN programmes p ON p.id_form = o.id_form
JOIN institutions i ON i.id_etab = p.id_etab
WHERE o.nb_repondants >= 30
GROUP BY 1
