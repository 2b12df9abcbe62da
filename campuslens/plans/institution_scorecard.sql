-- Per institution of campaign 2023: programmes, seats, demand, mean access rate, employment.
WITH adm AS (
  SELECT p.id_etab, count(DISTINCT a.id_form) AS n_programmes,
         sum(a.capacite) AS total_capacite, sum(a.nb_voeux) AS total_voeux, sum(a.nb_admis) AS total_admis,
         sum(a.taux_acces)::DOUBLE / count(a.taux_acces) AS mean_taux_acces
  FROM admission_stats a
  JOIN campaigns c ON c.id_campagne = a.id_campagne
  JOIN programmes p ON p.id_form = a.id_form
  WHERE c.annee = 2023
  GROUP BY 1
), outc AS (
  SELECT p.id_etab, count(DISTINCT o.id_form) AS n_outcome_programmes,
         sum(o.taux_emploi_18m)::DOUBLE / count(o.taux_emploi_18m) AS mean_taux_emploi
  FROM outcome_stats o
  JOIN campaigns c ON c.id_campagne = o.id_campagne
  JOIN programmes p ON p.id_form = o.id_form
  WHERE c.annee = 2023
  GROUP BY 1
)
SELECT i.uai, i.nom, CAST(adm.n_programmes AS BIGINT) AS n_programmes,
       CAST(total_capacite AS BIGINT) AS total_capacite, CAST(total_voeux AS BIGINT) AS total_voeux,
       CAST(total_admis AS BIGINT) AS total_admis, mean_taux_acces,
       CAST(coalesce(outc.n_outcome_programmes, 0) AS BIGINT) AS n_outcome_programmes,
       mean_taux_emploi
FROM adm
LEFT JOIN outc ON outc.id_etab = adm.id_etab
JOIN institutions i ON i.id_etab = adm.id_etab
