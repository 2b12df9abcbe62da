-- Exact means (1 place, half away from zero) of the admitted profile per level, campaign 2023.
WITH g AS (
  SELECT p.niveau, count(*) AS nb,
         sum(CAST(a.taux_acces * 100 AS BIGINT)) AS s1, count(a.taux_acces) AS n1,
         sum(CAST(a.pct_femmes * 100 AS BIGINT)) AS s2, count(a.pct_femmes) AS n2,
         sum(CAST(a.pct_boursiers * 100 AS BIGINT)) AS s3, count(a.pct_boursiers) AS n3,
         sum(CAST(a.pct_mention_tb * 100 AS BIGINT)) AS s4, count(a.pct_mention_tb) AS n4,
         sum(a.nb_admis) AS total_admis
  FROM admission_stats a
  JOIN programmes p ON p.id_form = a.id_form
  JOIN campaigns c ON c.id_campagne = a.id_campagne
  WHERE c.annee = 2023
  GROUP BY 1
)
SELECT niveau, CAST(nb AS BIGINT) AS nb_formations,
  CASE WHEN n1 = 0 THEN NULL ELSE sign(s1) * CAST((2 * abs(s1) * 10 + n1 * 100) // (2 * n1 * 100) AS DOUBLE) / 10 END AS moy_taux_acces,
  CASE WHEN n2 = 0 THEN NULL ELSE sign(s2) * CAST((2 * abs(s2) * 10 + n2 * 100) // (2 * n2 * 100) AS DOUBLE) / 10 END AS moy_pct_femmes,
  CASE WHEN n3 = 0 THEN NULL ELSE sign(s3) * CAST((2 * abs(s3) * 10 + n3 * 100) // (2 * n3 * 100) AS DOUBLE) / 10 END AS moy_pct_boursiers,
  CASE WHEN n4 = 0 THEN NULL ELSE sign(s4) * CAST((2 * abs(s4) * 10 + n4 * 100) // (2 * n4 * 100) AS DOUBLE) / 10 END AS moy_pct_mention_tb,
  CAST(total_admis AS BIGINT) AS total_admis
FROM g
ORDER BY moy_taux_acces ASC NULLS LAST
