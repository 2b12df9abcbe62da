-- The level profile of campaign 2023 as one row per level and metric, missing as 0.
WITH g AS (
  SELECT p.niveau,
         sum(CAST(a.pct_femmes * 100 AS BIGINT)) AS s2, count(a.pct_femmes) AS n2,
         sum(CAST(a.pct_boursiers * 100 AS BIGINT)) AS s3, count(a.pct_boursiers) AS n3,
         sum(CAST(a.pct_mention_tb * 100 AS BIGINT)) AS s4, count(a.pct_mention_tb) AS n4
  FROM admission_stats a
  JOIN programmes p ON p.id_form = a.id_form
  JOIN campaigns c ON c.id_campagne = a.id_campagne
  WHERE c.annee = 2023
  GROUP BY 1
), m AS (
  SELECT niveau,
    CASE WHEN n2 = 0 THEN NULL ELSE sign(s2) * CAST((2 * abs(s2) * 10 + n2 * 100) // (2 * n2 * 100) AS DOUBLE) / 10 END AS moy_pct_femmes,
    CASE WHEN n3 = 0 THEN NULL ELSE sign(s3) * CAST((2 * abs(s3) * 10 + n3 * 100) // (2 * n3 * 100) AS DOUBLE) / 10 END AS moy_pct_boursiers,
    CASE WHEN n4 = 0 THEN NULL ELSE sign(s4) * CAST((2 * abs(s4) * 10 + n4 * 100) // (2 * n4 * 100) AS DOUBLE) / 10 END AS moy_pct_mention_tb
  FROM g
)
SELECT niveau, 'moy_pct_femmes' AS metric, coalesce(moy_pct_femmes, 0.0) AS value FROM m
UNION ALL SELECT niveau, 'moy_pct_boursiers', coalesce(moy_pct_boursiers, 0.0) FROM m
UNION ALL SELECT niveau, 'moy_pct_mention_tb', coalesce(moy_pct_mention_tb, 0.0) FROM m
