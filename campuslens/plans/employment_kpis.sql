-- Headline outcome figures over well-answered surveys; one row, zeros when empty.
WITH g AS (
  SELECT count(*) AS nb,
         sum(CAST(taux_emploi_18m * 100 AS BIGINT)) AS s1, count(taux_emploi_18m) AS n1,
         sum(CAST(salaire_median AS BIGINT)) AS s0, count(salaire_median) AS n0,
         sum(CAST(pct_emploi_cadre * 100 AS BIGINT)) AS s2, count(pct_emploi_cadre) AS n2
  FROM outcome_stats WHERE nb_repondants >= 20 AND taux_emploi_18m IS NOT NULL
)
SELECT CAST(nb AS BIGINT) AS nb_mesures,
  CASE WHEN n1 = 0 THEN 0.0 ELSE sign(s1) * CAST((2 * abs(s1) * 10 + n1 * 100) // (2 * n1 * 100) AS DOUBLE) / 10 END AS taux_emploi_moyen,
  CASE WHEN n0 = 0 THEN 0.0 ELSE sign(s0) * CAST((2 * abs(s0) + n0) // (2 * n0) AS DOUBLE) END AS salaire_median_moyen,
  CASE WHEN n2 = 0 THEN 0.0 ELSE sign(s2) * CAST((2 * abs(s2) * 10 + n2 * 100) // (2 * n2 * 100) AS DOUBLE) / 10 END AS pct_cadre_moyen
FROM g
