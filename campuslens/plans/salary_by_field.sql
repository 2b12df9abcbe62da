-- Exact rounded means of salary and shares per field and sector over well-answered surveys.
WITH g AS (
  SELECT f.libelle AS domaine, f.secteur, count(*) AS nb,
         sum(CAST(o.salaire_median AS BIGINT)) AS s0, count(o.salaire_median) AS n0,
         sum(CAST(o.taux_emploi_18m * 100 AS BIGINT)) AS s1, count(o.taux_emploi_18m) AS n1,
         sum(CAST(o.pct_emploi_cadre * 100 AS BIGINT)) AS s2, count(o.pct_emploi_cadre) AS n2,
         sum(CAST(o.pct_temps_plein * 100 AS BIGINT)) AS s3, count(o.pct_temps_plein) AS n3
  FROM outcome_stats o
  JOIN programmes p ON p.id_form = o.id_form
  JOIN study_fields f ON f.id_domaine = p.id_domaine
  WHERE o.nb_repondants >= 30 AND o.salaire_median IS NOT NULL
  GROUP BY 1, 2
)
SELECT domaine, secteur, CAST(nb AS BIGINT) AS nb_formations,
  CASE WHEN n0 = 0 THEN NULL ELSE sign(s0) * CAST((2 * abs(s0) + n0) // (2 * n0) AS DOUBLE) END AS salaire_median_moyen,
  CASE WHEN n1 = 0 THEN NULL ELSE sign(s1) * CAST((2 * abs(s1) * 10 + n1 * 100) // (2 * n1 * 100) AS DOUBLE) / 10 END AS taux_emploi_moyen,
  CASE WHEN n2 = 0 THEN NULL ELSE sign(s2) * CAST((2 * abs(s2) * 10 + n2 * 100) // (2 * n2 * 100) AS DOUBLE) / 10 END AS pct_cadre_moyen,
  CASE WHEN n3 = 0 THEN NULL ELSE sign(s3) * CAST((2 * abs(s3) * 10 + n3 * 100) // (2 * n3 * 100) AS DOUBLE) / 10 END AS pct_temps_plein_moyen
FROM g
ORDER BY salaire_median_moyen DESC NULLS LAST
