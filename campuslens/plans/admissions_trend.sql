-- Admitted, applications and exact mean access rate per field and year, with changes.
WITH g AS (
  SELECT f.libelle AS domaine, c.annee,
         sum(a.nb_admis) AS total_admis, sum(a.nb_voeux) AS total_voeux,
         sum(CAST(a.taux_acces * 100 AS BIGINT)) AS s, count(a.taux_acces) AS n
  FROM admission_stats a
  JOIN programmes p ON p.id_form = a.id_form
  JOIN study_fields f ON f.id_domaine = p.id_domaine
  JOIN campaigns c ON c.id_campagne = a.id_campagne
  WHERE a.nb_admis IS NOT NULL
  GROUP BY 1, 2
), w AS (
  SELECT *, lag(total_admis) OVER (PARTITION BY domaine ORDER BY annee) AS p_admis,
         lag(s) OVER (PARTITION BY domaine ORDER BY annee) AS p_s,
         lag(n) OVER (PARTITION BY domaine ORDER BY annee) AS p_n
  FROM g
), d AS (
  SELECT *, CAST(s AS HUGEINT) * p_n - CAST(p_s AS HUGEINT) * n AS dn, CAST(n AS HUGEINT) * p_n AS dd
  FROM w
)
SELECT domaine, CAST(annee AS SMALLINT) AS annee, CAST(total_admis AS BIGINT) AS total_admis,
       CASE WHEN n = 0 THEN NULL
            ELSE sign(s) * CAST((2 * abs(s) * 100 + n * 100) // (2 * n * 100) AS DOUBLE) / 100 END
         AS taux_acces_moyen,
       CAST(total_voeux AS BIGINT) AS total_voeux,
       CAST(total_admis - p_admis AS BIGINT) AS delta_admis,
       CASE WHEN dd IS NULL OR dd = 0 THEN NULL
            ELSE sign(dn) * CAST((2 * abs(dn) * 100 + dd * 100) // (2 * dd * 100) AS DOUBLE) / 100 END
         AS delta_taux
FROM d
ORDER BY domaine, annee
