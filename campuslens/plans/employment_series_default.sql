-- The employment trend restricted to the first five field labels in code-point order.
WITH t AS (
WITH g AS (
  SELECT f.libelle AS domaine, c.annee, count(*) AS nb,
         sum(CAST(o.taux_emploi_18m * 100 AS BIGINT)) AS st, count(o.taux_emploi_18m) AS nt,
         sum(CAST(o.salaire_median AS BIGINT)) AS ss, count(o.salaire_median) AS ns
  FROM outcome_stats o
  JOIN programmes p ON p.id_form = o.id_form
  JOIN study_fields f ON f.id_domaine = p.id_domaine
  JOIN campaigns c ON c.id_campagne = o.id_campagne
  WHERE o.nb_repondants >= 5
  GROUP BY 1, 2
), w AS (
  SELECT *, lag(st) OVER (PARTITION BY domaine ORDER BY annee) AS pst,
            lag(nt) OVER (PARTITION BY domaine ORDER BY annee) AS pnt,
            lag(ss) OVER (PARTITION BY domaine ORDER BY annee) AS pss,
            lag(ns) OVER (PARTITION BY domaine ORDER BY annee) AS pns
  FROM g
), d AS (
  SELECT *, CAST(st AS HUGEINT) * pnt - CAST(pst AS HUGEINT) * nt AS tn, CAST(nt AS HUGEINT) * pnt AS td,
            CAST(ss AS HUGEINT) * pns - CAST(pss AS HUGEINT) * ns AS sn, CAST(ns AS HUGEINT) * pns AS sd
  FROM w
)
SELECT domaine, CAST(annee AS SMALLINT) AS annee,
  CASE WHEN nt = 0 THEN NULL ELSE sign(st) * CAST((2 * abs(st) * 10 + nt * 100) // (2 * nt * 100) AS DOUBLE) / 10 END AS taux_emploi_moyen,
  CASE WHEN ns = 0 THEN NULL ELSE sign(ss) * CAST((2 * abs(ss) + ns) // (2 * ns) AS DOUBLE) END AS salaire_median_moyen,
  CAST(nb AS BIGINT) AS nb_observations,
  CASE WHEN td IS NULL OR td = 0 THEN NULL ELSE sign(tn) * CAST((2 * abs(tn) * 10 + td * 100) // (2 * td * 100) AS DOUBLE) / 10 END AS delta_taux,
  CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE sign(sn) * CAST((2 * abs(sn) + sd) // (2 * sd) AS DOUBLE) END AS delta_salaire
FROM d
), five AS (SELECT DISTINCT domaine FROM t ORDER BY domaine COLLATE "binary" LIMIT 5)
SELECT t.* FROM t WHERE domaine IN (SELECT domaine FROM five)
ORDER BY domaine, annee
