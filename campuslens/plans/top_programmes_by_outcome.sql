-- Best programmes by exact composite score, one per name and label, three per field, top 15.
WITH r AS (
  SELECT i.nom, i.uai, p.libelle, p.niveau, f.libelle AS domaine, o.*,
         CAST(40 * CAST(o.taux_emploi_18m * 100 AS BIGINT)
              + 30 * least(4 * CAST(o.salaire_median AS BIGINT), 10000)
              + 30 * CAST(coalesce(o.pct_emploi_cadre, 0) * 100 AS BIGINT) AS HUGEINT) AS sn
  FROM outcome_stats o
  JOIN programmes p ON p.id_form = o.id_form
  JOIN institutions i ON i.id_etab = p.id_etab
  JOIN study_fields f ON f.id_domaine = p.id_domaine
  WHERE o.nb_repondants >= 30 AND o.taux_emploi_18m IS NOT NULL AND o.salaire_median IS NOT NULL
    AND f.libelle <> 'Autre'
), s AS (
  SELECT *, CAST((2 * sn * 10 + 10000) // (2 * 10000) AS DOUBLE) / 10 AS score FROM r
), b AS (
  SELECT *, row_number() OVER (PARTITION BY nom, libelle ORDER BY score DESC, id_campagne DESC, uai COLLATE "binary") AS rb FROM s
), pf AS (
  SELECT *, row_number() OVER (PARTITION BY domaine ORDER BY score DESC, nom COLLATE "binary", libelle COLLATE "binary") AS rf
  FROM b WHERE rb = 1
)
SELECT substring(nom, 1, 55) AS etablissement,
       substring(nom, 1, 40) || ' — ' || substring(libelle, 1, 40) AS formation,
       domaine, niveau, taux_emploi_18m, salaire_median, pct_emploi_cadre, pct_temps_plein,
       nb_repondants, score AS score_composite
FROM pf WHERE rf <= 3
ORDER BY score DESC, nom COLLATE "binary", libelle COLLATE "binary"
LIMIT 15
