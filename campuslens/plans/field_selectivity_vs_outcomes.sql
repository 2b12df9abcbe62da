-- Per field and campaign year, mean access rate beside mean employment and salary.
WITH a AS (
  SELECT f.libelle AS domaine, c.annee, count(*) AS n_admission_facts,
         sum(x.taux_acces)::DOUBLE / count(x.taux_acces) AS mean_taux_acces
  FROM admission_stats x JOIN programmes p ON p.id_form = x.id_form
  JOIN study_fields f ON f.id_domaine = p.id_domaine JOIN campaigns c ON c.id_campagne = x.id_campagne
  GROUP BY 1, 2
), o AS (
  SELECT f.libelle AS domaine, c.annee, count(*) AS n_outcome_facts,
         sum(x.taux_emploi_18m)::DOUBLE / count(x.taux_emploi_18m) AS mean_taux_emploi,
         sum(x.salaire_median)::DOUBLE / count(x.salaire_median) AS mean_salaire
  FROM outcome_stats x JOIN programmes p ON p.id_form = x.id_form
  JOIN study_fields f ON f.id_domaine = p.id_domaine JOIN campaigns c ON c.id_campagne = x.id_campagne
  WHERE x.nb_repondants >= 5
  GROUP BY 1, 2
)
SELECT coalesce(a.domaine, o.domaine) AS domaine, CAST(coalesce(a.annee, o.annee) AS SMALLINT) AS annee,
       CAST(coalesce(n_admission_facts, 0) AS BIGINT) AS n_admission_facts, mean_taux_acces,
       CAST(coalesce(n_outcome_facts, 0) AS BIGINT) AS n_outcome_facts, mean_taux_emploi, mean_salaire
FROM a FULL OUTER JOIN o ON a.domaine = o.domaine AND a.annee = o.annee
