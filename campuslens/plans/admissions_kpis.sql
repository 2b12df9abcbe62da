-- Headline admissions figures of campaign 2023; one row, zeros when empty.
WITH r AS (
  SELECT a.*, p.id_etab
  FROM admission_stats a
  JOIN programmes p ON p.id_form = a.id_form
  JOIN institutions i ON i.id_etab = p.id_etab
  JOIN campaigns c ON c.id_campagne = a.id_campagne
  WHERE c.annee = 2023
), g AS (
  SELECT count(DISTINCT id_form) AS nf, count(DISTINCT id_etab) AS ne, sum(nb_voeux) AS tv,
         sum(nb_admis) AS ta, sum(CAST(taux_acces * 100 AS BIGINT)) AS s, count(taux_acces) AS n
  FROM r
)
SELECT CAST(nf AS BIGINT) AS nb_formations, CAST(ne AS BIGINT) AS nb_etablissements,
       CAST(coalesce(tv, 0) AS BIGINT) AS total_voeux, CAST(coalesce(ta, 0) AS BIGINT) AS total_admis,
       CASE WHEN n = 0 THEN 0.0
            ELSE sign(s) * CAST((2 * abs(s) * 10 + n * 100) // (2 * n * 100) AS DOUBLE) / 10 END
         AS taux_acces_moyen
FROM g
