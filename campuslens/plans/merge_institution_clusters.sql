-- The row that each stored row becomes once reviewed institutions are merged.
WITH RECURSIVE named AS (
  SELECT r.review_id, i.id_etab
  FROM (SELECT review_id, unnest(uais) AS uai FROM cluster_reviews WHERE decision = 'merge') r
  JOIN institutions i ON i.uai = r.uai
),
links AS (SELECT DISTINCT x.id_etab AS a, y.id_etab AS b FROM named x JOIN named y ON x.review_id = y.review_id),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
etab AS (SELECT i.id_etab AS id, coalesce(min(r.b), i.id_etab) AS kept
         FROM institutions i LEFT JOIN reach r ON r.a = i.id_etab GROUP BY i.id_etab),
prog AS (SELECT p.id_form AS id, coalesce(e.kept, p.id_etab) AS parent,
                min(p.id_form) OVER (PARTITION BY coalesce(e.kept, p.id_etab), p.libelle) AS kept
         FROM programmes p LEFT JOIN etab e ON e.id = p.id_etab),
adm AS (SELECT a.id_ps AS id, coalesce(p.kept, a.id_form) AS parent,
               max(a.id_ps) OVER (PARTITION BY coalesce(p.kept, a.id_form), a.id_campagne) AS kept
        FROM admission_stats a LEFT JOIN prog p ON p.id = a.id_form),
outc AS (SELECT o.id_ins AS id, coalesce(p.kept, o.id_form) AS parent,
                max(o.id_ins) OVER (PARTITION BY coalesce(p.kept, o.id_form), o.id_campagne) AS kept
         FROM outcome_stats o LEFT JOIN prog p ON p.id = o.id_form)
SELECT 'institutions' AS table_name, id, kept AS kept_id, CAST(NULL AS BIGINT) AS parent_id FROM etab
UNION ALL SELECT 'programmes', id, kept, parent FROM prog
UNION ALL SELECT 'admission_stats', id, kept, parent FROM adm
UNION ALL SELECT 'outcome_stats', id, kept, parent FROM outc
