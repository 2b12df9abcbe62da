-- Whether each landed file may be read, with the first reason why not.
WITH w AS (SELECT file_id, count(*) AS width FROM file_headers GROUP BY 1),
f AS (
  SELECT lf.file_id, lf.path, lf.kind, coalesce(w.width, 0) AS width,
         lf.campaign_year IN (SELECT annee FROM campaigns) AS has_campaign
  FROM landed_files lf LEFT JOIN w ON w.file_id = lf.file_id
), r AS (
  SELECT file_id, path, kind,
         CASE WHEN width = 0 THEN 'no_header'
              WHEN kind IS NULL OR kind NOT IN ('admissions', 'survey_master', 'survey_licence') THEN 'unknown_kind'
              WHEN kind = 'admissions' AND NOT coalesce(has_campaign, false) THEN 'no_campaign'
              WHEN kind IN ('survey_master', 'survey_licence') AND width <= 2 THEN 'too_few_columns'
         END AS reason
  FROM f
)
SELECT file_id, path, kind, reason IS NULL AS accepted, reason FROM r
