-- Shared lower-cased headers and keyword candidates of the default admissions and survey files.
WITH w AS (SELECT file_id, count(*) AS width FROM file_headers GROUP BY 1),
fa AS (SELECT file_id FROM landed_files WHERE kind = 'admissions'
       ORDER BY campaign_year DESC NULLS LAST, path COLLATE "binary", file_id LIMIT 1),
fb AS (SELECT lf.file_id FROM landed_files lf JOIN w ON w.file_id = lf.file_id
       WHERE lf.kind = 'survey_master' AND w.width > 2 ORDER BY lf.path COLLATE "binary", lf.file_id LIMIT 1),
ha AS (SELECT header FROM file_headers WHERE file_id IN (SELECT file_id FROM fa)),
hb AS (SELECT header FROM file_headers WHERE file_id IN (SELECT file_id FROM fb))
SELECT 'shared' AS side, x.header FROM (SELECT DISTINCT lower(header) AS header FROM ha) x
WHERE x.header IN (SELECT lower(header) FROM hb)
UNION ALL
SELECT DISTINCT 'admissions', header FROM ha
WHERE contains(lower(header), 'fili') OR contains(lower(header), 'domaine') OR contains(lower(header), 'lib_for')
UNION ALL
SELECT DISTINCT 'survey', header FROM hb
WHERE contains(lower(header), 'domaine') OR contains(lower(header), 'diplome') OR contains(lower(header), 'disc')
