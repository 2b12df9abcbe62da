-- Smallest stored institution id whose lower-cased name contains the survey name's first 25 characters.
WITH l AS (SELECT DISTINCT * FROM survey_lines),
w AS (SELECT file_id, count(*) AS width FROM file_headers GROUP BY 1),
f AS (SELECT lf.file_id FROM landed_files lf LEFT JOIN w ON w.file_id = lf.file_id
      WHERE lf.kind IN ('survey_master', 'survey_licence') AND coalesce(w.width, 0) > 2),
n AS (
  SELECT DISTINCT substring(coalesce(CASE WHEN l.nom_etab IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.nom_etab END, 'Inconnu'), 1, 255) AS survey_name
  FROM l JOIN f ON f.file_id = l.file_id
  WHERE coalesce(contains(CASE WHEN l.situation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.situation END, '18 mois'), false)
)
SELECT n.survey_name, min(i.id_etab) AS id_etab
FROM n LEFT JOIN institutions i ON contains(lower(i.nom), lower(substring(n.survey_name, 1, 25)))
GROUP BY 1
