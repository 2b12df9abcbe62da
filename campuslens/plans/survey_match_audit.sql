-- The institution matched by name beside the one whose code the survey lines carry.
WITH codes AS (SELECT DISTINCT file_id, line_no, regexp_replace(uai, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS uai FROM survey_lines),
pairs AS (
  SELECT s.nom_etab AS survey_name, c.uai, count(*) AS n_lines
  FROM {stage_survey_lines} s JOIN codes c ON c.file_id = s.file_id AND c.line_no = s.line_no
  GROUP BY 1, 2
),
coded AS (SELECT uai, min(id_etab) AS coded_id FROM institutions GROUP BY 1)
SELECT p.survey_name, p.uai, i.coded_id, m.id_etab AS matched_id,
       coalesce(i.coded_id = m.id_etab, false) AS agrees, p.n_lines
FROM pairs p JOIN coded i ON i.uai = p.uai JOIN {match_survey_institutions} m ON m.survey_name = p.survey_name
