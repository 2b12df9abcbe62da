-- Distinct lines that landed more than 30 days after their file.
WITH l AS (
  SELECT DISTINCT 'admissions' AS source, file_id, line_no, landed_at FROM admission_lines
  UNION ALL
  SELECT DISTINCT 'surveys', file_id, line_no, landed_at FROM survey_lines
), j AS (
  SELECT l.source, l.file_id, l.line_no, f.landed_at AS file_landed_at, l.landed_at,
         epoch_us(l.landed_at) - epoch_us(f.landed_at) AS gap
  FROM l JOIN landed_files f ON f.file_id = l.file_id
)
SELECT source, file_id, line_no, file_landed_at, landed_at, CAST(floor(gap / 86400000000) AS INTEGER) AS days_late
FROM j WHERE gap > 30 * 86400000000
