-- Distinct lines and extra copies per landed file.
SELECT 'admissions' AS source, file_id, CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_lines,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS extra_copies
FROM admission_lines GROUP BY file_id
UNION ALL
SELECT 'surveys', file_id, CAST(count(DISTINCT line_no) AS BIGINT), CAST(count(*) - count(DISTINCT line_no) AS BIGINT)
FROM survey_lines GROUP BY file_id
