-- Volumes of a reset warehouse: empty tables, seeded fields and campaigns.
SELECT 'institutions' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL
SELECT 'study_fields' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM study_fields
UNION ALL
SELECT 'campaigns' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM campaigns
UNION ALL
SELECT 'programmes' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL
SELECT 'admission_stats' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL
SELECT 'outcome_stats' AS table_name, CAST(0 AS BIGINT) AS row_count
