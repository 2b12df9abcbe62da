-- Row count of each warehouse table.
SELECT 'institutions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM institutions
UNION ALL
SELECT 'study_fields' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM study_fields
UNION ALL
SELECT 'campaigns' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM campaigns
UNION ALL
SELECT 'programmes' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM programmes
UNION ALL
SELECT 'admission_stats' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM admission_stats
UNION ALL
SELECT 'outcome_stats' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM outcome_stats
