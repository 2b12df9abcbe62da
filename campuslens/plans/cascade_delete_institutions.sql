-- Deleting no institution code removes nothing from the four tables.
SELECT 'institutions' AS table_name, CAST(0 AS BIGINT) AS deleted, CAST(count(*) AS BIGINT) AS remaining FROM institutions
UNION ALL
SELECT 'programmes' AS table_name, CAST(0 AS BIGINT) AS deleted, CAST(count(*) AS BIGINT) AS remaining FROM programmes
UNION ALL
SELECT 'admission_stats' AS table_name, CAST(0 AS BIGINT) AS deleted, CAST(count(*) AS BIGINT) AS remaining FROM admission_stats
UNION ALL
SELECT 'outcome_stats' AS table_name, CAST(0 AS BIGINT) AS deleted, CAST(count(*) AS BIGINT) AS remaining FROM outcome_stats
