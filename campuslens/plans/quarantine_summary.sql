-- Lines failing each check, per file: quarantine and validation of admissions, validation of surveys.
WITH a AS (SELECT DISTINCT l.file_id, l.line_no, l.uai, l.n_fields
           FROM admission_lines l JOIN landed_files f ON f.file_id = l.file_id AND f.kind = 'admissions'),
s AS (SELECT DISTINCT l.file_id, l.line_no
      FROM survey_lines l JOIN landed_files f ON f.file_id = l.file_id AND f.kind IN ('survey_master', 'survey_licence')),
w AS (SELECT file_id, count(*) AS width FROM file_headers GROUP BY 1),
broken AS (
  SELECT file_id, 'uai' AS failed_check FROM a
  WHERE NOT coalesce(regexp_full_match(regexp_replace(uai, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{7}[A-Z]'), false)
  UNION ALL
  SELECT a.file_id, 'field_count' FROM a LEFT JOIN w ON w.file_id = a.file_id WHERE a.n_fields > coalesce(w.width, 0)
  UNION ALL
  SELECT file_id, unnest(rules) FROM {validate_admission_lines}
  UNION ALL
  SELECT file_id, unnest([
    CASE WHEN annee IS NULL OR annee < 2010 THEN 'annee_minimum' END,
    CASE WHEN round(nb_repondants, 0) < 0 THEN 'nb_repondants_nonnegative' END,
    CASE WHEN round(salaire_median, 0) <= 0 THEN 'salaire_median_positive' END,
    CASE WHEN round(nb_repondants, 0) NOT BETWEEN -2147483648 AND 2147483647
           OR round(salaire_median, 0) NOT BETWEEN -2147483648 AND 2147483647 THEN 'int_range' END,
    CASE WHEN round(taux_insertion, 2) NOT BETWEEN 0 AND 100 THEN 'taux_insertion_range' END,
    CASE WHEN round(pct_cadre, 2) NOT BETWEEN 0 AND 100 THEN 'pct_cadre_range' END,
    CASE WHEN round(pct_temps_plein, 2) NOT BETWEEN 0 AND 100 THEN 'pct_temps_plein_range' END])
  FROM {stage_survey_lines}
),
listed AS (
  SELECT file_id, path, landed_at, unnest(CASE WHEN kind = 'admissions'
    THEN ['uai', 'field_count', 'capacite_positive', 'nb_voeux_nonnegative', 'nb_admis_nonnegative', 'int_range',
          'taux_acces_range', 'pct_femmes_range', 'pct_boursiers_range', 'pct_mention_tb_range']
    ELSE ['annee_minimum', 'nb_repondants_nonnegative', 'salaire_median_positive', 'int_range',
          'taux_insertion_range', 'pct_cadre_range', 'pct_temps_plein_range'] END) AS failed_check
  FROM landed_files WHERE kind IN ('admissions', 'survey_master', 'survey_licence')
)
SELECT file_id, path, landed_at, failed_check,
       (SELECT count(*) FROM broken b WHERE b.file_id = l.file_id AND b.failed_check = l.failed_check) AS n_lines,
       (SELECT count(*) FROM (SELECT file_id FROM a UNION ALL SELECT file_id FROM s) t WHERE t.file_id = l.file_id) AS file_lines
FROM listed l
