-- Per landed file and bound column: distinct lines and the inferred type.
WITH u AS (
  SELECT file_id, line_no, column_name, value FROM (SELECT DISTINCT t.file_id, t.line_no, t.annee, t.statut, t.uai, t.nom_etab, t.dept_code, t.dept_lib, t.region, t.academie, t.ville, t.selectivite, t.filiere_agregee, t.niveau, t.filiere_detaillee, t.capacite, t.nb_voeux, t.nb_admis, t.pct_femmes, t.pct_boursiers, t.pct_mention_tb, t.taux_acces FROM admission_lines t WHERE t.file_id IN (SELECT file_id FROM landed_files)) d UNPIVOT INCLUDE NULLS (value FOR column_name IN (annee, statut, uai, nom_etab, dept_code, dept_lib, region, academie, ville, selectivite, filiere_agregee, niveau, filiere_detaillee, capacite, nb_voeux, nb_admis, pct_femmes, pct_boursiers, pct_mention_tb, taux_acces))
  UNION ALL
  SELECT file_id, line_no, column_name, value FROM (SELECT DISTINCT t.file_id, t.line_no, t.annee, t.uai, t.nom_etab, t.academie, t.code_domaine, t.domaine, t.discipline, t.situation, t.nb_repondants, t.taux_insertion, t.pct_cadre, t.pct_stables, t.pct_temps_plein, t.salaire_median FROM survey_lines t WHERE t.file_id IN (SELECT file_id FROM landed_files)) d UNPIVOT INCLUDE NULLS (value FOR column_name IN (annee, uai, nom_etab, academie, code_domaine, domaine, discipline, situation, nb_repondants, taux_insertion, pct_cadre, pct_stables, pct_temps_plein, salaire_median))
),
v AS (SELECT file_id, line_no, column_name, value, CASE WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE value END AS x FROM u),
s AS (
  SELECT file_id, column_name, count(*) AS n_rows, count(x) AS present,
         count(*) FILTER (WHERE regexp_full_match(regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL) AS integer,
         count(CASE WHEN regexp_full_match(regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS number
  FROM v GROUP BY 1, 2
),
types AS (
  SELECT file_id, column_name, n_rows,
         CASE WHEN present = 0 THEN 'empty' WHEN integer = n_rows THEN 'bigint'
              WHEN number = present THEN 'double' ELSE 'string' END AS inferred_type
  FROM s
)
SELECT file_id, column_name, CAST(n_rows AS BIGINT) AS n_rows, inferred_type FROM types
