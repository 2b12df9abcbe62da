-- The first three distinct lines of every landed file with their bound fields.
WITH a AS (SELECT DISTINCT t.* FROM admission_lines t WHERE t.file_id IN (SELECT file_id FROM landed_files)),
s AS (SELECT DISTINCT t.* FROM survey_lines t WHERE t.file_id IN (SELECT file_id FROM landed_files)),
ra AS (SELECT file_id, line_no, [annee, statut, uai, nom_etab, dept_code, dept_lib, region, academie, ville, selectivite, filiere_agregee, niveau, filiere_detaillee, capacite, nb_voeux, nb_admis, pct_femmes, pct_boursiers, pct_mention_tb, taux_acces] AS fields, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS r FROM a),
rs AS (SELECT file_id, line_no, [annee, uai, nom_etab, academie, code_domaine, domaine, discipline, situation, nb_repondants, taux_insertion, pct_cadre, pct_stables, pct_temps_plein, salaire_median] AS fields, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS r FROM s)
SELECT file_id, line_no, fields FROM ra WHERE r <= 3
UNION ALL
SELECT file_id, line_no, fields FROM rs WHERE r <= 3
