-- Per file with a header and per expected name of its kind: whether a header equals it.
WITH e AS (SELECT * FROM (VALUES ('admissions', 'session'), ('admissions', 'cod_etab'), ('admissions', 'nom_etablissement'), ('admissions', 'dep_lib'), ('admissions', 'region_etab'), ('admissions', 'academie_etab'), ('admissions', 'fili_agr'), ('admissions', 'lib_formation'), ('admissions', 'capa'), ('admissions', 'nb_voeux_total'), ('admissions', 'nb_admis_total'), ('admissions', 'pct_admis_femmes'), ('admissions', 'pct_admis_boursiers'), ('admissions', 'pct_admis_mention_tb'), ('admissions', 'taux_acces_ens'), ('survey_master', 'annee'), ('survey_master', 'diplome'), ('survey_master', 'domaine'), ('survey_master', 'discipline'), ('survey_master', 'situation'), ('survey_master', 'nombre_de_reponses'), ('survey_master', 'taux_insertion'), ('survey_master', 'emplois_cadre'), ('survey_master', 'emplois_stables'), ('survey_master', 'emplois_temps_plein'), ('survey_master', 'salaire_net_median'), ('survey_licence', 'annee'), ('survey_licence', 'diplome'), ('survey_licence', 'domaine'), ('survey_licence', 'discipline'), ('survey_licence', 'situation'), ('survey_licence', 'nombre_de_reponses'), ('survey_licence', 'taux_insertion'), ('survey_licence', 'emplois_cadre'), ('survey_licence', 'emplois_stables'), ('survey_licence', 'emplois_temps_plein'), ('survey_licence', 'salaire_net_median')) AS e(kind, expected_name)),
f AS (SELECT lf.file_id, lf.kind FROM landed_files lf WHERE lf.file_id IN (SELECT file_id FROM file_headers)),
a AS (
  SELECT f.file_id, e.expected_name,
         EXISTS (SELECT 1 FROM file_headers h WHERE h.file_id = f.file_id AND h.header = e.expected_name) AS found
  FROM f JOIN e ON e.kind = f.kind
)
SELECT file_id, expected_name, found FROM a
