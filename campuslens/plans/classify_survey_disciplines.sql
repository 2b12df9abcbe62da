-- Field code of each distinct survey discipline ('Non renseigne' when missing).
WITH t AS (SELECT DISTINCT CASE WHEN discipline IS NULL OR discipline IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Non renseigne' ELSE discipline END AS discipline FROM survey_lines),
k AS (SELECT discipline, lower(discipline) || ' ' AS d FROM t)
SELECT discipline,
  CASE WHEN contains(d, 'info') OR contains(d, 'miage') THEN 'INFO'
       WHEN contains(d, 'droit') THEN 'DROIT'
       WHEN contains(d, 'deg') OR contains(d, 'gestion') OR contains(d, 'eco') THEN 'ECO-GEST'
       WHEN contains(d, 'sante') OR contains(d, 'santé') THEN 'SANTE'
       WHEN contains(d, 'lettr') OR contains(d, 'langue') THEN 'LETTR'
       WHEN contains(d, 'shs') OR contains(d, 'psycho') OR contains(d, 'socio') THEN 'SHS'
       WHEN contains(d, 'math') THEN 'MATH'
       WHEN contains(d, 'phy') OR contains(d, 'chim') THEN 'PHYS-CHIM'
       WHEN contains(d, 'bio') THEN 'BIO'
       ELSE 'AUTRE' END AS field_code
FROM k
