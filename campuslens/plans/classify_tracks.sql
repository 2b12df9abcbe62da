-- Level and field code of each distinct stripped aggregated track.
WITH t AS (SELECT DISTINCT regexp_replace(filiere_agregee, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS filiere_agregee FROM admission_lines),
k AS (SELECT filiere_agregee, lower(filiere_agregee) AS f FROM t WHERE filiere_agregee IS NOT NULL AND filiere_agregee NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
SELECT filiere_agregee,
  CASE WHEN contains(f, 'master') THEN 'Master' WHEN contains(f, 'licence pro') THEN 'Licence Pro'
       WHEN contains(f, 'licence') THEN 'Licence' WHEN contains(f, 'but') THEN 'BUT'
       WHEN contains(f, 'bts') THEN 'BTS' WHEN contains(f, 'cpge') THEN 'CPGE' ELSE 'Autre' END AS niveau,
  CASE WHEN contains(f, 'info') OR contains(f, 'miage') THEN 'INFO'
       WHEN contains(f, 'droit') THEN 'DROIT'
       WHEN contains(f, 'gestion') OR contains(f, 'management') THEN 'ECO-GEST'
       WHEN contains(f, 'sante') OR contains(f, 'santé') OR contains(f, 'medecine') THEN 'SANTE'
       WHEN contains(f, 'lettr') OR contains(f, 'langue') THEN 'LETTR'
       WHEN contains(f, 'psycho') OR contains(f, 'socio') THEN 'SHS'
       WHEN contains(f, 'math') THEN 'MATH'
       WHEN contains(f, 'physique') OR contains(f, 'chimie') THEN 'PHYS-CHIM'
       WHEN contains(f, 'biolog') THEN 'BIO'
       WHEN contains(f, 'ingenieur') OR contains(f, 'ingénieur') OR contains(f, 'industriel') THEN 'SCI-ING'
       ELSE 'AUTRE' END AS field_code
FROM k
