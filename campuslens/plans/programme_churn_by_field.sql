-- Programmes kept, opened and closed between campaigns 2022 and 2023, per field.
WITH y AS (SELECT DISTINCT a.id_form FROM admission_stats a JOIN campaigns c ON c.id_campagne = a.id_campagne WHERE c.annee = 2023),
     p0 AS (SELECT DISTINCT a.id_form FROM admission_stats a JOIN campaigns c ON c.id_campagne = a.id_campagne WHERE c.annee = 2022),
     u AS (SELECT coalesce(y.id_form, p0.id_form) AS id_form, y.id_form IS NOT NULL AS in_y, p0.id_form IS NOT NULL AS in_p
           FROM y FULL OUTER JOIN p0 ON y.id_form = p0.id_form)
SELECT f.libelle AS domaine,
       CAST(count(*) FILTER (WHERE in_y AND in_p) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE in_y AND NOT in_p) AS BIGINT) AS opened,
       CAST(count(*) FILTER (WHERE in_p AND NOT in_y) AS BIGINT) AS closed
FROM u JOIN programmes p ON p.id_form = u.id_form JOIN study_fields f ON f.id_domaine = p.id_domaine
GROUP BY 1
