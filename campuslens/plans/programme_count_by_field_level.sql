-- Stored programmes per field label and degree level.
SELECT f.libelle AS domaine,
       CAST(count(*) FILTER (WHERE p.niveau = 'Licence') AS BIGINT) AS n_licence,
       CAST(count(*) FILTER (WHERE p.niveau = 'Licence Pro') AS BIGINT) AS n_licence_pro,
       CAST(count(*) FILTER (WHERE p.niveau = 'Master') AS BIGINT) AS n_master,
       CAST(count(*) FILTER (WHERE p.niveau = 'BTS') AS BIGINT) AS n_bts,
       CAST(count(*) FILTER (WHERE p.niveau = 'BUT') AS BIGINT) AS n_but,
       CAST(count(*) FILTER (WHERE p.niveau = 'CPGE') AS BIGINT) AS n_cpge,
       CAST(count(*) FILTER (WHERE p.niveau = 'Autre') AS BIGINT) AS n_autre,
       CAST(count(*) AS BIGINT) AS total
FROM programmes p LEFT JOIN study_fields f ON f.id_domaine = p.id_domaine
GROUP BY 1
