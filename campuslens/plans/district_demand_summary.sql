-- Seats, applications, admitted and applications per seat per district and campaign year.
SELECT i.academie, CAST(c.annee AS SMALLINT) AS annee, CAST(count(*) AS BIGINT) AS n_programmes,
       CAST(sum(a.capacite) AS BIGINT) AS total_capacite, CAST(sum(a.nb_voeux) AS BIGINT) AS total_voeux,
       CAST(sum(a.nb_admis) AS BIGINT) AS total_admis,
       CASE WHEN sum(CASE WHEN a.nb_voeux IS NOT NULL AND a.capacite IS NOT NULL THEN a.capacite END) = 0 THEN NULL
            ELSE CAST(sum(CASE WHEN a.nb_voeux IS NOT NULL AND a.capacite IS NOT NULL THEN a.nb_voeux END) AS DOUBLE)
               / CAST(sum(CASE WHEN a.nb_voeux IS NOT NULL AND a.capacite IS NOT NULL THEN a.capacite END) AS DOUBLE) END
         AS voeux_per_place,
       sum(a.pct_boursiers)::DOUBLE / count(a.pct_boursiers) AS mean_pct_boursiers
FROM admission_stats a
JOIN campaigns c ON c.id_campagne = a.id_campagne
JOIN programmes p ON p.id_form = a.id_form
JOIN institutions i ON i.id_etab = p.id_etab
GROUP BY 1, 2
