-- Change in applications of each programme from its previous recorded campaign.
WITH r AS (
  SELECT a.id_form, c.annee, a.nb_voeux FROM admission_stats a JOIN campaigns c ON c.id_campagne = a.id_campagne
), pr AS (
  SELECT r.*, (SELECT max(r2.annee) FROM r r2 WHERE r2.id_form = r.id_form AND r2.annee < r.annee) AS prev_annee
  FROM r
), j AS (
  SELECT pr.*, (SELECT max(r3.nb_voeux) FROM r r3 WHERE r3.id_form = pr.id_form AND r3.annee = pr.prev_annee) AS prev_nb_voeux
  FROM pr
)
SELECT id_form, CAST(annee AS SMALLINT) AS annee, nb_voeux, CAST(prev_annee AS SMALLINT) AS prev_annee,
       prev_nb_voeux, CAST(nb_voeux AS BIGINT) - prev_nb_voeux AS delta_voeux,
       CASE WHEN prev_nb_voeux IS NULL OR prev_nb_voeux = 0 THEN NULL
            ELSE 100.0 * CAST(CAST(nb_voeux AS BIGINT) - prev_nb_voeux AS DOUBLE) / CAST(prev_nb_voeux AS DOUBLE) END AS pct_change
FROM j
