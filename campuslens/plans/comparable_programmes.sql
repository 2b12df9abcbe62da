-- The five most alike programmes of the same field and level for each programme of campaign 2023.
WITH rows AS (
  SELECT s.id_form, p.id_domaine, p.niveau, s.taux_acces, s.pct_femmes, s.pct_boursiers, s.pct_mention_tb
  FROM admission_stats s JOIN programmes p USING (id_form) JOIN campaigns c USING (id_campagne)
  WHERE c.annee = 2023 AND p.id_domaine IS NOT NULL AND s.taux_acces IS NOT NULL AND s.pct_femmes IS NOT NULL
    AND s.pct_boursiers IS NOT NULL AND s.pct_mention_tb IS NOT NULL
),
pairs AS (
  SELECT a.id_form, b.id_form AS peer_id_form,
         ((a.taux_acces - b.taux_acces) * (a.taux_acces - b.taux_acces)
          + (a.pct_femmes - b.pct_femmes) * (a.pct_femmes - b.pct_femmes)
          + (a.pct_boursiers - b.pct_boursiers) * (a.pct_boursiers - b.pct_boursiers)
          + (a.pct_mention_tb - b.pct_mention_tb) * (a.pct_mention_tb - b.pct_mention_tb))::DECIMAL(12, 4) AS distance
  FROM rows a JOIN rows b ON a.id_domaine = b.id_domaine AND a.niveau = b.niveau AND a.id_form <> b.id_form
)
SELECT id_form, row_number() OVER (PARTITION BY id_form ORDER BY distance, peer_id_form)::INT AS rang, peer_id_form, distance
FROM pairs QUALIFY rang <= 5
