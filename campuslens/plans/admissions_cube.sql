-- Admissions totals for every subset of campaign, district, field and level.
WITH rows AS (
  SELECT c.annee, i.academie, f.libelle AS domaine, p.niveau, s.id_form, p.id_etab, s.capacite, s.nb_voeux, s.nb_admis,
         s.taux_acces
  FROM admission_stats s
  JOIN programmes p USING (id_form)
  JOIN institutions i USING (id_etab)
  JOIN campaigns c USING (id_campagne)
  LEFT JOIN study_fields f USING (id_domaine)
)
SELECT concat_ws(',', CASE WHEN grouping(annee) = 0 THEN 'annee' END, CASE WHEN grouping(academie) = 0 THEN 'academie' END,
                 CASE WHEN grouping(domaine) = 0 THEN 'domaine' END, CASE WHEN grouping(niveau) = 0 THEN 'niveau' END) AS dims,
       annee, academie, domaine, niveau,
       count(DISTINCT id_form) AS n_programmes, count(DISTINCT id_etab) AS n_institutions,
       sum(capacite)::BIGINT AS total_capacite, sum(nb_voeux)::BIGINT AS total_voeux, sum(nb_admis)::BIGINT AS total_admis,
       (CASE WHEN count(taux_acces) > 0 THEN
         (2 * sum((taux_acces * 100)::HUGEINT) + count(taux_acces)) // (2 * count(taux_acces)) END)::DOUBLE / 100 AS taux_acces_moyen
FROM rows
GROUP BY CUBE (annee, academie, domaine, niveau)
