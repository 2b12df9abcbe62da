-- The three most selective programmes of each district for campaign 2023.
WITH r AS (
  SELECT i.academie, p.libelle, i.nom, a.taux_acces, a.nb_voeux, p.niveau,
         row_number() OVER (PARTITION BY i.academie
                            ORDER BY a.taux_acces, i.uai COLLATE "binary", p.libelle COLLATE "binary") AS rang
  FROM admission_stats a
  JOIN programmes p ON p.id_form = a.id_form
  JOIN institutions i ON i.id_etab = p.id_etab
  JOIN campaigns c ON c.id_campagne = a.id_campagne
  WHERE c.annee = 2023 AND a.taux_acces IS NOT NULL AND i.academie IS NOT NULL AND a.nb_voeux > 50
)
SELECT academie, CAST(rang AS INTEGER) AS rang, substring(libelle, 1, 70) AS formation,
       substring(nom, 1, 50) AS etablissement, taux_acces, nb_voeux, niveau
FROM r WHERE rang <= 3
ORDER BY academie, rang
