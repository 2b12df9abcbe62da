-- Most selective programmes of campaign 2023: top 20 by access rate, uai, label; rank within field.
WITH kept AS (
  SELECT i.nom, i.academie, i.uai, f.libelle AS domaine, p.niveau, p.libelle, a.taux_acces,
         a.nb_admis, a.nb_voeux, c.annee,
         rank() OVER (PARTITION BY f.id_domaine ORDER BY a.taux_acces) AS rang
  FROM admission_stats a
  JOIN programmes p ON p.id_form = a.id_form
  JOIN institutions i ON i.id_etab = p.id_etab
  JOIN study_fields f ON f.id_domaine = p.id_domaine
  JOIN campaigns c ON c.id_campagne = a.id_campagne
  WHERE c.annee = 2023 AND a.taux_acces IS NOT NULL AND a.taux_acces > 0 AND a.nb_voeux > 10
    AND p.libelle <> 'Non renseigne' AND f.libelle <> 'Autre' AND p.niveau <> 'Autre'
)
SELECT substring(nom, 1, 60) AS etablissement, academie, domaine, niveau,
       substring(libelle, 1, 80) AS formation, taux_acces, nb_admis, nb_voeux,
       CAST(rang AS INTEGER) AS rang_selectivite, CAST(annee AS SMALLINT) AS annee
FROM kept
ORDER BY taux_acces, uai COLLATE "binary", libelle COLLATE "binary"
LIMIT 20
