-- Stored admission facts whose figures contradict each other.
WITH r AS (
  SELECT id_ps, id_form, id_campagne,
         list_filter([CASE WHEN nb_admis > nb_voeux THEN 'admitted_over_applications' END,
                      CASE WHEN CAST(nb_admis AS BIGINT) > 2 * CAST(capacite AS BIGINT) THEN 'admitted_over_twice_capacity' END,
                      CASE WHEN taux_acces = 0 AND nb_admis > 0 THEN 'zero_rate_with_admitted' END], lambda x: x IS NOT NULL) AS reasons
  FROM admission_stats
)
SELECT * FROM r WHERE len(reasons) > 0
