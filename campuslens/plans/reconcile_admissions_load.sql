-- What became of every delivered admissions line, per file that the loads read.
WITH f AS (SELECT lf.file_id, lf.path, lf.campaign_year FROM landed_files lf
           JOIN {source_guard} g ON g.file_id = lf.file_id WHERE g.accepted AND lf.kind = 'admissions'),
received AS (SELECT file_id, count(*) AS n, count(DISTINCT line_no) AS lines FROM admission_lines GROUP BY 1),
checked AS (
  SELECT s.file_id, s.line_no, v.accepted, s.campaign_year, s.uai, f.path,
         substring(coalesce(s.filiere_detaillee, 'Non renseigne'), 1, 255) AS libelle,
         CASE WHEN v.accepted THEN CAST(coalesce(round(s.nb_voeux, 0), 0) AS BIGINT) END AS voeux,
         CASE WHEN v.accepted THEN CAST(coalesce(round(s.nb_admis, 0), 0) AS BIGINT) END AS admis
  FROM {stage_admission_lines} s
  JOIN {validate_admission_lines} v ON v.file_id = s.file_id AND v.line_no = s.line_no
  JOIN f ON f.file_id = s.file_id
),
fate AS (
  SELECT *, accepted AND row_number() OVER (PARTITION BY accepted, campaign_year, uai, libelle
                                            ORDER BY path DESC, line_no DESC) = 1 AS stored
  FROM checked
),
t AS (
  SELECT file_id, count(*) AS staged, count(*) FILTER (NOT accepted) AS rejected,
         count(*) FILTER (accepted AND NOT stored) AS overwritten, count(*) FILTER (stored) AS stored,
         sum(voeux) FILTER (stored) AS vs, sum(voeux) FILTER (NOT stored) AS vo,
         sum(admis) FILTER (stored) AS ads, sum(admis) FILTER (NOT stored) AS ao
  FROM fate GROUP BY 1
)
SELECT f.file_id, f.path, f.campaign_year, coalesce(r.n, 0) AS received, coalesce(r.n - r.lines, 0) AS repeated,
       coalesce(r.lines, 0) - coalesce(t.staged, 0) AS quarantined, coalesce(t.rejected, 0) AS rejected,
       coalesce(t.overwritten, 0) AS overwritten, coalesce(t.stored, 0) AS stored,
       CAST(coalesce(vs, 0) AS BIGINT) AS voeux_stored, CAST(coalesce(vo, 0) AS BIGINT) AS voeux_overwritten,
       CAST(coalesce(ads, 0) AS BIGINT) AS admis_stored, CAST(coalesce(ao, 0) AS BIGINT) AS admis_overwritten
FROM f LEFT JOIN received r ON r.file_id = f.file_id LEFT JOIN t ON t.file_id = f.file_id
