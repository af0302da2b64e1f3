"""Plain-SQL statements of the clinical-extract queries, for checking the
Spark plans against DuckDB over the same tables registered under their names.
The phenotype rules are stated here with joins against the criteria table."""

_RECORDS = r"""
WITH enc AS (
  SELECT encounter_id, member_id,
         CASE WHEN regexp_full_match(encounter_datetime,
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:\d{2})?)')
              THEN CAST(TRY_CAST(encounter_datetime AS TIMESTAMPTZ) AS DATE) END AS d
  FROM encounters),
lab AS (
  SELECT member_id, result_name,
         CASE WHEN regexp_full_match(date_resulted,
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:\d{2})?)')
              THEN CAST(TRY_CAST(date_resulted AS TIMESTAMPTZ) AS DATE) END AS d,
         TRY_CAST(numeric_result AS DOUBLE) AS v
  FROM lab_results),
med AS (
  SELECT member_id, medication,
         CASE WHEN regexp_full_match(order_date,
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:\d{2})?)')
              THEN CAST(TRY_CAST(order_date AS TIMESTAMPTZ) AS DATE) END AS d
  FROM medication_orders),
records AS (
  SELECT 'diagnostic' AS source, e.member_id AS patient_id, e.d AS event_date, x.code AS name,
         CAST(NULL AS DOUBLE) AS value
  FROM encounter_dx x JOIN enc e USING (encounter_id)
  WHERE e.d IS NOT NULL AND x.code IS NOT NULL AND trim(x.code) <> ''
  UNION ALL
  SELECT 'lab', member_id, d, result_name, v FROM lab
  WHERE d IS NOT NULL AND result_name IS NOT NULL AND trim(result_name) <> ''
    AND v IS NOT NULL AND NOT isnan(v)
  UNION ALL
  SELECT 'medication', member_id, d, medication, NULL FROM med
  WHERE d IS NOT NULL AND medication IS NOT NULL AND trim(medication) <> ''),
crit AS (
  SELECT list_name, lower(trim(code)) AS code, match, limit_value FROM phenotype_criteria),
r AS (SELECT *, lower(trim(name)) AS n FROM records),
pat AS (SELECT DISTINCT patient_id FROM records),
t1dx AS (SELECT DISTINCT patient_id FROM r JOIN crit c ON c.list_name = 't1dm_dx' AND r.n = c.code
         WHERE r.source = 'diagnostic'),
t2dx AS (SELECT DISTINCT patient_id FROM r JOIN crit c ON c.list_name = 't2dm_dx' AND r.n = c.code
         WHERE r.source = 'diagnostic'),
t1med AS (SELECT patient_id, min(event_date) AS d FROM r
          JOIN crit c ON c.list_name = 't1dm_med' AND r.n = c.code
          WHERE r.source = 'medication' GROUP BY patient_id),
t2med AS (SELECT patient_id, min(event_date) AS d FROM r
          JOIN crit c ON c.list_name = 't2dm_med' AND r.n = c.code
          WHERE r.source = 'medication' GROUP BY patient_id),
cases AS (
  SELECT p.patient_id,
         CASE WHEN a.patient_id IS NULL THEN 1
              WHEN b.patient_id IS NULL THEN 2
              WHEN b.d < a.d THEN 3 END AS path
  FROM pat p JOIN t2dx USING (patient_id)
  LEFT JOIN t1med a USING (patient_id) LEFT JOIN t2med b USING (patient_id)
  WHERE p.patient_id NOT IN (SELECT patient_id FROM t1dx)),
case_rows AS (SELECT * FROM cases WHERE path IS NOT NULL),
glucose AS (
  SELECT patient_id, count(*) AS n_glucose_labs FROM r
  WHERE r.source = 'lab' AND EXISTS (
    SELECT 1 FROM crit c WHERE c.list_name = 'glucose_test' AND contains(r.n, c.code))
  GROUP BY patient_id),
abnormal AS (
  SELECT DISTINCT patient_id FROM r JOIN crit c ON r.n = c.code
  WHERE r.source = 'lab' AND ((c.list_name = 'abnormal_lab_ge' AND r.value >= c.limit_value)
                           OR (c.list_name = 'abnormal_lab_gt' AND r.value > c.limit_value))),
dmdx AS (
  SELECT DISTINCT patient_id FROM r JOIN crit c ON c.list_name = 'dm_related_dx'
    AND ((c.match = 'exact' AND r.n = c.code) OR (c.match = 'prefix' AND starts_with(r.n, c.code)))
  WHERE r.source = 'diagnostic'),
controls AS (
  SELECT g.patient_id, g.n_glucose_labs FROM glucose g
  WHERE g.patient_id NOT IN (SELECT patient_id FROM case_rows)
    AND g.patient_id NOT IN (SELECT patient_id FROM abnormal)
    AND g.patient_id NOT IN (SELECT patient_id FROM dmdx)),
labels AS (
  SELECT p.patient_id,
         CASE WHEN c.patient_id IS NOT NULL THEN 1 WHEN k.patient_id IS NOT NULL THEN 2 ELSE 3 END
           AS phenotype,
         coalesce(c.path, 0) AS path
  FROM pat p LEFT JOIN case_rows c USING (patient_id) LEFT JOIN controls k USING (patient_id)),
cands AS (SELECT DISTINCT list_name, lower(code) AS code FROM candidate_codes),
fam AS (
  SELECT patient_id, 'diagnostic' AS family, name AS feature, count(*)::DOUBLE AS value, lower(name) AS ln
  FROM records WHERE source = 'diagnostic' GROUP BY patient_id, name
  UNION ALL
  SELECT patient_id, 'medication', name, count(*)::DOUBLE, lower(name)
  FROM records WHERE source = 'medication' GROUP BY patient_id, name
  UNION ALL
  SELECT patient_id, 'lab', name, avg(value), lower(name)
  FROM records WHERE source = 'lab' GROUP BY patient_id, name),
fam_filtered AS (
  SELECT f.* FROM fam f WHERE EXISTS (
    SELECT 1 FROM cands c WHERE c.code = f.ln AND c.list_name =
      CASE f.family WHEN 'diagnostic' THEN 'icd9' WHEN 'medication' THEN 'med' ELSE 'lab' END))
"""


def _vectors(source: str) -> str:
    return _RECORDS + f""",
idx AS (SELECT family, feature,
               CAST(row_number() OVER (ORDER BY family, feature) - 1 AS INTEGER) AS feature_id
        FROM (SELECT DISTINCT family, feature FROM {source}))
SELECT f.patient_id, list(i.feature_id ORDER BY i.feature_id) AS feature_ids,
       list(f.value ORDER BY i.feature_id) AS feature_values,
       (SELECT count(*) FROM idx)::INTEGER AS n_features
FROM {source} f JOIN idx i USING (family, feature)
GROUP BY f.patient_id"""


CLINICAL_RECORDS_LOAD_SQL = _RECORDS + "SELECT source, patient_id, event_date, name, value FROM records"

T2DM_PHENOTYPE_LABELS_SQL = _RECORDS + "SELECT patient_id, phenotype FROM labels"

T2DM_CASE_PATHS_SQL = _RECORDS + "SELECT patient_id, path FROM case_rows"

DIABETES_TREATMENT_PATHWAYS_SQL = _RECORDS + """,
firsts AS (
  SELECT r.patient_id, r.n, min(r.event_date) AS d FROM r
  JOIN case_rows USING (patient_id)
  WHERE r.source = 'medication' AND r.n IN (SELECT code FROM crit WHERE list_name IN ('t1dm_med', 't2dm_med'))
  GROUP BY r.patient_id, r.n),
steps AS (SELECT patient_id, d, string_agg(n, ' + ' ORDER BY n) AS step FROM firsts GROUP BY patient_id, d),
paths AS (
  SELECT patient_id, string_agg(step, ' > ' ORDER BY d) AS pathway, max(d) - min(d) AS days
  FROM steps GROUP BY patient_id)
SELECT coalesce(pathway, '') AS pathway, count(*) AS n_patients,
       count(*) / (SELECT count(*) FROM case_rows) AS share, avg(days) AS mean_days
FROM case_rows LEFT JOIN paths USING (patient_id) GROUP BY coalesce(pathway, '')"""

T2DM_CONTROLS_SQL = _RECORDS + "SELECT patient_id, n_glucose_labs FROM controls"

PHENOTYPE_COUNTS_SQL = _RECORDS + """
SELECT CAST(phenotype AS INTEGER) AS phenotype, CAST(path AS INTEGER) AS path, count(*) AS n_patients
FROM labels GROUP BY ALL"""

CANDIDATE_CODE_LISTS_SQL = "SELECT DISTINCT list_name, lower(code) AS code FROM candidate_codes"

DIAGNOSIS_COUNT_FEATURES_SQL = _RECORDS + """
SELECT patient_id, feature, value FROM fam_filtered WHERE family = 'diagnostic'"""

MEDICATION_COUNT_FEATURES_SQL = _RECORDS + """
SELECT patient_id, feature, value FROM fam_filtered WHERE family = 'medication'"""

LAB_MEAN_FEATURES_SQL = _RECORDS + """
SELECT patient_id, feature, value FROM fam_filtered WHERE family = 'lab'"""

PHENOTYPE_FEATURE_VECTORS_SQL = _vectors("fam")

PHENOTYPE_FILTERED_FEATURE_VECTORS_SQL = _vectors("fam_filtered")

CLUSTER_PURITY_SQL = _RECORDS + """,
assigned AS (
  SELECT CAST(coalesce(k.n, 0) % 3 AS INTEGER) AS cluster, l.phenotype AS class
  FROM labels l LEFT JOIN (
    SELECT patient_id, count(DISTINCT name) AS n FROM records
    WHERE source = 'diagnostic' GROUP BY patient_id) k USING (patient_id)),
best AS (SELECT cluster, max(n) AS b FROM (
  SELECT cluster, class, count(*) AS n FROM assigned GROUP BY ALL) GROUP BY cluster)
SELECT (SELECT sum(b) FROM best) / (SELECT count(*) FROM assigned) AS purity,
       (SELECT count(*) FROM assigned) AS n_patients,
       (SELECT count(*) FROM best) AS n_clusters
WHERE (SELECT count(*) FROM assigned) > 0"""

PHENOTYPE_FEATURE_PROFILE_SQL = _RECORDS + """
SELECT CAST(l.phenotype AS INTEGER) AS phenotype, f.family, f.feature, count(*) AS n_patients,
       count(*) / any_value(s.n) AS share, avg(f.value) AS mean_value
FROM fam f JOIN labels l USING (patient_id)
JOIN (SELECT phenotype, count(*) AS n FROM labels GROUP BY phenotype) s ON s.phenotype = l.phenotype
GROUP BY l.phenotype, f.family, f.feature"""
