"""Plain-SQL statements of the event-log queries, for checking the Spark plans
against an independent engine (DuckDB) over the same tables registered as
views under their own names.  Each constant states what one query returns."""

_BASE = """
WITH valid AS (
  SELECT patient_id, event_id, event_description, event_date,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM patient_events
  WHERE event_id IS NOT NULL AND event_date IS NOT NULL),
dead AS (
  SELECT patient_id, min(death_date) AS death_date
  FROM mortality WHERE label = 1 AND death_date IS NOT NULL
  GROUP BY patient_id),
idx AS (
  SELECT coalesce(l.patient_id, d.patient_id) AS patient_id,
         coalesce(d.death_date - INTERVAL 30 DAY, l.last_date)::DATE AS index_date,
         CASE WHEN d.patient_id IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM (SELECT patient_id, max(event_date) AS last_date FROM valid GROUP BY patient_id) l
  FULL OUTER JOIN dead d ON l.patient_id = d.patient_id),
aligned AS (
  SELECT v.patient_id, v.event_id, v.value, v.event_date, i.label,
         CAST(i.index_date - v.event_date AS INTEGER) AS days_before_index
  FROM valid v JOIN idx i ON v.patient_id = i.patient_id),
kept AS (
  SELECT * FROM aligned
  WHERE days_before_index BETWEEN 0 AND 2000 AND value IS NOT NULL),
counts AS (
  SELECT patient_id, label, event_id, count(*) AS cnt FROM kept GROUP BY ALL),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY event_id) - 1 AS INTEGER) AS feature_id, event_id
  FROM (SELECT DISTINCT event_id FROM kept)),
enc AS (
  SELECT c.patient_id, c.label, v.feature_id, c.cnt FROM counts c JOIN vocab v USING (event_id)),
norm AS (
  SELECT patient_id, label, feature_id,
         cnt / max(cnt) OVER (PARTITION BY feature_id) AS value FROM enc),
profile AS (
  SELECT v.patient_id, count(*) AS n_events, count(DISTINCT v.event_date) AS n_encounters,
         min(v.event_date) AS first_date, max(v.event_date) AS last_date,
         CAST(max(v.event_date) - min(v.event_date) AS INTEGER) AS record_length,
         CAST(sum(CASE WHEN v.value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_missing,
         CASE WHEN d.patient_id IS NULL THEN 0 ELSE 1 END AS label
  FROM valid v LEFT JOIN dead d USING (patient_id)
  GROUP BY v.patient_id, d.patient_id)
"""

LABELLED_EVENTS_SQL = _BASE + """
SELECT v.patient_id, v.event_id, v.event_date, v.value,
       CASE WHEN d.patient_id IS NULL THEN 0 ELSE 1 END AS label
FROM valid v LEFT JOIN dead d USING (patient_id)"""

ALIVE_EVENTS_SQL = _BASE + """
SELECT patient_id, event_id, event_description, event_date, value
FROM valid WHERE patient_id NOT IN (SELECT patient_id FROM dead)"""

DEAD_EVENTS_SQL = _BASE + """
SELECT patient_id, event_id, event_description, event_date, value
FROM valid WHERE patient_id IN (SELECT patient_id FROM dead)"""

PATIENT_INDEX_DATES_SQL = _BASE + "SELECT patient_id, index_date, label FROM idx"

ALIGNED_EVENTS_SQL = _BASE + "SELECT patient_id, event_id, value, label, days_before_index FROM aligned"

OBSERVATION_WINDOW_EVENTS_SQL = _BASE + "SELECT patient_id, event_id, value, event_date, label FROM kept"

CODE_COUNT_FEATURES_SQL = _BASE + "SELECT patient_id, event_id, cnt AS count FROM counts"

LAB_TREND_FEATURES_SQL = _BASE + """, labs AS (
  SELECT *, max(event_date) OVER (PARTITION BY patient_id, event_id) AS last_date
  FROM kept WHERE event_id LIKE 'LAB%' AND isfinite(value))
SELECT patient_id, event_id, label, count(*) AS n_values,
       avg(value) FILTER (event_date = last_date) AS last_value,
       min(days_before_index) AS days_since_last, avg(value) AS mean_value,
       CASE WHEN count(DISTINCT event_date) > 1
            THEN 365.25 * regr_slope(value, -days_before_index) END AS slope_per_year
FROM labs GROUP BY patient_id, event_id, label"""

CODE_VOCABULARY_SQL = _BASE + "SELECT feature_id, event_id AS feature FROM vocab"

ENCODED_FEATURES_SQL = _BASE + "SELECT patient_id, feature_id, cnt AS count FROM enc"

MAX_NORMALIZED_FEATURES_SQL = _BASE + "SELECT patient_id, feature_id, value FROM norm"

PATIENT_SPARSE_VECTORS_SQL = _BASE + """
SELECT patient_id,
       list(feature_id ORDER BY feature_id) AS feature_ids,
       list(value ORDER BY feature_id) AS feature_values,
       (SELECT count(*) FROM vocab)::INTEGER AS size
FROM norm GROUP BY patient_id"""

PATIENT_LABELS_SQL = _BASE + "SELECT DISTINCT patient_id, label FROM kept"

PATIENT_EVENT_PROFILE_SQL = _BASE + "SELECT * FROM profile"

HEART_COHORT_STATISTICS_SQL = _BASE + """
SELECT CASE WHEN label = 1 THEN 'dead' ELSE 'alive' END AS cohort,
       avg(n_events) AS event_count_avg, min(n_events) AS event_count_min, max(n_events) AS event_count_max,
       avg(n_encounters) AS encounter_count_avg, min(n_encounters) AS encounter_count_min,
       max(n_encounters) AS encounter_count_max,
       avg(record_length) AS record_length_avg, min(record_length) AS record_length_min,
       max(record_length) AS record_length_max
FROM profile GROUP BY 1"""

TOP_CODES_BY_COHORT_SQL = _BASE + """
SELECT cohort, family, CAST(rnk AS INTEGER) AS rank, event_id, n FROM (
  SELECT cohort, family, event_id, n,
         row_number() OVER (PARTITION BY cohort, family ORDER BY n DESC, event_id) AS rnk
  FROM (
    SELECT CASE WHEN d.patient_id IS NULL THEN 'alive' ELSE 'dead' END AS cohort,
           CASE WHEN starts_with(event_id, 'DIAG') THEN 'DIAG'
                WHEN starts_with(event_id, 'DRUG') THEN 'DRUG'
                WHEN starts_with(event_id, 'LAB') THEN 'LAB' END AS family,
           event_id, count(*) AS n
    FROM valid v LEFT JOIN dead d USING (patient_id)
    GROUP BY ALL) c
  WHERE family IS NOT NULL)
WHERE rnk <= 5"""

DEATH_RECORDS_SQL = """
SELECT patient_id, min(death_date) AS death_date, count(*) AS n_records,
       max(recorded_at) AS last_recorded_at
FROM mortality WHERE label = 1 AND death_date IS NOT NULL GROUP BY patient_id"""

HEART_FEATURE_ETL_SQL = _BASE + """,
hc AS (SELECT c.patient_id, c.label, m.idx, c.cnt FROM counts c JOIN feature_map m USING (event_id)),
hn AS (SELECT patient_id, label, idx, cnt / max(cnt) OVER (PARTITION BY idx) AS value FROM hc)
SELECT patient_id, label, list(idx ORDER BY idx) AS feature_ids,
       list(value ORDER BY idx) AS feature_values
FROM hn GROUP BY patient_id, label"""

UNLABELED_PATIENT_FEATURES_SQL = _BASE + """,
hc AS (SELECT c.patient_id, m.idx, c.cnt FROM counts c JOIN feature_map m USING (event_id)),
tmax AS (SELECT idx, max(cnt) AS mx FROM hc GROUP BY idx),
nc AS (
  SELECT s.patient_id, m.idx, count(*) AS cnt
  FROM scoring_events s JOIN feature_map m USING (event_id)
  WHERE s.event_id IS NOT NULL AND s.event_date IS NOT NULL
    AND s.value IS NOT NULL AND NOT isnan(s.value)
  GROUP BY ALL),
nmax AS (SELECT idx, max(cnt) AS mx FROM nc GROUP BY idx),
nn AS (
  SELECT nc.patient_id, nc.idx, nc.cnt / coalesce(t.mx, n.mx) AS value
  FROM nc JOIN nmax n USING (idx) LEFT JOIN tmax t USING (idx))
SELECT patient_id, list(idx ORDER BY idx) AS feature_ids, list(value ORDER BY idx) AS feature_values
FROM nn GROUP BY patient_id"""

COHORT_STATISTICS_REPORT_SQL = _BASE + """,
pp AS (
  SELECT CASE WHEN d.patient_id IS NULL THEN 'alive' ELSE 'dead' END AS cohort,
         count(*) AS n_events, count(DISTINCT event_date) AS n_encounters,
         CAST(max(event_date) - min(event_date) AS INTEGER) AS record_length
  FROM valid v LEFT JOIN dead d USING (patient_id)
  GROUP BY v.patient_id, d.patient_id),
m AS (
  SELECT cohort, 'event_count' AS section, n_events::DOUBLE AS x FROM pp
  UNION ALL SELECT cohort, 'encounter_count', n_encounters::DOUBLE FROM pp
  UNION ALL SELECT cohort, 'record_length', record_length::DOUBLE FROM pp),
tc AS (
  SELECT CASE WHEN d.patient_id IS NULL THEN 'alive' ELSE 'dead' END AS cohort,
         CASE WHEN starts_with(event_id, 'DIAG') THEN 'top_diag'
              WHEN starts_with(event_id, 'LAB') THEN 'top_lab'
              WHEN starts_with(event_id, 'DRUG') THEN 'top_drug' END AS section,
         event_id, count(*) AS n
  FROM valid v LEFT JOIN dead d USING (patient_id) GROUP BY ALL)
SELECT section, cohort, 'avg' AS stat, NULL AS code, avg(x) AS value FROM m GROUP BY ALL
UNION ALL SELECT section, cohort, 'min', NULL, min(x) FROM m GROUP BY ALL
UNION ALL SELECT section, cohort, 'max', NULL, max(x) FROM m GROUP BY ALL
UNION ALL SELECT section, cohort, 'median', NULL, quantile_cont(x, 0.5) FROM m
          WHERE section = 'record_length' GROUP BY ALL
UNION ALL SELECT section, cohort, CAST(rnk AS VARCHAR), event_id, n::DOUBLE FROM (
  SELECT *, row_number() OVER (PARTITION BY section, cohort ORDER BY n DESC, event_id) AS rnk
  FROM tc WHERE section IS NOT NULL) WHERE rnk <= 5"""

PATIENT_EVENTS_INGEST_SQL = """
SELECT patient_id, event_id, event_description, event_date,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at,
       CASE WHEN starts_with(event_id, 'DIAG') THEN 'DIAG'
            WHEN starts_with(event_id, 'DRUG') THEN 'DRUG' ELSE 'LAB' END AS family
FROM patient_events
WHERE event_id IS NOT NULL AND event_date IS NOT NULL
  AND (starts_with(event_id, 'DIAG') OR starts_with(event_id, 'DRUG') OR starts_with(event_id, 'LAB'))"""

PATIENT_EVENTS_QUARANTINE_SQL = """
SELECT patient_id, event_id, event_description, event_date, value, loaded_at,
       CASE WHEN event_id IS NULL THEN 'null_code'
            WHEN event_date IS NULL THEN 'null_date' ELSE 'bad_family' END AS reason
FROM patient_events
WHERE event_id IS NULL OR event_date IS NULL
   OR NOT (starts_with(event_id, 'DIAG') OR starts_with(event_id, 'DRUG') OR starts_with(event_id, 'LAB'))"""
