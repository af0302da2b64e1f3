"""SQL statements of what the outcome queries return."""

from cohortlab.plans.mortality_sql import CODE_COUNT_FEATURES_SQL, PATIENT_LABELS_SQL

_PROFILE = """
deaths AS (SELECT patient_id, min(death_date) AS death_date FROM mortality
           WHERE label = 1 AND death_date IS NOT NULL GROUP BY patient_id),
profile AS (SELECT e.patient_id, count(*) AS n, count(DISTINCT event_date) AS days,
                   min(event_date) AS first, max(event_date) AS last, any_value(d.death_date) AS death
            FROM patient_events e LEFT JOIN deaths d ON e.patient_id = d.patient_id
            WHERE event_id IS NOT NULL AND event_date IS NOT NULL GROUP BY e.patient_id)
"""

DEATH_RECORD_AVERAGES_SQL = f"""
WITH {_PROFILE},
records AS (SELECT count(*) AS k FROM mortality WHERE label = 1 AND death_date IS NOT NULL),
totals AS (SELECT coalesce(sum(n), 0) AS a, coalesce(sum(days), 0) AS b,
                  coalesce(sum(date_diff('day', first, last)), 0) AS c FROM profile WHERE death IS NOT NULL),
long AS (SELECT 'event_count' AS metric, a AS total FROM totals UNION ALL
         SELECT 'encounter_count', b FROM totals UNION ALL SELECT 'record_length', c FROM totals)
SELECT metric, total::BIGINT AS total, k AS n_death_records, total / k AS average FROM long, records WHERE k > 0
"""

SURVIVAL_CURVE_SQL = f"""
WITH {_PROFILE},
times AS (SELECT greatest(0, date_diff('day', first, coalesce(death, last))) AS t, death IS NOT NULL AS dead FROM profile),
steps AS (SELECT d.t AS day, (SELECT count(*) FROM times x WHERE x.t >= d.t) AS n_at_risk, count(*) AS n_deaths
          FROM times d WHERE dead GROUP BY d.t)
SELECT day::INT AS day, n_at_risk, n_deaths,
       (SELECT product(1 - s.n_deaths / s.n_at_risk) FROM steps s WHERE s.day <= steps.day) AS survival
FROM steps
"""

MORTALITY_ASSOCIATED_CODES_SQL = f"""
WITH counts AS ({CODE_COUNT_FEATURES_SQL}), labels AS ({PATIENT_LABELS_SQL}),
cells AS (SELECT event_id, sum(label)::BIGINT AS a, sum(1 - label)::BIGINT AS b,
                 (SELECT sum(label) FROM labels)::BIGINT AS dead, (SELECT sum(1 - label) FROM labels)::BIGINT AS alive
          FROM (SELECT DISTINCT patient_id, event_id FROM counts) JOIN labels USING (patient_id) GROUP BY event_id),
wide AS (SELECT event_id, a::DOUBLE AS a, b::DOUBLE AS b, (dead - a)::DOUBLE AS c, (alive - b)::DOUBLE AS d FROM cells)
SELECT event_id, a::BIGINT AS n_dead, b::BIGINT AS n_alive, (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)) AS odds_ratio,
       CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) <> 0
            THEN (a + b + c + d) * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d)) END AS chi_square
FROM wide
"""
