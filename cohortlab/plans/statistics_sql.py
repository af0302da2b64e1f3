"""The cohort statistics script as Spark SQL over registered tables.

The views ``alive_events`` and ``dead_events`` split valid events by whether
the patient has a dated label-1 death record.  Each statement below is one of
the twelve reported results; record-length medians are exact and come from a
histogram of day spans (see :func:`cohortlab.operators.stats.exact_median`).
"""

VIEWS = {
    "valid_events": """
        SELECT patient_id, event_id, event_description, event_date,
               CASE WHEN isnan(value) THEN NULL ELSE value END AS value
        FROM {events} WHERE event_id IS NOT NULL AND event_date IS NOT NULL""",
    "deceased": """
        SELECT patient_id, min(death_date) AS death_date
        FROM {mortality} WHERE label = 1 AND death_date IS NOT NULL GROUP BY patient_id""",
    "alive_events": """
        SELECT v.* FROM valid_events v LEFT ANTI JOIN deceased d ON v.patient_id = d.patient_id""",
    "dead_events": """
        SELECT v.* FROM valid_events v LEFT SEMI JOIN deceased d ON v.patient_id = d.patient_id""",
}

# Events of both cohorts with their cohort, for statements that need both: the log is read once.
COHORT_EVENTS = """
    SELECT CASE WHEN d.patient_id IS NULL THEN 'alive' ELSE 'dead' END AS cohort,
           v.patient_id, v.event_id, v.event_date
    FROM {events} v LEFT JOIN {deceased} d ON v.patient_id = d.patient_id"""

PER_PATIENT = """
    SELECT cohort, patient_id, sum(n) AS n_events, count(1) AS n_encounters,
           datediff(max(event_date), min(event_date)) AS record_length
    FROM (SELECT cohort, patient_id, event_date, count(1) AS n FROM {events}
          GROUP BY cohort, patient_id, event_date)
    GROUP BY cohort, patient_id"""

# One aggregate per cohort serves the three summary sections.
SUMMARY = """
    SELECT cohort, count(1) AS n,
           avg(n_events) AS event_count_avg, min(n_events) AS event_count_min,
           max(n_events) AS event_count_max,
           avg(n_encounters) AS encounter_count_avg, min(n_encounters) AS encounter_count_min,
           max(n_encounters) AS encounter_count_max,
           avg(record_length) AS record_length_avg, min(record_length) AS record_length_min,
           max(record_length) AS record_length_max
    FROM {per_patient} GROUP BY cohort"""

# The five most frequent codes per cohort and family; ties by code.
TOP_CODES = """
    SELECT cohort, family, event_id, n, rank FROM (
      SELECT cohort, family, event_id, n,
             CAST(row_number() OVER (PARTITION BY cohort, family ORDER BY n DESC, event_id) AS INT) AS rank
      FROM (SELECT cohort, CASE WHEN startswith(event_id, 'DIAG') THEN 'DIAG'
                                WHEN startswith(event_id, 'LAB') THEN 'LAB'
                                WHEN startswith(event_id, 'DRUG') THEN 'DRUG' END AS family,
                   event_id, count(1) AS n
            FROM {events} GROUP BY cohort, event_id))
    WHERE family IS NOT NULL AND rank <= 5"""
