"""Event-log queries against their plain-SQL statements, at sf0.01 and on the
small table copy with nulls, repeats and repeated keys."""

import pytest

from cohortlab.plans import mortality as q
from cohortlab.plans import mortality_sql as s
from oracle_util import assert_matches

CASES = [
    (q.labelled_events, s.LABELLED_EVENTS_SQL),
    (q.alive_events, s.ALIVE_EVENTS_SQL),
    (q.dead_events, s.DEAD_EVENTS_SQL),
    (q.patient_index_dates, s.PATIENT_INDEX_DATES_SQL),
    (q.aligned_events, s.ALIGNED_EVENTS_SQL),
    (q.observation_window_events, s.OBSERVATION_WINDOW_EVENTS_SQL),
    (q.lab_trend_features, s.LAB_TREND_FEATURES_SQL),
    (q.code_count_features, s.CODE_COUNT_FEATURES_SQL),
    (q.code_vocabulary, s.CODE_VOCABULARY_SQL),
    (q.encoded_features, s.ENCODED_FEATURES_SQL),
    (q.max_normalized_features, s.MAX_NORMALIZED_FEATURES_SQL),
    (q.patient_sparse_vectors, s.PATIENT_SPARSE_VECTORS_SQL),
    (q.patient_labels, s.PATIENT_LABELS_SQL),
    (q.patient_event_profile, s.PATIENT_EVENT_PROFILE_SQL),
    (q.heart_cohort_statistics, s.HEART_COHORT_STATISTICS_SQL),
    (q.top_codes_by_cohort, s.TOP_CODES_BY_COHORT_SQL),
    (q.death_records, s.DEATH_RECORDS_SQL),
    (q.heart_feature_etl, s.HEART_FEATURE_ETL_SQL),
    (q.unlabeled_patient_features, s.UNLABELED_PATIENT_FEATURES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, fn, sql):
    assert_matches(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_matches(fn(spark, odd_dir), odd_dir, sql)
