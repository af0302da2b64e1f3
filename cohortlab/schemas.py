"""Declared schemas of the input tables and of the canonical frames."""

from pyspark.sql import types as T

PATIENT_EVENTS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_description", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# The five-column event file of the offline pipelines (no load time).
EVENTS_FILE = T.StructType(PATIENT_EVENTS.fields[:5])

MORTALITY = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("death_date", T.DateType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
])

SCORING_EVENTS = EVENTS_FILE

FEATURE_MAP = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("event_id", T.StringType()),
])

# Raw clinical extracts: every column is read as text except the numeric keys.
ENCOUNTERS = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("encounter_datetime", T.StringType()),
    T.StructField("encounter_type", T.StringType()),
])

ENCOUNTER_DX = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("dx_priority", T.IntegerType()),
])

LAB_RESULTS = T.StructType([
    T.StructField("member_id", T.StringType()),
    T.StructField("date_resulted", T.StringType()),
    T.StructField("result_name", T.StringType()),
    T.StructField("numeric_result", T.StringType()),
    T.StructField("units", T.StringType()),
])

MEDICATION_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("medication", T.StringType()),
    T.StructField("dose", T.StringType()),
])

# Typed already, but with names as written in the extracts.
NEW_MEMBER_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("record_date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

CANDIDATE_CODES = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("code", T.StringType()),
])

PHENOTYPE_CRITERIA = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("match", T.StringType()),
    T.StructField("limit_value", T.DoubleType()),
])

TABLES = {
    "patient_events": PATIENT_EVENTS,
    "mortality": MORTALITY,
    "scoring_events": SCORING_EVENTS,
    "feature_map": FEATURE_MAP,
    "encounters": ENCOUNTERS,
    "encounter_dx": ENCOUNTER_DX,
    "lab_results": LAB_RESULTS,
    "medication_orders": MEDICATION_ORDERS,
    "new_member_records": NEW_MEMBER_RECORDS,
    "candidate_codes": CANDIDATE_CODES,
    "phenotype_criteria": PHENOTYPE_CRITERIA,
}

# Typed clinical records, the union of diagnostic, lab and medication rows.
CLINICAL_RECORDS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

# Labelled sparse samples in coordinate-array form.
SAMPLES = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("feature_ids", T.ArrayType(T.IntegerType())),
    T.StructField("feature_values", T.ArrayType(T.DoubleType())),
])

LINEAR_MODEL = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("feature_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])
