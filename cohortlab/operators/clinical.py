"""Typing raw clinical extracts into diagnostic, lab and medication records.

The extracts hold text: zoned ISO-8601 times, names as typed and lab results
as strings.  Rows that cannot be typed are routed to a quarantine frame with
their source table and reason instead of being silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import utc_date_from_iso

RECORD_COLS = ["source", "patient_id", "event_date", "name", "value"]


def _blank(c):
    return c.isNull() | (F.trim(c) == "")


# Casts alone would also take "5f", "7d", "0x1p3" and "inf" for numbers.
DECIMAL = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def _lab_number(text):
    """The lab result as a double, NULL unless the text is a decimal number."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def as_text(df: DataFrame) -> DataFrame:
    """Every column as a string, the form raw extracts arrive in."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def diagnostic_candidates(encounters: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    """Diagnoses with their visit's member and time (matched on the visit key
    as text); unmatched visits keep a NULL member and time."""
    enc = encounters.select("encounter_id", "member_id", "encounter_datetime")
    return encounter_dx.join(enc, "encounter_id", "left")


def type_records(encounters: DataFrame, encounter_dx: DataFrame, lab_results: DataFrame,
                 medication_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(records, quarantine)``.

    The extracts are taken as text (any typed column is cast to string
    first).  ``records``: source, patient_id, event_date (UTC day), name (as
    given), value (labs only).  ``quarantine``: source_table, reason and the
    raw row as a JSON string.
    """
    encounters, encounter_dx = as_text(encounters), as_text(encounter_dx)
    lab_results, medication_orders = as_text(lab_results), as_text(medication_orders)
    dx = diagnostic_candidates(encounters, encounter_dx)
    dx_date = utc_date_from_iso(F.col("encounter_datetime"))
    dx_reason = (F.when(F.col("member_id").isNull(), "unmatched_encounter")
                 .when(dx_date.isNull(), "bad_time")
                 .when(_blank(F.col("code")), "missing_name"))
    dx_t = dx.withColumn("_reason", dx_reason).withColumn("_date", dx_date)

    lab_date = utc_date_from_iso(F.col("date_resulted"))
    lab_value = _lab_number("numeric_result")
    lab_reason = (F.when(lab_date.isNull(), "bad_time")
                  .when(_blank(F.col("result_name")), "missing_name")
                  .when(lab_value.isNull(), "bad_value"))
    lab_t = lab_results.withColumn("_reason", lab_reason).withColumn("_date", lab_date) \
        .withColumn("_value", lab_value)

    med_date = utc_date_from_iso(F.col("order_date"))
    med_reason = (F.when(med_date.isNull(), "bad_time")
                  .when(_blank(F.col("medication")), "missing_name"))
    med_t = medication_orders.withColumn("_reason", med_reason).withColumn("_date", med_date)

    null_double = F.lit(None).cast("double")
    records = (
        dx_t.filter(F.col("_reason").isNull()).select(
            F.lit("diagnostic").alias("source"), F.col("member_id").alias("patient_id"),
            F.col("_date").alias("event_date"), F.col("code").alias("name"), null_double.alias("value"))
        .unionByName(lab_t.filter(F.col("_reason").isNull()).select(
            F.lit("lab").alias("source"), F.col("member_id").alias("patient_id"),
            F.col("_date").alias("event_date"), F.col("result_name").alias("name"),
            F.col("_value").alias("value")))
        .unionByName(med_t.filter(F.col("_reason").isNull()).select(
            F.lit("medication").alias("source"), F.col("member_id").alias("patient_id"),
            F.col("_date").alias("event_date"), F.col("medication").alias("name"),
            null_double.alias("value"))))

    def quarantined(df, table, cols):
        return df.filter(F.col("_reason").isNotNull()).select(
            F.lit(table).alias("source_table"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*cols)).alias("raw"))
    quarantine = (quarantined(dx_t, "encounter_dx", ["encounter_id", "code", "dx_priority",
                                                     "member_id", "encounter_datetime"])
                  .unionByName(quarantined(lab_t, "lab_results", lab_results.columns))
                  .unionByName(quarantined(med_t, "medication_orders", medication_orders.columns)))
    return records, quarantine


def candidate_lists(candidate_codes: DataFrame) -> DataFrame:
    """Candidate lists lower-cased (not trimmed) and without repeats."""
    return candidate_codes.select("list_name", F.lower("code").alias("code")).distinct()


MAX_BROADCAST_LIST = 100_000


def filter_candidates(records: DataFrame, candidates: DataFrame, list_name: str) -> DataFrame:
    """Records whose lower-cased name is on the named list.  A list is a few
    dozen names, so it is broadcast once its size is checked; a list beyond
    the limit is joined by a shuffle instead."""
    codes = candidates.filter(F.col("list_name") == list_name).select(F.col("code").alias("_code"))
    small = codes.limit(MAX_BROADCAST_LIST + 1).count() <= MAX_BROADCAST_LIST
    side = F.broadcast(codes) if small else codes
    return records.join(side, F.lower(F.col("name")) == F.col("_code"), "left_semi")


FAMILY_OF_SOURCE = {"diagnostic": "diagnostic", "medication": "medication", "lab": "lab"}


def family_features(records: DataFrame, source: str, candidates: DataFrame | None = None,
                    list_name: str | None = None) -> DataFrame:
    """Per patient and name: record count (diagnoses, medicines) or mean value
    (labs), as ``patient_id, feature, value``."""
    rows = records.filter(F.col("source") == source)
    if candidates is not None and list_name is not None:
        rows = filter_candidates(rows, candidates, list_name)
    agg = F.avg("value") if source == "lab" else F.count(F.lit(1)).cast("double")
    return rows.groupBy("patient_id", F.col("name").alias("feature")).agg(agg.alias("value"))
