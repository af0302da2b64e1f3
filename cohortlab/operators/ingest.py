"""Validating the raw event log into curated rows and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import family_of


def ingest_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(curated, quarantine)`` of the raw event log.  Valid: code and date
    present and the code in a known family.  Quarantine keeps the input
    columns plus the first failing reason."""
    reason = (F.when(F.col("event_id").isNull(), "null_code")
              .when(F.col("event_date").isNull(), "null_date")
              .when(family_of("event_id").isNull(), "bad_family"))
    tagged = raw.withColumn("reason", reason)
    curated = (tagged.filter(F.col("reason").isNull())
               .select("patient_id", "event_id", "event_description", "event_date",
                       F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value")).alias("value"),
                       "loaded_at", family_of("event_id").alias("family")))
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return curated, quarantine
