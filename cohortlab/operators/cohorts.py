"""Cohorts: valid events, death records, labels, index dates and the
observation window.

A patient is *dead* when the death records hold a label-1 row with a date for
it; the earliest such date is its death date.  Everyone else is alive.  Death
records are reduced to one row per patient before any join, so repeated or
conflicting records never multiply events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import family_of, nan_to_null

PREDICTION_GAP_DAYS = 30
OBSERVATION_DAYS = 2000


EVENT_COLUMNS = ("patient_id", "event_id", "event_description", "event_date", "value")


def normalize_events(raw: DataFrame, columns: dict[str, str] | None = None,
                     date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Select and rename the event columns of a raw frame and type them.

    ``columns`` maps canonical names (patient_id, event_id,
    event_description, event_date, value) to the raw frame's names; text
    dates are parsed with ``date_format`` and unparsable ones become NULL.
    """
    columns = {c: c for c in EVENT_COLUMNS} | dict(columns or {})
    date_col = F.col(columns["event_date"])
    raw_date = dict(raw.dtypes).get(columns["event_date"])
    event_date = (F.try_to_date(date_col.cast("string"), date_format)
                  if raw_date == "string" else date_col.cast("date"))
    return raw.select(
        F.col(columns["patient_id"]).cast("long").alias("patient_id"),
        F.col(columns["event_id"]).cast("string").alias("event_id"),
        F.col(columns["event_description"]).cast("string").alias("event_description"),
        event_date.alias("event_date"),
        F.col(columns["value"]).try_cast("double").alias("value"))


def valid_events(events: DataFrame) -> DataFrame:
    """Events with a code and a date; NaN values become NULL.  Repeats stay."""
    return (events
            .filter(F.col("event_id").isNotNull() & F.col("event_date").isNotNull())
            .withColumn("value", nan_to_null("value")))


def death_rows(mortality: DataFrame) -> DataFrame:
    """The records that tell of a death: label 1 with a date."""
    return mortality.filter((F.col("label") == 1) & F.col("death_date").isNotNull())


def deceased(mortality: DataFrame) -> DataFrame:
    """One row per dead patient: earliest dated label-1 death, record count and
    latest arrival time.  Label-0 and undated rows are ignored."""
    return (death_rows(mortality).groupBy("patient_id")
            .agg(F.min("death_date").alias("death_date"),
                 F.count(F.lit(1)).alias("n_records"),
                 F.max("recorded_at").alias("last_recorded_at")))


def _dead_flags(dead: DataFrame) -> DataFrame:
    return dead.select("patient_id", F.lit(1).alias("_dead"))


def with_label(df: DataFrame, dead: DataFrame) -> DataFrame:
    """Adds ``label`` (1 dead, 0 alive) by a left join to the one-row-per-patient
    death table, so no row is repeated or lost."""
    return (df.join(_dead_flags(dead), "patient_id", "left")
            .withColumn("label", F.coalesce(F.col("_dead"), F.lit(0)).cast("int"))
            .drop("_dead"))


def label_events(events: DataFrame, dead: DataFrame) -> DataFrame:
    """Every valid event tagged 1 (dead) or 0 (alive)."""
    return with_label(events, dead)


def alive_events(events: DataFrame, dead: DataFrame) -> DataFrame:
    """Events of patients with no death (anti join)."""
    return events.join(dead.select("patient_id"), "patient_id", "left_anti")


def dead_events(events: DataFrame, dead: DataFrame) -> DataFrame:
    """Events of dead patients, each event once (semi join)."""
    return events.join(dead.select("patient_id"), "patient_id", "left_semi")


def filter_family(events: DataFrame, prefix: str, code_col: str = "event_id") -> DataFrame:
    """Keep one code family by case-sensitive prefix."""
    return events.filter(F.col(code_col).startswith(prefix))


def with_family(events: DataFrame, code_col: str = "event_id") -> DataFrame:
    return events.withColumn("family", family_of(code_col))


def index_dates(events: DataFrame, dead: DataFrame,
                gap_days: int = PREDICTION_GAP_DAYS) -> DataFrame:
    """One prediction date per patient.

    Dead: death date minus ``gap_days``, even when events follow the death.
    Alive: the date of the last valid event, missing values included.
    Dead patients without events keep their row.
    """
    last = events.groupBy("patient_id").agg(F.max("event_date").alias("last_date"))
    deaths = dead.select("patient_id", "death_date")
    joined = last.join(deaths, "patient_id", "full_outer")
    return joined.select(
        "patient_id",
        F.coalesce(F.date_sub("death_date", gap_days), F.col("last_date")).alias("index_date"),
        F.when(F.col("death_date").isNotNull(), 1).otherwise(0).cast("int").alias("label"),
    )


def align_to_index(events: DataFrame, index: DataFrame) -> DataFrame:
    """Attach the index date, label and the day offset ``index_date - event_date``
    (negative after the index date)."""
    return (events.join(index, "patient_id", "inner")
            .withColumn("days_before_index",
                        F.datediff("index_date", "event_date").cast("int")))


def observation_window(aligned: DataFrame, days: int = OBSERVATION_DAYS) -> DataFrame:
    """Keep events from ``days`` before the index date up to it, both ends included."""
    return aligned.filter(F.col("days_before_index").between(0, days))


def drop_missing(events: DataFrame, cols=("value",)) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (NaN was already made NULL)."""
    return events.dropna(subset=list(cols))


def windowed_events(events: DataFrame, mortality: DataFrame,
                    days: int = OBSERVATION_DAYS) -> DataFrame:
    """Valid events inside the observation window, with missing values removed.

    The index date is fixed from all valid events first; only then are rows
    without a value dropped.  Columns: patient_id, event_id, value,
    event_date, label, days_before_index.
    """
    valid = valid_events(events)
    dead = deceased(mortality)
    aligned = align_to_index(valid, index_dates(valid, dead))
    return drop_missing(observation_window(aligned, days))
