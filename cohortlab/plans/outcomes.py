"""How events and codes relate to death: survival after the first event, codes
that go with death, and averages for each death record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators import stats
from cohortlab.plans import mortality
from cohortlab.sources import tables


def death_record_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, encounters and record length of dead patients for each death record.

    Repeated death records lower the averages and leave the totals.  Without
    death records there are no rows.
    """
    records = tables.mortality(spark, data_dir).where("label = 1 and death_date is not null").count()
    totals = mortality.patient_event_profile(spark, data_dir).where("label = 1").agg(
        *[F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(metric) for metric, column in stats.PROFILE_METRICS])
    return (totals.unpivot([], [metric for metric, _ in stats.PROFILE_METRICS], "metric", "total")
            .where(F.lit(records > 0))
            .withColumn("n_death_records", F.lit(records).cast("long"))
            .withColumn("average", F.col("total") / F.lit(float(max(records, 1)))))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier estimate of survival by days since a patient's first event.

    Living patients count as at risk until their last event.  The running
    totals go over one row for each distinct day count, not over patients.
    """
    deaths = mortality.death_records(spark, data_dir).select("patient_id", "death_date")
    followed = (mortality.patient_event_profile(spark, data_dir).join(deaths, "patient_id", "left")
                .select(F.greatest(F.lit(0), F.datediff(F.coalesce("death_date", "last_date"), "first_date")).alias("day"), "label"))
    days = followed.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("n_deaths"))
    later = Window.orderBy(F.col("day").desc())
    earlier = Window.orderBy("day")
    at_risk = days.withColumn("n_at_risk", F.sum("n").over(later)).where("n_deaths > 0")
    # Where all patients at risk die, no later day follows.
    survival = F.when(F.col("n_deaths") == F.col("n_at_risk"), 0.0).otherwise(
        F.exp(F.sum(F.log(1 - F.col("n_deaths") / F.col("n_at_risk"))).over(earlier)))
    return at_risk.select(F.col("day").cast("int"), "n_at_risk", "n_deaths", survival.alias("survival"))


def mortality_associated_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio and chi-square of each windowed code between dead and living patients."""
    counts = mortality.staged_counts(spark, data_dir)
    patients = {r["label"]: r["count"] for r in counts.select("patient_id", "label").distinct().groupBy("label").count().collect()}
    n_dead, n_alive = float(patients.get(1, 0)), float(patients.get(0, 0))
    codes = counts.groupBy("event_id").agg(F.sum("label").cast("long").alias("n_dead"),
                                           F.sum(1 - F.col("label")).cast("long").alias("n_alive"))
    a, b = F.col("n_dead").cast("double"), F.col("n_alive").cast("double")
    c, d = n_dead - a, n_alive - b
    divisor = (a + b) * (c + d) * n_dead * n_alive
    return codes.select(
        "event_id", "n_dead", "n_alive",
        ((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))).alias("odds_ratio"),
        F.when(divisor != 0, (n_dead + n_alive) * F.pow(a * d - b * c, F.lit(2.0)) / divisor).alias("chi_square"))
