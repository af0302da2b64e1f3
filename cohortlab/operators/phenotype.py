"""Rule-based type 2 diabetes phenotypes.

Lists and limits come from a criteria table (list_name, code, match,
limit_value); text is compared trimmed and lower-cased on both sides.  The
distinct names of the records are joined to the criteria, and the records to
what their names match; everything per patient is one grouped aggregate
with map-side partial aggregation, so a patient with many records costs no
more than a few partial rows per task.

* Case: no type 1 diagnosis, a type 2 diagnosis, and path 1 (no type 1
  medicine), path 2 (type 1 but no type 2 medicine) or path 3 (both, the
  first type 2 order strictly before the first type 1 order).
* Control (not a case): a lab whose name contains the glucose fragment, no
  abnormal lab value and no diabetes-related diagnosis.
* Other: every remaining patient of the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import norm_text

LISTS = ("t1dm_dx", "t2dm_dx", "t1dm_med", "t2dm_med", "glucose_test", "dm_related_dx")


def name_rules(names: DataFrame, criteria: DataFrame) -> DataFrame:
    """What each distinct ``name`` matches: a flag for each list and the least
    abnormal values (``ge_limit`` inclusive, ``gt_limit`` exclusive).

    A prefix or fragment is found by joining the pieces of the name that are
    as long as some criterion, so any number of criteria may be given.
    """
    rules = criteria.select("list_name", "match", "limit_value", F.coalesce(norm_text("code"), F.lit("")).alias("part")).distinct()
    lengths = [r[0] for r in rules.where("match != 'exact'").select(F.length("part")).distinct().collect()]
    name, sizes = F.col("name"), F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>")
    fits = F.filter(sizes, lambda n: n <= F.length(name))
    starts = lambda n: F.sequence(F.lit(1), F.length(name) - n + 1)
    parts = F.flatten(F.transform(fits, lambda n: F.transform(starts(n), lambda i: F.struct(
        F.substring(name, i, n).alias("part"), F.when(i == 1, "prefix").otherwise("contains").alias("place")))))
    whole = names.select("name", name.alias("part"), F.lit("exact").alias("place"))
    pieces = whole.unionByName(names.select("name", F.explode(parts).alias("p")).select("name", "p.part", "p.place")).distinct()
    is_limit = F.col("list_name").startswith("abnormal_lab")
    hits = pieces.join(rules, "part").where(
        F.when(is_limit | (F.col("match") == "exact"), F.col("place") == "exact")
        .when(F.col("match") == "prefix", F.col("place") == "prefix").otherwise(F.col("place") != "exact"))
    least = lambda name: F.min(F.when(F.col("list_name") == name, F.col("limit_value")))
    return hits.groupBy("name").agg(*[F.bool_or(F.col("list_name") == n).alias(n) for n in LISTS],
                                    least("abnormal_lab_ge").alias("ge_limit"), least("abnormal_lab_gt").alias("gt_limit"))


def patient_flags(records: DataFrame, criteria: DataFrame) -> DataFrame:
    """One row per patient of the records with every flag the rules need."""
    named = records.withColumn("name", norm_text("name"))
    rules = name_rules(named.where("name is not null").select("name").distinct(), criteria)
    src = F.col("source")
    dx, med, lab = src == "diagnostic", src == "medication", src == "lab"
    on = lambda n: F.coalesce(F.col(n), F.lit(False))
    value = F.col("value")
    abnormal = lab & (F.coalesce(value >= F.col("ge_limit"), F.lit(False)) | F.coalesce(value > F.col("gt_limit"), F.lit(False)))
    return named.join(rules, "name", "left").groupBy("patient_id").agg(
        F.bool_or(dx & on("t1dm_dx")).alias("t1_dx"),
        F.bool_or(dx & on("t2dm_dx")).alias("t2_dx"),
        F.min(F.when(med & on("t1dm_med"), F.col("event_date"))).alias("first_t1_med"),
        F.min(F.when(med & on("t2dm_med"), F.col("event_date"))).alias("first_t2_med"),
        F.count_if(lab & on("glucose_test")).alias("n_glucose_labs"),
        F.bool_or(abnormal).alias("abnormal_lab"),
        F.bool_or(dx & on("dm_related_dx")).alias("dm_related_dx"))


def case_path() -> Column:
    """1, 2 or 3 for a case, NULL otherwise."""
    t1 = F.col("first_t1_med").isNotNull()
    t2 = F.col("first_t2_med").isNotNull()
    eligible = ~F.col("t1_dx") & F.col("t2_dx")
    return (F.when(eligible & ~t1, 1)
            .when(eligible & t1 & ~t2, 2)
            .when(eligible & t1 & t2 & (F.col("first_t2_med") < F.col("first_t1_med")), 3))


def is_control() -> Column:
    return ((F.col("n_glucose_labs") > 0) & ~F.col("abnormal_lab") & ~F.col("dm_related_dx"))


def phenotype_table(records: DataFrame, criteria: DataFrame) -> DataFrame:
    """``patient_id, phenotype (1 case, 2 control, 3 other), path, n_glucose_labs``."""
    flags = patient_flags(records, criteria).withColumn("path", case_path())
    return flags.select(
        "patient_id",
        F.when(F.col("path").isNotNull(), 1).when(is_control(), 2).otherwise(3).cast("int").alias("phenotype"),
        F.coalesce(F.col("path"), F.lit(0)).cast("int").alias("path"),
        F.col("n_glucose_labs").cast("long").alias("n_glucose_labs"))


def treatment_pathways(records: DataFrame, cases: DataFrame, medicines: DataFrame) -> DataFrame:
    """``patient_id, pathway, days`` of each case: its medicines in the order of first use.

    Medicines (``name``) first ordered on one day form a step, joined by ' + ';
    steps are joined by ' > '.  ``days`` lie between the first step and the last one;
    cases without such an order have the pathway '' and null days.
    """
    orders = records.where("source = 'medication'").select("patient_id", "event_date", norm_text("name").alias("name"))
    first = (orders.join(medicines, "name", "left_semi").join(cases, "patient_id", "left_semi")
             .groupBy("patient_id", "name").agg(F.min("event_date").alias("date")))
    steps = first.groupBy("patient_id", "date").agg(F.array_join(F.array_sort(F.collect_list("name")), " + ").alias("step"))
    paths = steps.groupBy("patient_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("date", "step")))["step"], " > ").alias("pathway"),
        F.datediff(F.max("date"), F.min("date")).alias("days"))
    return cases.select("patient_id").join(paths, "patient_id", "left").select("patient_id", F.coalesce("pathway", F.lit("")).alias("pathway"), "days")
