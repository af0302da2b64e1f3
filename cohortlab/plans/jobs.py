"""File-in, file-out jobs.  Each ``run_*`` function is one entry point given an
input folder (the tables as ``<name>.parquet``) and an output folder; it
writes every stage the job promises and returns its main result, read back
from what it wrote.  ``python -m cohortlab <job> --input DIR --output DIR``
runs them from a shell.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohorts, evaluation, features, sampling, sgd, stats
from cohortlab.operators.clustering import long_form
from cohortlab.operators.ingest import ingest_events
from cohortlab.plans import classifiers, clustering, learning, mortality, phenotyping
from cohortlab.plans import statistics_sql as ssql
from cohortlab.session import checkpointed, join_path, scratch_path
from cohortlab.sources import io, tables


def _out(output_dir: str, name: str) -> str:
    return join_path(output_dir, name)


def _write(df: DataFrame, output_dir: str, name: str, order_by=None) -> DataFrame:
    path = _out(output_dir, name)
    (df.orderBy(*order_by) if order_by else df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- Ingest -----------------------------------------------------------------

def patient_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows the ingest rejects, with the first failing reason."""
    return ingest_events(tables.events(spark, data_dir))[1]


def patient_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated event rows: valid rows with their family, NaN values as NULL."""
    return ingest_events(tables.events(spark, data_dir))[0]


def run_patient_events_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    raw = tables.events(spark, input_dir)
    curated, quarantine = ingest_events(raw)
    _write(quarantine, output_dir, "quarantine")
    return _write(curated, output_dir, "curated_events")


def run_csv_source_import(spark: SparkSession, input_dir: str, output_dir: str, header: bool = True) -> DataFrame:
    """Import ``patient_events.csv``, ``mortality.csv`` and ``feature_map.csv``, each a file or a folder of files.

    Writes each as a typed ``<name>.parquet`` table, so that the output folder is
    an input folder for the other jobs, and its misfit lines to ``<name>_misfits``.
    Returns the events.
    """
    for name, schema in io.CSV_TABLES.items():
        rows = io.read_csv(spark, _out(input_dir, f"{name}.csv"), schema, header)
        _write(rows.where("misfit is null").drop("misfit"), output_dir, f"{name}.parquet")
        _write(rows.where("misfit is not null").select("misfit"), output_dir, f"{name}_misfits")
    return spark.read.schema(io.CSV_TABLES["patient_events"]).parquet(tables.table_path(output_dir, "patient_events"))


def run_death_records_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    return _write(mortality.death_records(spark, input_dir), output_dir, "outcomes")


# --- Statistics ---------------------------------------------------------------

def run_heart_cohort_statistics(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    return _write(mortality.heart_cohort_statistics(spark, input_dir), output_dir, "cohort_statistics")


def register_event_tables(spark: SparkSession, input_dir: str, prefix: str = "cohort") -> dict:
    """External tables over the event and death-record data (replacing earlier
    ones) and the alive/dead event views; returns the view names."""
    names = {"events": f"{prefix}_events", "mortality": f"{prefix}_mortality"}
    io.register_table(spark, names["events"], tables.table_path(input_dir, "patient_events"),
                      tables.schemas.PATIENT_EVENTS)
    io.register_table(spark, names["mortality"], tables.table_path(input_dir, "mortality"),
                      tables.schemas.MORTALITY)
    views = {}
    for view, sql in ssql.VIEWS.items():
        name = f"{prefix}_{view}"
        body = sql.format(**names)
        for other, other_name in views.items():
            body = body.replace(f" {other} ", f" {other_name} ")
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {body}")
        views[view] = name
    name = f"{prefix}_cohort_events"
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS "
              + ssql.COHORT_EVENTS.format(events=views["valid_events"], deceased=views["deceased"]))
    views["cohort_events"] = name
    return views


def cohort_statistics_sections(spark: SparkSession, views: dict) -> dict[str, DataFrame]:
    """The twelve results, each as ``section, cohort, stat, code, value``.

    The events of both cohorts are read twice: once for the
    per-patient aggregate (staged in the scratch folder, as the summaries
    and medians both read it) and once for the code counts.  The summaries,
    medians and ranked codes are bounded by construction (two cohorts, three
    families, five ranks), so they are brought back as small frames and the
    twelve sections are cut from them without rescanning events.
    """
    events = views["cohort_events"]
    per_patient = checkpointed(spark.sql(ssql.PER_PATIENT.format(events=events)), "per-patient")
    per_patient.createOrReplaceTempView(f"{events}_per_patient")

    def small(df):
        return spark.createDataFrame(df.collect(), df.schema)
    summary = small(spark.sql(ssql.SUMMARY.format(per_patient=f"{events}_per_patient")))
    medians = small(stats.exact_median(per_patient, ["cohort"], "record_length"))
    top = small(spark.sql(ssql.TOP_CODES.format(events=events)))
    no_code = F.lit(None).cast("string").alias("code")
    out = {}
    for cohort in ("dead", "alive"):
        mine = summary.filter(F.col("cohort") == cohort)
        for section in ("event_count", "encounter_count", "record_length"):
            rows = mine.select(F.explode(F.array(*[
                F.struct(F.lit(stat).alias("stat"), F.col(f"{section}_{stat}").cast("double").alias("value"))
                for stat in ("avg", "min", "max")])).alias("x"))
            part = rows.select(F.lit(section).alias("section"), F.lit(cohort).alias("cohort"),
                               "x.stat", no_code, "x.value")
            if section == "record_length":
                part = part.unionByName(medians.filter(F.col("cohort") == cohort).select(
                    F.lit(section).alias("section"), F.lit(cohort).alias("cohort"),
                    F.lit("median").alias("stat"), no_code, F.col("median").alias("value")))
            out[f"{section}_{cohort}"] = part
        for fam in ("DIAG", "LAB", "DRUG"):
            out[f"top_{fam.lower()}_{cohort}"] = top.filter(
                (F.col("cohort") == cohort) & (F.col("family") == fam)).select(
                F.lit(f"top_{fam.lower()}").alias("section"), F.lit(cohort).alias("cohort"),
                F.col("rank").cast("string").alias("stat"), F.col("event_id").alias("code"),
                F.col("n").cast("double").alias("value"))
    return out


def cohort_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve cohort results as one long table.

    Its tables and views have names of their own and are gone afterwards, so reports
    can run side by side and leave the catalog as it was.
    """
    prefix = f"report_{uuid.uuid4().hex[:12]}"
    try:
        sections = cohort_statistics_sections(spark, register_event_tables(spark, data_dir, prefix))
    finally:
        for view in (*ssql.VIEWS, "cohort_events", "cohort_events_per_patient"):
            spark.catalog.dropTempView(f"{prefix}_{view}")
        for table in ("events", "mortality"):
            spark.sql(f"DROP TABLE IF EXISTS {prefix}_{table}")
    return reduce(DataFrame.unionByName, sections.values())


def run_cohort_statistics_report(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    sections = cohort_statistics_sections(spark, register_event_tables(spark, input_dir))
    for name, df in sections.items():
        io.write_delimited(df.select("stat", "code", "value"), _out(output_dir, name), sep="\t")
    return reduce(DataFrame.unionByName, sections.values())


# --- Feature pipelines ----------------------------------------------------------

def run_heart_feature_etl(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    valid = cohorts.valid_events(tables.events(spark, input_dir))
    dead = cohorts.deceased(tables.mortality(spark, input_dir))
    _write(cohorts.index_dates(valid, dead), output_dir, "index_dates", ["patient_id"])
    windowed = _write(mortality.observation_window_events(spark, input_dir), output_dir,
                      "windowed_events", ["patient_id", "event_id"])
    counts = features.count_features(windowed, key_cols=("patient_id", "label", "event_id"))
    fmap = tables.read_table(spark, input_dir, "feature_map")
    enc = features.encode_features(counts, fmap, id_col="idx", vocab_code_col="event_id", vocab_id_col="idx")
    norm = _write(features.max_normalize(enc, key_col="idx").select("patient_id", "label", "idx", "value"),
                  output_dir, "normalized_features", ["patient_id", "idx"])
    samples = features.assemble_vectors(norm, group_cols=("patient_id", "label"), id_col="idx")
    samples = _write(samples, output_dir, "samples", ["patient_id"])
    io.write_svmlight(samples, _out(output_dir, "features_svmlight"), "label")
    io.write_svmlight(samples, _out(output_dir, "features_svmlight_with_ids"), "id label")
    return samples


def run_discharge_feature_etl(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    valid = cohorts.valid_events(tables.events(spark, input_dir))
    dead = cohorts.deceased(tables.mortality(spark, input_dir))
    aligned = cohorts.align_to_index(valid, cohorts.index_dates(valid, dead)).select(
        "patient_id", "event_id", "value", "label", "days_before_index")
    _write(aligned.filter("label = 0"), output_dir, "aligned_alive_events", ["patient_id", "event_id"])
    _write(aligned.filter("label = 1"), output_dir, "aligned_dead_events", ["patient_id", "event_id"])
    windowed = _write(cohorts.drop_missing(cohorts.observation_window(aligned)), output_dir,
                      "windowed_events", ["patient_id", "event_id"])
    counts = _write(features.count_features(windowed, key_cols=("patient_id", "label", "event_id")),
                    output_dir, "code_counts", ["patient_id", "event_id"])
    vocab = _write(features.build_vocabulary(counts), output_dir, "vocabulary", ["feature_id"])
    enc = _write(features.encode_features(counts, vocab), output_dir, "indexed_features",
                 ["patient_id", "feature_id"])
    norm = _write(features.max_normalize(enc), output_dir, "normalized_features",
                  ["patient_id", "feature_id"])
    samples = sampling.train_test_split(
        features.assemble_vectors(norm.select("patient_id", "label", "feature_id", "value"),
                                  group_cols=("patient_id", "label")),
        mortality.TEST_SHARE, mortality.SPLIT_SEED)
    samples = _write(samples, output_dir, "samples", ["patient_id"])
    io.write_svmlight(samples, _out(output_dir, "samples_svmlight"), "id label")
    io.write_svmlight(samples.filter("split = 'train'"), _out(output_dir, "train_svmlight"), "label")
    io.write_svmlight(samples.filter("split = 'test'"), _out(output_dir, "test_svmlight"), "label")
    return samples


def svmlight_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge samples written as 'patient_id label idx:value ...' text to the
    scratch folder and read back."""
    path = scratch_path(spark, "svmlight")
    io.write_svmlight(mortality.discharge_samples(spark, data_dir), path, "id label")
    return io.read_svmlight(spark, path, "id label")


def write_new_patient_features(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write new patients' features once with their ids and once, in the same order of
    lines, with the dummy label 1 in their place; return the first set, read back."""
    samples = checkpointed(mortality.unlabeled_patient_features(spark, data_dir), "new-samples")
    for name, layout in (("features_with_ids", "id"), ("features_svmlight", "label")):
        io.write_svmlight(samples, _out(output_dir, name), layout)
    return io.read_svmlight(spark, _out(output_dir, "features_with_ids"), "id")


def new_patient_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature files of new patients, written to the scratch folder and read back."""
    files = write_new_patient_features(spark, data_dir, scratch_path(spark, "new-features"))
    return files.withColumn("feature_ids", F.col("feature_ids").cast("array<bigint>"))


def run_new_patient_feature_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    return write_new_patient_features(spark, input_dir, output_dir)


def run_new_patient_predictions(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    pred = _write(classifiers.new_patient_predictions(spark, input_dir, _out(output_dir, "forest")),
                  output_dir, "predictions_table")
    io.write_predictions(pred, _out(output_dir, "predictions"))
    return pred


# --- SGD models -------------------------------------------------------------------

def run_sgd_model_train(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    samples = mortality.discharge_samples(spark, input_dir)
    svm_path = _out(output_dir, "training_svmlight")
    io.write_svmlight(samples, svm_path, "id label")
    reloaded = io.read_svmlight(spark, svm_path, "id label")
    n = learning.vocabulary_size(spark, input_dir)
    weights = sgd.sequential_sgd(reloaded, n, learning.ETA, learning.MU)
    io.save_linear_models(weights, _out(output_dir, "model"))
    return io.load_linear_models(spark, _out(output_dir, "model")).select("feature_id", "weight")


def run_sgd_model_test(spark: SparkSession, input_dir: str, output_dir: str,
                       model_dir: str | None = None) -> DataFrame:
    model_path = model_dir or _out(output_dir, "model")
    samples = mortality.discharge_samples(spark, input_dir)
    scored = _write(sgd.score_linear(samples, io.load_linear_models(spark, model_path)),
                    output_dir, "scores", ["patient_id"])
    _write(evaluation.roc_auc(scored), output_dir, "roc_auc")
    return scored


def run_bagged_sgd_train(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    samples = mortality.discharge_samples(spark, input_dir)
    members = _write(sampling.bagging_samples(samples, learning.N_MODELS, learning.BAG_RATIO),
                     output_dir, "memberships")
    _write(members.select("model_id", "patient_id"), output_dir, "membership_ids", ["model_id", "patient_id"])
    models = learning.fit_bagged(members, learning.vocabulary_size(spark, input_dir))
    io.save_linear_models(models, _out(output_dir, "ensemble"))
    return io.load_linear_models(spark, _out(output_dir, "ensemble"))


def run_bagged_ensemble_test(spark: SparkSession, input_dir: str, output_dir: str,
                             ensemble_dir: str | None = None) -> DataFrame:
    models = io.load_linear_models(spark, ensemble_dir or _out(output_dir, "ensemble"))
    n_models = models.select("model_id").distinct().count()
    samples = mortality.discharge_samples(spark, input_dir)
    scored = _write(sgd.score_ensemble(samples, models, n_models), output_dir, "ensemble_scores",
                    ["patient_id"])
    _write(evaluation.roc_curve(scored), output_dir, "roc_points")
    _write(evaluation.roc_auc(scored), output_dir, "roc_auc")
    return scored


# --- Classifiers ----------------------------------------------------------------------

def run_classifier_train_metrics(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    return _write(classifiers.classifier_train_metrics(spark, input_dir), output_dir, "train_metrics")


def run_classifier_holdout_metrics(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    return _write(classifiers.classifier_holdout_metrics(spark, input_dir), output_dir, "holdout_metrics")


def run_linear_svm_weights(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Fit the linear SVM, keep it for later scoring, and write each code's weight."""
    weights = classifiers.linear_svm_weights(spark, input_dir, _out(output_dir, "linear_svm"))
    return _write(weights, output_dir, "code_weights", ["feature_id"])


def run_cross_validation_metrics(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    return _write(classifiers.cross_validation_metrics(spark, input_dir), output_dir, "cv_metrics")


# --- Phenotyping ----------------------------------------------------------------------

def run_clinical_records_load(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    records, quarantine = phenotyping.typed_records(spark, input_dir)
    records = _write(records, output_dir, "records_all")
    for source in ("diagnostic", "lab", "medication"):
        _write(records.filter(F.col("source") == source).drop("source"), output_dir, source)
    _write(quarantine, output_dir, "quarantine")
    return records


def run_t2dm_phenotype_labels(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    run_clinical_records_load(spark, input_dir, _out(output_dir, "records"))
    return _write(phenotyping.t2dm_phenotype_labels(spark, input_dir), output_dir, "phenotypes")


def run_pca_projection(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Fit scaler and components on the patient vectors, keep them as a
    ``PipelineModel`` for projecting new raw vectors, and write the projection."""
    model, projected = clustering.projection(spark, input_dir)
    model.write().overwrite().save(_out(output_dir, "projection_model"))
    return _write(long_form(projected, "projected", "component"), output_dir, "projection", ["patient_id", "component"])


def run_new_patient_pca_projection(spark: SparkSession, input_dir: str, output_dir: str,
                                   bundle_dir: str | None = None) -> DataFrame:
    """Project new members with the bundle saved at ``bundle_dir``, or fit one and save it first."""
    if bundle_dir is None:
        bundle = _write(clustering.fit_projection_bundle(spark, input_dir), output_dir, "projection_bundle", ["feature_id"])
    else:
        bundle = spark.read.parquet(bundle_dir)
    records = tables.read_table(spark, input_dir, "new_member_records")
    return _write(clustering.project_new_members(records, bundle), output_dir, "new_projection", ["patient_id", "component"])


def run_phenotype_clustering_purity(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    result = clustering.phenotype_clustering_purity(spark, input_dir)
    for r in result.collect():
        print(f"{r['feature_set']:>8} {r['algorithm']:>16} purity {r['purity']:.6f}")
    return _write(result, output_dir, "purity")


JOBS = {name[len("run_"):]: fn for name, fn in dict(globals()).items()
        if name.startswith("run_") and callable(fn)}
