"""Queries over the raw clinical extracts: typed records, diabetes
phenotypes, candidate-list features and per-patient feature vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import norm_text
from cohortlab.operators import clinical, evaluation, features, phenotype
from cohortlab.session import checkpointed
from cohortlab.sources import tables

FAMILIES = (("diagnostic", "icd9"), ("lab", "lab"), ("medication", "med"))


def typed_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    read = lambda name: tables.read_table(spark, data_dir, name)
    return clinical.type_records(read("encounters"), read("encounter_dx"),
                                 read("lab_results"), read("medication_orders"))


def clinical_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed diagnostic, lab and medication records (rows that fail are quarantined)."""
    return typed_records(spark, data_dir)[0].select(*clinical.RECORD_COLS)


def clinical_records_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_records(spark, data_dir)[1]


def criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "phenotype_criteria")


def phenotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    records = clinical_records_load(spark, data_dir)
    return phenotype.phenotype_table(records, criteria(spark, data_dir))


def t2dm_phenotype_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient of the typed records as case (1), control (2) or other (3)."""
    return phenotypes(spark, data_dir).select("patient_id", "phenotype")


def t2dm_case_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 diabetes cases and the path (1, 2, 3) by which each qualifies."""
    return phenotypes(spark, data_dir).filter(F.col("phenotype") == 1).select("patient_id", "path")


def diabetes_treatment_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which order type 2 diabetes cases were first given their diabetes medicines,
    with the number and share of patients on each pathway."""
    records = checkpointed(clinical_records_load(spark, data_dir), "clinical-records")
    rules = criteria(spark, data_dir)
    cases = checkpointed(phenotype.phenotype_table(records, rules).where("phenotype = 1").select("patient_id"), "diabetes-cases")
    medicines = rules.where(F.col("list_name").isin("t1dm_med", "t2dm_med")).select(norm_text("code").alias("name")).distinct()
    return (phenotype.treatment_pathways(records, cases, medicines).groupBy("pathway")
            .agg(F.count(F.lit(1)).alias("n_patients"), F.avg("days").alias("mean_days"))
            .select("pathway", "n_patients", (F.col("n_patients") / F.lit(float(max(cases.count(), 1)))).alias("share"), "mean_days"))


def t2dm_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients tested for glucose with no sign of diabetes."""
    return (phenotypes(spark, data_dir).filter(F.col("phenotype") == 2)
            .select("patient_id", "n_glucose_labs"))


def phenotype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per phenotype and case path (0 outside cases)."""
    return (phenotypes(spark, data_dir).groupBy("phenotype", "path")
            .agg(F.count(F.lit(1)).alias("n_patients")))


def candidate_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three candidate lists, lower-cased and without repeats."""
    return clinical.candidate_lists(tables.read_table(spark, data_dir, "candidate_codes"))


def _family_features(spark, data_dir, source, list_name):
    records = clinical_records_load(spark, data_dir)
    cands = candidate_code_lists(spark, data_dir) if list_name else None
    return clinical.family_features(records, source, cands, list_name)


def diagnosis_count_features(spark: SparkSession, data_dir: str, candidates: str | None = "icd9") -> DataFrame:
    """Diagnosis counts per patient and code, filtered by the 'icd9' list."""
    return _family_features(spark, data_dir, "diagnostic", candidates)


def medication_count_features(spark: SparkSession, data_dir: str, candidates: str | None = "med") -> DataFrame:
    """Medicine counts per patient and name, filtered by the 'med' list."""
    return _family_features(spark, data_dir, "medication", candidates)


def lab_mean_features(spark: SparkSession, data_dir: str, candidates: str | None = "lab") -> DataFrame:
    """Mean lab value per patient and test, filtered by the 'lab' list."""
    return _family_features(spark, data_dir, "lab", candidates)


def tagged_features(records: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Union of the three families, each tagged so equal names stay apart."""
    return reduce(DataFrame.unionByName, [
        clinical.family_features(records, source, candidates, None if candidates is None else list_name)
        .withColumn("family", F.lit(source)) for source, list_name in FAMILIES])


def feature_tuples(spark: SparkSession, data_dir: str, filtered: bool) -> DataFrame:
    return tagged_features(clinical_records_load(spark, data_dir), candidate_code_lists(spark, data_dir) if filtered else None)


def indexed_vectors(spark: SparkSession, data_dir: str, filtered: bool = False) -> tuple[DataFrame, DataFrame]:
    """The (family, feature) index and one sparse vector per patient over it."""
    # Both the index and the vectors read the tuples.
    tuples = checkpointed(feature_tuples(spark, data_dir, filtered), "feature-tuples")
    index = features.dense_index(tuples, ["family", "feature"], "feature_id")
    n = index.count()
    enc = tuples.join(index, ["family", "feature"], "inner")
    vecs = features.assemble_vectors(enc)
    return index, vecs.withColumn("n_features", F.lit(n).cast("int"))


def feature_vectors(spark: SparkSession, data_dir: str, filtered: bool = False) -> DataFrame:
    return indexed_vectors(spark, data_dir, filtered)[1]


def phenotype_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How common each feature is among cases, controls and others, and its mean value where present.

    Many patients share a feature, so rows are combined before the shuffle.
    """
    labels = checkpointed(t2dm_phenotype_labels(spark, data_dir), "phenotypes")
    sizes = labels.groupBy("phenotype").agg(F.count("*").alias("_all"))
    return (feature_tuples(spark, data_dir, filtered=False).join(labels, "patient_id")
            .groupBy("phenotype", "family", "feature").agg(F.count("*").alias("n_patients"), F.avg("value").alias("mean_value"))
            .join(F.broadcast(sizes), "phenotype")  # three rows
            .select("phenotype", "family", "feature", "n_patients", (F.col("n_patients") / F.col("_all")).alias("share"), "mean_value"))


def phenotype_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_vectors(spark, data_dir, filtered=False)


def phenotype_filtered_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_vectors(spark, data_dir, filtered=True)


def cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purity of a stand-in clustering (distinct diagnosis codes mod 3) against phenotypes."""
    records = clinical_records_load(spark, data_dir)
    n_codes = (records.filter(F.col("source") == "diagnostic")
               .groupBy("patient_id").agg(F.count_distinct("name").alias("_k")))
    labels = t2dm_phenotype_labels(spark, data_dir)
    assigned = (labels.join(n_codes, "patient_id", "left")
                .select((F.coalesce("_k", F.lit(0)) % 3).cast("int").alias("cluster"),
                        F.col("phenotype").alias("class")))
    return evaluation.purity(assigned)
