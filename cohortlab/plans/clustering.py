"""Clustering patients of the clinical extracts and scoring the clusterings
against the diabetes phenotypes."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import clustering, evaluation
from cohortlab.operators.ordering import fixed_layout
from cohortlab.plans import phenotyping
from cohortlab.session import checkpointed
from cohortlab.sources import tables


def patient_vectors(spark: SparkSession, data_dir: str, filtered: bool = False):
    """``(vectors with a features column, n_features)``."""
    # Scaling, projection and clustering each pass over the vectors: cut the
    # lineage back to the raw extracts once.
    vecs = checkpointed(clustering.vectors(phenotyping.feature_vectors(spark, data_dir, filtered)))
    first = vecs.select("n_features").first()
    n = int(first[0]) if first else 0
    return vecs, n


def standardized_vectors(spark: SparkSession, data_dir: str, filtered: bool = False) -> DataFrame:
    """Dense standardised feature values, one row per patient and feature."""
    vecs, _ = patient_vectors(spark, data_dir, filtered)
    return clustering.long_form(clustering.standardize(vecs), "scaled", "feature_id")


def projection(spark: SparkSession, data_dir: str, filtered: bool = False):
    """``(PipelineModel, frame with patient_id and projected)``."""
    vecs, n = patient_vectors(spark, data_dir, filtered)
    model = clustering.fit_projection(vecs, n)
    return model, model.transform(vecs).select("patient_id", "projected")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised vectors projected onto their top ten principal components."""
    _, projected = projection(spark, data_dir)
    return clustering.long_form(projected, "projected", "component")


def fit_projection_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature index, scaler and components of ``pca_projection``, one row per feature."""
    index, vecs = phenotyping.indexed_vectors(spark, data_dir)
    vecs = checkpointed(clustering.vectors(vecs))
    first = vecs.select("n_features").first()
    if first is None:
        raise ValueError("there are no patients to fit a projection to")
    return clustering.projection_bundle(index, clustering.fit_projection(vecs, first[0]))


def project_new_members(records: DataFrame, bundle: DataFrame) -> DataFrame:
    """Project the raw records of new members with a fitted bundle.

    A record counts if it has a name and, for a lab test, a finite value.  Every
    member with such a record gets a row for each component.
    """
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf"))
    usable = records.where((F.trim("name") != "") & (F.col("source").isin("diagnostic", "medication") | ((F.col("source") == "lab") & finite)))
    rows = usable.select("source", F.col("member_id").alias("patient_id"), "name", "value")
    return clustering.project_features(phenotyping.tagged_features(rows), bundle)


def new_patient_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """New members' records on the components that were fitted to the existing patients."""
    bundle = checkpointed(fit_projection_bundle(spark, data_dir), "projection-bundle")
    return project_new_members(tables.read_table(spark, data_dir, "new_member_records"), bundle)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    _, projected = projection(spark, data_dir)
    _, out = clustering.kmeans(fixed_layout(projected))
    return out.select("patient_id", "cluster")


def gaussian_mixture_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    _, projected = projection(spark, data_dir)
    _, out = clustering.gaussian_mixture(fixed_layout(projected))
    return out.select("patient_id", "cluster", "probability")


def streaming_kmeans_batch(projected: DataFrame, decay: float = 1.0, unit: str = "points"):
    """All projected rows as one batch of the incremental k-means update."""
    points = projected.withColumn("point", vector_to_array("projected"))
    dim = len(points.first()["point"])
    centres = clustering.update_centres(points, clustering.random_centres(clustering.K, dim),
                                        decay, unit)
    return clustering.assign_points(points, centres)


def phenotype_clustering_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purity of k-means, Gaussian mixture and streaming k-means on all and on
    candidate-filtered features, against the phenotype labels."""
    labels = phenotyping.t2dm_phenotype_labels(spark, data_dir).cache()
    rows = []
    for feature_set, filtered in (("all", False), ("filtered", True)):
        _, projected = projection(spark, data_dir, filtered)
        projected = fixed_layout(projected.join(labels, "patient_id", "inner")).cache()
        results = {
            "kmeans": clustering.kmeans(projected)[1],
            "gmm": clustering.gaussian_mixture(projected)[1],
            "streaming_kmeans": streaming_kmeans_batch(projected),
        }
        for algorithm, assigned in results.items():
            pur = evaluation.purity(assigned.select("cluster", F.col("phenotype").alias("class"))).first()
            rows.append((feature_set, algorithm, float(pur["purity"]) if pur else None))
        projected.unpersist()
    labels.unpersist()
    return spark.createDataFrame(rows, "feature_set string, algorithm string, purity double")


def project_new_vectors(model_path: str, vectors: DataFrame) -> DataFrame:
    """Project new raw vectors (``patient_id``, ``features`` of the fitted width)
    with a saved scaler-and-components model."""
    from pyspark.ml import PipelineModel
    return PipelineModel.load(model_path).transform(vectors).select("patient_id", "projected")
