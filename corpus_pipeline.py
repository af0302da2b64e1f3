"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept; its result is written as parquet and read again.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import decontamination, near_copies, packing, personal_data, toxicity
from cohortlab.operators.ordering import dense_index
from cohortlab.session import checkpointed

# Names of files that may be broadcast; of more, each file's rows are joined by a shuffle.
MOST_FILES = 100_000


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column ``doc`` beside its text, so that no column clashes with those that a stage adds."""
    return docs.select(F.struct("*").alias("doc"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that score as toxic under a model fitted to the labelled ones; null texts stay."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score_toxicity(_whole_rows(docs), model).where(F.col("toxicity") < toxicity.THRESHOLD).select("doc.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows of parquet files with a number of their own, ``row``, from the file and the place in it.

    The number is the same in every scan, so the texts needn't be written again.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = checkpointed(dense_index(rows.select("file"), ["file"], "number"), "file-numbers")
    few = files.count() <= MOST_FILES
    return rows.join(F.broadcast(files) if few else files, "file").select("doc", "text", (F.shiftleft(F.col("number").cast("long"), 40) + F.col("place")).alias("row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, the first in the table; texts without words stay.

    Rows are told apart by their place in the files, since ids may be null or repeat.
    """
    rows = _numbered(docs)
    copies = near_copies.near_copy_groups(rows.select(F.col("row").alias("doc_id"), "text")).where(~F.col("kept"))
    return rows.join(copies.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    found = decontamination.find_passages(_whole_rows(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep=["doc"])
    return found.where(F.size("hits") == 0).select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; no document is removed, and ``n_chars`` follows the text."""
    masked = personal_data.mask_personal_data(personal_data.find_personal_data(_whole_rows(docs)))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("doc.n_chars"))
    return masked.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces with their places in sequences of 1024."""
    return packing.packed_sequences(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir), name)
    return docs
