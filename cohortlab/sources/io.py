"""File sources and sinks: delimited text, SVMlight samples, external tables,
code lists, predictions and saved models.

Every reader declares its schema; no column is inferred.  Writers replace the
target folder and, where a stage's rows must come out in a total order,
sort with a range-partitioned ``orderBy`` at the sink only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab import schemas

OUTCOMES_FILE = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("death_date", T.DateType()),
    T.StructField("label", T.IntegerType()),
])

VOCABULARY_FILE = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("event_id", T.StringType()),
])

SVMLIGHT_LAYOUTS = ("label", "id label", "id")


# Quotes are doubled inside quoted fields, which may hold line breaks; a backslash is a letter like any other.
CSV_DIALECT = {"quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_FILE_ROWS = 500_000
CSV_TABLES = {"patient_events": schemas.EVENTS_FILE, "mortality": OUTCOMES_FILE, "feature_map": VOCABULARY_FILE}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True, sep: str = ",") -> DataFrame:
    """The columns of ``schema``, by position, and ``misfit``: null, or the line if it doesn't fit.

    A line fits if it has as many fields as the schema and each is empty or text of
    its type (dates as yyyy-MM-dd).  Empty fields and NaN are null.  Since a field may
    go over several lines, one task reads a whole file: deliver large tables as many files.
    """
    text = T.StructType([*[T.StructField(f.name, T.StringType()) for f in schema], T.StructField("misfit", T.StringType())])
    rows = (spark.read.schema(text).options(**CSV_DIALECT).option("multiLine", True).option("header", header).option("sep", sep)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "misfit").csv(path))
    typed, wrong = {}, F.lit(False)
    for f in schema:
        given = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            value = F.when(given.rlike(r"^\d{4}-\d\d-\d\d$"), given.try_cast("date"))
        else:
            value = given.try_cast(f.dataType)
        wrong = wrong | (given.isNotNull() & value.isNull())
        if isinstance(f.dataType, T.DoubleType):
            value = F.when(~F.isnan(value), value)
        typed[f.name] = value.alias(f.name)
    line = F.to_csv(F.struct(*[F.col(f.name) for f in schema]), {"sep": sep, "escape": '"'})
    return rows.select(*typed.values(), F.coalesce("misfit", F.when(wrong, line)).alias("misfit"))


def _fitting(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("misfit").isNull()).drop("misfit")


def read_events(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Typed rows of the five-column event CSV, without lines that don't fit."""
    return _fitting(read_csv(spark, path, schemas.EVENTS_FILE, header))


def read_outcomes(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Typed rows of the death-record CSV: patient_id, death_date, label."""
    return _fitting(read_csv(spark, path, OUTCOMES_FILE, header))


def read_vocabulary(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """A supplied index-to-code map: idx, event_id."""
    return _fitting(read_csv(spark, path, VOCABULARY_FILE, header, sep))


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Replace ``path`` with the frame's rows as CSV that ``read_csv`` reads back; null is an empty field.

    Files hold at most CSV_FILE_ROWS rows, since ``read_csv`` reads each in one task.
    """
    (df.write.mode("overwrite").option("maxRecordsPerFile", CSV_FILE_ROWS).options(**CSV_DIALECT).option("header", header).option("quoteAll", True)
     .option("dateFormat", "yyyy-MM-dd").option("nullValue", "").option("emptyValue", "").csv(path))


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None,
                   fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Drop and recreate an external table over a folder (or file) of data."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    kwargs = dict(options or {})
    if schema is not None:
        return spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **kwargs)
    return spark.catalog.createTable(name, path=path, source=fmt, **kwargs)


def load_csv_view(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """A header CSV read as text columns with malformed rows dropped, cached so
    that every later projection sees the same rows, and registered as a view
    under ``name`` or the file's stem."""
    df = (spark.read.option("header", True).option("mode", "DROPMALFORMED")
          .option("inferSchema", False).csv(path)).cache()
    view = name or path.rstrip("/").split("/")[-1].split(".")[0]
    df.createOrReplaceTempView(view)
    return df


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """One code per line, lower-cased and de-duplicated: ``code``."""
    return (spark.read.text(path).select(F.lower(F.col("value")).alias("code"))
            .filter(F.col("code") != "").distinct())


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    order_by: list[str] | None = None) -> None:
    """Replace ``path`` with the frame's rows as delimited text."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").option("sep", sep).option("header", header).csv(path)


def svmlight_lines(samples: DataFrame, layout: str = "label", ids: str = "feature_ids",
                   values: str = "feature_values") -> DataFrame:
    """``patient_id, line``: 'label idx:value ...' (or with the patient id
    first, or the id alone), values with six decimals, no trailing blank.
    Rows without a label get a dummy label of 1 in a labelled layout."""
    if layout not in SVMLIGHT_LAYOUTS:
        raise ValueError(f"layout must be one of {SVMLIGHT_LAYOUTS}")
    pairs = F.transform(F.arrays_zip(F.col(ids).alias("i"), F.col(values).alias("v")),
                        lambda p: F.format_string("%d:%.6f", p["i"], p["v"]))
    body = F.array_join(pairs, " ")
    label = (F.col("label") if "label" in samples.columns else F.lit(1)).cast("int").cast("string")
    head = {"label": [label], "id label": [F.col("patient_id").cast("string"), label],
            "id": [F.col("patient_id").cast("string")]}[layout]
    line = F.concat_ws(" ", *head, F.when(F.size(F.col(ids)) > 0, body))
    return samples.select("patient_id", line.alias("line"))


def write_svmlight(samples: DataFrame, path: str, layout: str = "label") -> None:
    """Replace ``path`` with one SVMlight line per sample, patients ascending."""
    lines = svmlight_lines(samples, layout).orderBy("patient_id")
    lines.select(F.col("line").alias("value")).write.mode("overwrite").text(path)


def parse_svmlight(lines: DataFrame, layout: str = "label", value_col: str = "value") -> DataFrame:
    """Parse SVMlight text rows into samples.  Index 0 is legal, a label alone
    is an empty vector and trailing blanks are ignored."""
    if layout not in SVMLIGHT_LAYOUTS:
        raise ValueError(f"layout must be one of {SVMLIGHT_LAYOUTS}")
    tokens = F.split(F.trim(F.col(value_col)), r"\s+")
    skip = {"label": 1, "id label": 2, "id": 1}[layout]
    rest = F.filter(F.slice(tokens, skip + 1, 1 << 30), lambda t: t != "")
    pairs = F.transform(rest, lambda t: F.split(t, ":"))
    out = []
    if layout.startswith("id"):
        out.append(tokens[0].try_cast("long").alias("patient_id"))
    if "label" in layout:
        lab = tokens[skip - 1].try_cast("double").cast("int")
        out.append(lab.alias("label"))
    out += [F.transform(pairs, lambda p: p[0].try_cast("int")).alias("feature_ids"),
            F.transform(pairs, lambda p: p[1].try_cast("double")).alias("feature_values")]
    return lines.filter(F.trim(F.col(value_col)) != "").select(*out)


def read_svmlight(spark: SparkSession, path: str, layout: str = "label") -> DataFrame:
    return parse_svmlight(spark.read.text(path), layout)


def write_predictions(predictions: DataFrame, path: str, label_col: str = "label") -> None:
    """Header CSV part files ``patient_id,label``, patients ascending across
    the parts (range-partitioned sort, no single-task funnel)."""
    (predictions.select("patient_id", F.col(label_col).alias("label")).orderBy("patient_id")
     .write.mode("overwrite").option("header", True).csv(path))


def save_linear_models(models: DataFrame, path: str) -> None:
    """Store linear models (model_id, feature_id, weight), one folder per model."""
    (models.select(F.col("model_id").cast("int"), F.col("feature_id").cast("int"),
                   F.col("weight").cast("double"))
     .write.mode("overwrite").partitionBy("model_id").parquet(path))


def load_linear_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LINEAR_MODEL).parquet(path).select("model_id", "feature_id", "weight")
