"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC dates, adaptive execution with skew
# handling, and Arrow for the few grouped pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "cohortlab",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    ``master`` and ``shuffle_partitions`` default to what ``spark-submit`` or
    the cluster configuration provides.
    """
    builder = (SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and RDD checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh private
    temporary folder, since a machine-local folder is useless on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cohortlab jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlab-ckpt-"))
    return sc.getCheckpointDir()


# Scratch paths handed out in this process, per application, so that a run
# can remove exactly the intermediate tables it wrote and nothing else.
_MADE: dict[str, list[str]] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the scratch folder for one intermediate table."""
    base = scratch_dir(spark).rstrip("/")
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def release_scratch(spark: SparkSession) -> int:
    """Delete the intermediate tables this application wrote with
    ``scratch_path`` and return how many were removed.

    Only paths handed out in this run are touched, never the scratch folder
    itself or anything another run put there.  Frames that still read a
    staged table fail after this, so call it once the job's outputs are
    written (the command line does so after each job).
    """
    paths = _MADE.pop(spark.sparkContext.applicationId, [])
    if not paths:
        return 0
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath) and fs.delete(hpath, True):
            removed += 1
    return removed


def join_path(base: str, *parts: str) -> str:
    """Join folder names onto a base path or URI."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``cohortlab`` importable in Python workers.

    Grouped pandas steps pickle functions of this package by reference, so
    the workers must be able to import it.  When the package is not already
    installed with the job (``--py-files`` or an environment), it is zipped
    once per application and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cohortlab-pyfiles-"), "cohortlab.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpointed(df, name: str = "stage"):
    """``df`` written once as a parquet table in the shared scratch folder and
    read back, for frames that several later passes read.  It cuts the
    lineage (a lost executor costs a re-read, not a recomputation) and,
    unlike an RDD checkpoint of an unpersisted frame, evaluates the plan
    only once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
