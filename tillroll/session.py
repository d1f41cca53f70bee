"""Session helpers: a tuned builder for local runs and the shared scratch folder.

Jobs that must cut lineage or stage an intermediate table write it under the
folder the cluster names in `spark.checkpoint.dir`, never a machine-local
folder, so a lost executor cannot take the only copy with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: exact ANSI casts, zone-free timestamps, and
# adaptive execution so joins and aggregates re-plan on runtime sizes and
# split skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "tillroll") -> SparkSession:
    """A local session with the recommended settings (for tests and laptops)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared scratch folder: the session's checkpoint folder.

    Read from the running context or from `spark.checkpoint.dir`; only a local
    session without either gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for intermediate tables")
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one intermediate table."""
    return f"{shared_dir(spark)}/tillroll/{label}-{uuid.uuid4().hex}"


def write_parquet(df, path: str) -> None:
    """Write `df` as Parquet. Most columns hold ids without any repeats in them,
    which the default codec stores as they are and Zstandard at half the size."""
    df.write.option("compression", "zstd").parquet(path)


def materialize(df, label: str = "stage"):
    """Write `df` once to a new folder under the shared folder and read it back.

    Cuts lineage and pins nondeterministic steps (sampling-based range bounds,
    shuffle fetch order) so later reads see exactly one evaluation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    write_parquet(df, path)
    return spark.read.parquet(path)
