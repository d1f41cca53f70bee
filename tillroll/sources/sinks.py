"""Sinks: CSV exports, schema conforming and stored layers of tables.

`TableStore` replaces whole tables without deleting anything: every run of a
load writes a folder of its own with all tables of a layer. Readers take the
newest run that wrote its last table to the end, so a run that stops midway
leaves the previous tables in place.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import shared_dir, write_parquet

STORE_SETTING = "spark.tillroll.store.dir"


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Headed CSV without an index column: doubled quotes inside quoted
    fields, timestamps as 'YYYY-MM-DD HH:MM:SS', values written as they are."""
    (df.write
     .option("header", True)
     .option("escape", '"')
     .option("quoteAll", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("compression", compression)
     .csv(path))


def declared_columns(schema: str) -> list[tuple[str, str]]:
    """Names and types of a declared schema, 'name type, name type, ...'."""
    return [tuple(field.split(" ", 1)) for field in schema.split(", ")]


def conform_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in declared_columns(schema)])


def new_run_id() -> str:
    """Sortable, unique id of one load run."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders matching `pattern`, sorted."""
    paths = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = paths.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(paths) or []
    return sorted(status.getPath().toString() for status in found)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching `pattern` that Spark has written to the end, sorted."""
    return sorted(mark.removesuffix("/_SUCCESS") for mark in folders(spark, f"{pattern}/_SUCCESS"))


def changed_at(spark: SparkSession, path: str) -> int:
    """When the newest file at or below `path` was changed, in epoch milliseconds."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files, newest = place.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(place, True), 0
    while files.hasNext():
        newest = max(newest, files.next().getModificationTime())
    return newest


class TableStore:
    """Layers of tables under one root folder, each replaced as a whole.

    A layer's last table is written last: its files make the run complete.
    """

    LAST_TABLE = {"staging": "transactions_clean", "warehouse": "fact_payments", "raw": "erasure_report"}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, raw_dir: str) -> "TableStore":
        """The store of one raw source: under the `spark.tillroll.store.dir`
        setting if given, else under the shared folder."""
        base = spark.conf.get(STORE_SETTING, None) or f"{shared_dir(spark)}/tillroll-store"
        tag = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{base}/{tag}")

    def path(self, layer: str, run_id: str, name: str) -> str:
        return f"{self.root}/{layer}/{run_id}/{name}"

    def write(self, layer: str, name: str, df: DataFrame, run_id: str) -> int:
        """Write one table of a run; returns its row count (read from the files)."""
        path = self.path(layer, run_id, name)
        write_parquet(df, path)
        return self.spark.read.parquet(path).count()

    def export_path(self, layer: str, run_id: str, name: str) -> str:
        return f"{self.root}/exports/{layer}/{run_id}/{name}"

    def export_csv(self, layer: str, name: str, run_id: str) -> str:
        """Export a stored table as gzipped CSV, which takes two fifths of the space of plain text."""
        path = self.export_path(layer, run_id, name)
        write_csv(self.spark.read.parquet(self.path(layer, run_id, name)), path, "gzip")
        return path

    def runs(self, layer: str) -> list[str]:
        """The complete runs of a layer, oldest first."""
        complete = finished_folders(self.spark, self.path(layer, "*", self.LAST_TABLE[layer]))
        return [folder.split("/")[-2] for folder in complete]

    def current_run(self, layer: str) -> str | None:
        return next(reversed(self.runs(layer)), None)

    def read(self, layer: str, name: str, run_id: str | None = None) -> DataFrame:
        """A table of the newest complete run, or of a given one."""
        run_id = run_id or self.current_run(layer)
        if run_id is None:
            raise FileNotFoundError(f"no complete {layer} tables under {self.root}")
        return self.spark.read.parquet(self.path(layer, run_id, name))

    def has(self, layer: str) -> bool:
        return self.current_run(layer) is not None


def ordered_report(spark: SparkSession, counts: Iterable[tuple[str, int]]) -> DataFrame:
    """(table_name, row_count) rows from per-table counts."""
    return spark.createDataFrame([(n, int(c)) for n, c in counts], "table_name string, row_count bigint")
