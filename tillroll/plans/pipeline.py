"""End-to-end jobs: ingest, profile, staging load, warehouse load, full load.

The full load validates every raw input before writing anything, writes the
six staging tables (with CSV exports), rebuilds the eight warehouse tables
from the stored staging tables, checks the warehouse constraints before the
write; readers see a layer only once all its tables are written.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import preview_rows
from tillroll.operators.quality import null_cell, profile_columns
from tillroll.plans import staging
from tillroll.plans.audits import warehouse_constraint_check
from tillroll.plans.warehouse import WAREHOUSE_SCHEMAS, StarSchema
from tillroll.sources.raw import RAW_DATASETS, RawSource, normalize_column_names, read_dataset
from tillroll.sources.sinks import TableStore, changed_at, conform_schema, new_run_id, ordered_report

log = logging.getLogger("tillroll")

STAGING_TABLES = ("customers_clean", "merchants_clean", "products_clean", "orders_clean",
                  "items_clean", "transactions_clean")
WAREHOUSE_TABLES = ("dim_customer", "dim_merchant", "dim_product", "dim_payment_type", "dim_date",
                    "fact_orders", "fact_order_items", "fact_payments")
WAREHOUSE_TOTAL = "warehouse_total"
# Constraint kinds that stop a load; NULL and reference findings are reported.
BLOCKING_KINDS = ("primary_key", "unique")


class RawInputError(ValueError):
    """A raw dataset is absent, unreadable or lacks required columns."""


def _try_read(spark: SparkSession, raw_dir: str, name: str, fmt: str):
    try:
        df = read_dataset(spark, raw_dir, name, fmt)
        df.schema  # resolves the files
        return df, None
    except (PySparkException, Py4JJavaError, ValueError) as exc:
        return None, f"{type(exc).__name__}: {str(exc).splitlines()[0][:200]}"


def ingest_report(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per expected dataset: present, rows, columns and missing
    required columns. Row counts of all present datasets run as one job."""
    counted, absent = [], []
    for name, spec in RAW_DATASETS.items():
        df, _ = _try_read(spark, raw_dir, name, fmt)
        if df is None:
            absent.append((name, False, None, None, []))
            continue
        missing = [c for c in spec.required if c not in df.columns]
        counted.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), F.lit(True).alias("present"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns")))
    schema = "dataset string, present boolean, row_count bigint, column_count int, missing_columns array<string>"
    frames = counted + ([spark.createDataFrame(absent, schema)] if absent else [])
    return reduce(lambda a, b: a.unionByName(b), frames)


def validate_raw(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> None:
    """Raise `RawInputError` naming every absent dataset and missing column.

    Reads only file metadata, so it runs before anything is written.
    """
    problems = []
    for name, spec in RAW_DATASETS.items():
        df, reason = _try_read(spark, raw_dir, name, fmt)
        if df is None:
            problems.append(f"{name}: absent or unreadable ({reason})")
            continue
        missing = [c for c in spec.required if c not in df.columns]
        if missing:
            problems.append(f"{name}: missing required columns {', '.join(missing)}")
    if problems:
        raise RawInputError("; ".join(problems))


def ingest_raw(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Validate the raw datasets (failing on any problem) and report their counts."""
    validate_raw(spark, raw_dir, fmt)
    return ingest_report(spark, raw_dir, fmt)


@dataclass
class Exploration:
    """Profile of a raw folder: the summary, skipped inputs and samples."""

    summary: DataFrame
    skipped: dict[str, str] = field(default_factory=dict)
    samples: dict[str, DataFrame] = field(default_factory=dict)


def explore(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> Exploration:
    """Rows, columns and NULL cells of every readable raw dataset, in one job.

    An unreadable dataset is skipped with its reason; an empty one gets no
    row. Samples are five rows in a fixed order.
    """
    frames, skipped, samples = [], {}, {}
    for name in RAW_DATASETS:
        df, reason = _try_read(spark, raw_dir, name, fmt)
        if df is None:
            skipped[name] = reason
            log.warning("skipping %s: %s", name, reason)
            continue
        fields = df.schema.fields
        cells = reduce(lambda a, b: a + b,
                       [null_cell(f.name, f.dataType).cast("bigint") for f in fields])
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"), F.sum(cells).alias("null_cells")).select(
            F.lit(name).alias("dataset"), "rows", F.lit(len(fields)).cast("int").alias("columns"),
            F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells")))
        samples[name] = preview_rows(df, order_by=df.columns)
    nothing = spark.createDataFrame([], "dataset string, rows bigint, columns int, null_cells bigint")
    summary = reduce(lambda a, b: a.unionByName(b), frames, nothing).where(F.col("rows") > 0)
    return Exploration(summary, skipped, samples)


def profile_raw_columns(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Position, type and NULL count of each column of each raw dataset."""
    frames = []
    for name in RAW_DATASETS:
        df, _ = _try_read(spark, raw_dir, name, fmt)
        if df is not None:
            frames.append(profile_columns(df, name))
    return reduce(lambda a, b: a.unionByName(b), frames, spark.createDataFrame(
        [], "dataset string, column_name string, position int, data_type string, null_count bigint, row_count bigint"))


def staging_tables(raw: RawSource) -> dict[str, DataFrame]:
    """The six staging tables of a raw source, plus the cleaned payments."""
    orders, items, payments = staging.order_tables(raw)
    return {
        "customers_clean": staging.clean_customers(raw["shop_customers"]),
        "merchants_clean": staging.clean_merchants(raw["shop_sellers"]),
        "products_clean": staging.clean_products(raw["shop_products"]),
        "orders_clean": orders,
        "items_clean": items,
        "transactions_clean": staging.resolve_lifecycle(
            staging.merge_transactions(orders, items, payments)),
        "payments_clean": payments,
    }


def build_staging(spark: SparkSession, raw_dir: str, store: TableStore,
                  fmt: str = "parquet") -> DataFrame:
    """Validate, clean and write the staging layer; returns rows per table.

    Each table is written to a new version folder with a headed CSV export;
    readers see the layer once all six are written. Cleaned payments are
    computed for the join but not stored.
    """
    validate_raw(spark, raw_dir, fmt)
    tables = staging_tables(RawSource(spark, raw_dir, fmt))
    run_id = new_run_id()
    counts = {}
    for name in STAGING_TABLES:
        counts[name] = store.write("staging", name, tables[name], run_id)
        store.export_csv("staging", name, run_id)
    log.info("staging stored as %s: %s", run_id, counts)
    return ordered_report(spark, counts.items())


def build_warehouse(spark: SparkSession, store: TableStore,
                    load_time: dt.datetime | None = None) -> DataFrame:
    """Rebuild the eight warehouse tables from the stored staging layer.

    Dimensions are written before facts, and the order fact before the detail
    facts; constraints are checked before the write, and the layer is
    complete once all are written. Returns rows per table plus the total.
    """
    schema = StarSchema(
        store.read("staging", "customers_clean"), store.read("staging", "merchants_clean"),
        store.read("staging", "products_clean"), store.read("staging", "transactions_clean"),
        load_time=load_time)
    tables = schema.tables()
    checks = warehouse_constraint_check(tables)
    found = checks.where(F.col("violations") > 0).collect()
    for row in found:
        log.warning("constraint violated: %s", row.asDict())
    blocking = [row for row in found if row.kind in BLOCKING_KINDS]
    if blocking:
        raise ValueError(f"warehouse constraints violated: {[r.asDict() for r in blocking]}")
    run_id = new_run_id()
    counts = {}
    for name in WAREHOUSE_TABLES:
        counts[name] = store.write("warehouse", name, conform_schema(tables[name], WAREHOUSE_SCHEMAS[name]), run_id)
    total = sum(counts.values())
    log.info("warehouse stored as %s: %d rows in total", run_id, total)
    return ordered_report(spark, [*counts.items(), (WAREHOUSE_TOTAL, total)])


def raw_to_warehouse(spark: SparkSession, raw_dir: str, store: TableStore,
                     fmt: str = "parquet") -> DataFrame:
    """The whole load in one application: ingest, staging, warehouse."""
    ingest_raw(spark, raw_dir, fmt)
    staged = build_staging(spark, raw_dir, store, fmt)
    warehouse = build_warehouse(spark, store)
    return staged.unionByName(warehouse)


# Jobs over a raw folder.

def ingest_raw_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ingest_raw(spark, raw_dir)


def explore_raw_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The summary; samples of five rows per dataset go to the log."""
    found = explore(spark, raw_dir)
    for name, sample in found.samples.items():
        log.info("%s begins with %s", name, [row.asDict() for row in sample.collect()])
    return found.summary


def profile_columns_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profile_raw_columns(spark, raw_dir)


def build_staging_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_staging(spark, raw_dir, TableStore.for_source(spark, raw_dir))


def build_warehouse_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the warehouse from the staging layer of this source, loading
    staging first unless it is newer than the raw files."""
    store = TableStore.for_source(spark, raw_dir)
    run_id = store.current_run("staging")
    if run_id is None or changed_at(spark, store.path("staging", run_id, "customers_clean")) <= changed_at(spark, raw_dir):
        build_staging(spark, raw_dir, store)
    return build_warehouse(spark, store)


def raw_to_warehouse_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_to_warehouse(spark, raw_dir, TableStore.for_source(spark, raw_dir))


__all__ = [
    "ingest_raw", "explore", "profile_raw_columns", "build_staging", "build_warehouse",
    "raw_to_warehouse", "normalize_column_names",
]
