"""Erase persons from all stored data while their orders still count.

An erasure writes a new folder of raw tables without the persons, reloads
staging, its CSV exports and the warehouse from it, and then searches all of
them for the erased ids. The report is written last and makes the new raw
folder the current one. A run that stops before that leaves the old raw tables
current, so running it again does all of the work.

Nothing is deleted here: folders of earlier loads still hold the persons until
their owner drops them, `superseded_folders` lists them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import null_if_token, strip
from tillroll.plans.pipeline import STAGING_TABLES, WAREHOUSE_TABLES, build_staging, build_warehouse
from tillroll.session import write_parquet
from tillroll.sources.raw import RAW_DATASETS, RawSource, read_csv
from tillroll.sources.sinks import TableStore, changed_at, folders, new_run_id

REPORT = "erasure_report"
COMMENTS = ("review_comment_title", "review_comment_message")
#: Columns of the changed raw tables that an erasure can blank.
BLANKED = {"shop_customers": (), "shop_orders": ("customer_id",), "order_reviews": COMMENTS}
PERSONAL_IDS = ("customer_unique_id", "customer_id")


def identifier(c: str) -> Column:
    """An id without outer white space; null tokens and blanks are null."""
    return null_if_token(strip(c))


def distinct_ids(df: DataFrame, column: str) -> DataFrame:
    return df.select(identifier(column).alias("id")).where(F.col("id").isNotNull()).distinct()


def having(df: DataFrame, column: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose id is among `ids`, or with "left_anti" all others."""
    return df.join(ids, identifier(column) == ids["id"], how)


def blank(df: DataFrame, columns: tuple[str, ...], column: str, ids: DataFrame) -> DataFrame:
    """`df` with `columns` null where the id in `column` is among `ids`."""
    found = ids.select(F.col("id").alias("_id"))
    marked = df.join(found, identifier(column) == F.col("_id"), "left")
    return marked.select(*[F.when(F.col("_id").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def buyer_ids(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """All buyer ids that some row gives to one of the persons."""
    return distinct_ids(having(customers, "customer_unique_id", persons), "customer_id")


def without_persons(raw: RawSource | Mapping[str, DataFrame], persons: DataFrame) -> dict[str, DataFrame]:
    """The raw tables that name persons, without those in `persons` (id).

    Their buyer rows go, their orders lose the buyer and their reviews the
    comments. A buyer id shared with another person doesn't request that person.
    """
    customers, orders, reviews = (raw[name] for name in BLANKED)
    buyers = buyer_ids(customers, persons)
    ordered = distinct_ids(having(orders, "customer_id", buyers), "order_id")
    return {
        "shop_customers": having(having(customers, "customer_unique_id", persons, "left_anti"), "customer_id", buyers, "left_anti"),
        "shop_orders": blank(orders, ("customer_id",), "customer_id", buyers),
        "order_reviews": blank(reviews, COMMENTS, "order_id", ordered),
    }


def erasure_report(before: Mapping[str, DataFrame] | RawSource, after: Mapping[str, DataFrame] | RawSource) -> DataFrame:
    """Rows removed, blanked and kept per changed table, counted on both versions."""
    counts = []
    for name, columns in BLANKED.items():
        filled = reduce(Column.__or__, [F.col(c).isNotNull() for c in columns], F.lit(False))
        for version, tables in (("before", before), ("after", after)):
            counts.append(tables[name].agg(F.count(F.lit(1)).alias("rows"), F.count_if(filled).alias("filled"))
                          .select(F.lit(name).alias("table_name"), F.lit(version).alias("version"), "*"))
    of = lambda version, c: F.sum(F.when(F.col("version") == version, F.col(c)))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        (of("before", "rows") - of("after", "rows")).alias("removed_rows"),
        (of("before", "filled") - of("after", "filled")).alias("blanked_rows"),
        of("after", "rows").alias("kept_rows"))


def current_raw(spark: SparkSession, raw_dir: str, store: TableStore) -> str:
    """The folder to load raw tables from: that of the last erasure, unless
    `raw_dir` has been delivered anew since."""
    run_id = store.current_run("raw")
    if run_id is None or changed_at(spark, store.path("raw", run_id, REPORT)) <= changed_at(spark, raw_dir):
        return raw_dir
    return store.path("raw", run_id, "").rstrip("/")


def stored_tables(spark: SparkSession, folder: str, store: TableStore) -> dict[str, DataFrame]:
    """Every current table: raw, staging with its exports, and warehouse."""
    staged = store.current_run("staging")
    return ({f"raw {name}": RawSource(spark, folder)[name] for name in RAW_DATASETS}
            | {f"staging {name}": store.read("staging", name, staged) for name in STAGING_TABLES}
            | {f"export {name}": read_csv(spark, store.export_path("staging", staged, name)) for name in STAGING_TABLES}
            | {f"warehouse {name}": store.read("warehouse", name) for name in WAREHOUSE_TABLES})


def require_erased(tables: Mapping[str, DataFrame], persons: DataFrame, buyers: DataFrame) -> None:
    """Raise `ValueError` naming each table and column that still holds one of the ids."""
    found = []
    for name, df in tables.items():
        for column, ids in zip(PERSONAL_IDS, (persons, buyers)):
            if column in df.columns:
                found.append(having(df.select(column), column, ids).groupBy(F.lit(f"{name}.{column}").alias("place"))
                             .agg(F.count(F.lit(1)).alias("rows")))
    left = reduce(DataFrame.unionByName, found).collect() if found else []
    if left:
        raise ValueError("erased persons are left in " + ", ".join(f"{r.place} ({r.rows} rows)" for r in left))


def erase_persons(spark: SparkSession, raw_dir: str, store: TableStore, requests: DataFrame) -> DataFrame:
    """Erase the persons in `requests` (customer_unique_id) from the raw tables of
    `raw_dir` and from the tables in `store`; returns the report.

    Later loads should read `current_raw`, as `raw_dir` itself isn't changed.
    """
    source = RawSource(spark, current_raw(spark, raw_dir, store))
    persons = distinct_ids(requests, "customer_unique_id")
    run_id = new_run_id()
    for name, df in ({name: source[name] for name in RAW_DATASETS} | without_persons(source, persons)).items():
        write_parquet(df, store.path("raw", run_id, f"{name}.parquet"))
    folder = store.path("raw", run_id, "").rstrip("/")
    build_staging(spark, folder, store)
    build_warehouse(spark, store)
    require_erased(stored_tables(spark, folder, store), persons, buyer_ids(source["shop_customers"], persons))
    store.write("raw", REPORT, erasure_report(source, RawSource(spark, folder)), run_id)
    return store.read("raw", REPORT, run_id)


def superseded_folders(store: TableStore) -> list[str]:
    """Folders of all loads but the current ones, stopped loads included; they
    may hold erased persons, as may the raw folder that was loaded first."""
    found = []
    for layer in store.LAST_TABLE:
        kept = store.current_run(layer)
        for pattern in (store.path(layer, "*", ""), store.export_path(layer, "*", "")):
            found += [folder for folder in folders(store.spark, pattern.rstrip("/")) if folder.split("/")[-1] != kept]
    return found
