"""Data-quality audits of the raw tables and the warehouse.

Each audit returns a small report DataFrame (one row per table, column or
check) and never fails the job by itself; `tillroll.operators.quality`
holds the checks that do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_PATTERN, MONEY_TYPE, SUM_TYPE, parse_money, sql_parse_money
from tillroll.functions.temporal import parse_timestamp
from tillroll.functions.text import lower_case, strip
from tillroll.operators.quality import Constraint, constraint_violations, scalar_row
from tillroll.plans.warehouse import (
    FACT_ORDER_ITEMS_COLUMNS, FACT_ORDERS_COLUMNS, FACT_PAYMENTS_COLUMNS, StarSchema,
)
from tillroll.sources.raw import RAW_DATASETS, RawSource, sql_raw_view

MONEY_COLUMNS = {"order_items": ("price", "freight_value"), "order_payments": ("payment_value",)}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_duplicate_report(raw: RawSource) -> DataFrame:
    """Rows, distinct rows and conflicting natural keys per raw table.

    Money compares as decimal(14,2), so '58.9' and '58.90' are the same row.
    A conflicting key has no NULL part and sits on two or more distinct rows.
    """
    frames = []
    for name, spec in RAW_DATASETS.items():
        df = raw[name]
        money = {c: parse_money(c) for c in MONEY_COLUMNS.get(name, ()) if c in df.columns}
        typed = df.withColumns(money) if money else df
        repeats = typed.groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("_rows"))
        conflicts = F.lit(None)
        counts = repeats.select("_rows", F.lit(1).alias("_distinct"))
        if spec.natural_key:
            keys = list(spec.natural_key)
            complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
            counts = repeats.groupBy(*keys).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
            conflicts = F.count_if(complete & (F.col("_distinct") > 1))
        frames.append(counts.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum("_distinct"), F.lit(0)).alias("distinct_rows"),
            conflicts.cast("bigint").alias("conflicting_keys")).select(F.lit(name).alias("table_name"), "*"))
    return _union(frames)


# (child table, child column, parent table, parent column)
RAW_REFERENCES = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "shop_products", "product_id"),
    ("order_items", "seller_id", "shop_sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_products", "product_category_name", "category_names", "product_category_name"),
)


def orphan_references(raw: RawSource) -> DataFrame:
    """Child rows whose reference matches no parent row exactly."""
    frames = []
    for child, c_col, parent, p_col in RAW_REFERENCES:
        values = (raw[child].where(F.col(c_col).isNotNull()).groupBy(F.col(c_col).alias("v"))
                  .agg(F.count(F.lit(1)).alias("n")))
        parents = raw[parent].select(F.col(p_col).alias("v"), F.lit(True).alias("known")).distinct()
        orphan = F.col("known").isNull()
        frames.append(values.join(parents, "v", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"),
        ).select(F.lit(f"{child}.{c_col}->{parent}.{p_col}").alias("reference"), "*"))
    return _union(frames)


TIMESTAMP_TEXT_COLUMNS = (
    ("shop_orders", ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                     "order_delivered_customer_date", "order_estimated_delivery_date")),
    ("order_items", ("shipping_limit_date",)),
    ("order_reviews", ("review_creation_date", "review_answer_timestamp")),
)


def timestamp_parse_failures(raw: RawSource) -> DataFrame:
    """Present and unparseable timestamp texts per raw column; one scan per table."""
    frames = []
    for table, columns in TIMESTAMP_TEXT_COLUMNS:
        df = raw[table]
        measures = []
        for c in columns:
            measures += [F.count(c).alias(f"{c}__present"),
                         F.count_if(F.col(c).isNotNull() & parse_timestamp(c).isNull()).alias(f"{c}__failed")]
        wide = df.agg(*measures)
        stack = F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.col(f"{c}__present").alias("present"),
                     F.col(f"{c}__failed").alias("failed")) for c in columns]))
        frames.append(wide.select(stack.alias("r")).select("r.*"))
    return _union(frames)


# Declared bounds of raw columns: text widths in characters and money precision.
TEXT_BOUNDS = (
    ("shop_customers", "customer_id", 255), ("shop_customers", "customer_unique_id", 255),
    ("shop_customers", "customer_zip_code_prefix", 20), ("shop_customers", "customer_city", 100),
    ("shop_customers", "customer_state", 100),
    ("shop_sellers", "seller_id", 255), ("shop_sellers", "seller_zip_code_prefix", 20),
    ("shop_sellers", "seller_city", 100), ("shop_sellers", "seller_state", 100),
)
MONEY_BOUNDS = (("order_items", "price"), ("order_items", "freight_value"),
                ("order_payments", "payment_value"))
MONEY_PRECISION = (14, 2)


def check_type_bounds(raw: RawSource) -> DataFrame:
    """Checked values and bound violations per bounded column; one scan per table."""
    limit = 10 ** (MONEY_PRECISION[0] - MONEY_PRECISION[1])
    checks: dict[str, list] = {}
    for table, column, width in TEXT_BOUNDS:
        checks.setdefault(table, []).append(
            (column, str(width), F.length(strip(column)) > width))
    for table, column in MONEY_BOUNDS:
        text = strip(column)
        big = text.rlike(MONEY_PATTERN) & (F.abs(text.try_cast("decimal(38,6)")) >= limit)
        checks.setdefault(table, []).append(
            (column, f"decimal({MONEY_PRECISION[0]},{MONEY_PRECISION[1]})",
             F.coalesce(big | (text.rlike(MONEY_PATTERN) & text.try_cast("decimal(38,6)").isNull()),
                        F.lit(False))))
    frames = []
    for table, items in checks.items():
        measures = []
        for column, _, bad in items:
            measures += [F.count(column).alias(f"{column}__checked"),
                         F.count_if(F.col(column).isNotNull() & bad).alias(f"{column}__violations")]
        wide = raw[table].agg(*measures)
        stack = F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{column}").alias("column_name"), F.lit(bound).alias("bound"),
                     F.col(f"{column}__checked").alias("checked"),
                     F.col(f"{column}__violations").alias("violations"))
            for column, bound, _ in items]))
        frames.append(wide.select(stack.alias("r")).select("r.*"))
    return _union(frames)


def category_translation_gaps(raw: RawSource) -> DataFrame:
    """Normalised product categories with no English name in the lookup."""
    products = raw["shop_products"].select(
        lower_case("product_category_name").alias("product_category_name"), "product_id").where(
        F.col("product_category_name").isNotNull())
    known = raw["category_names"].select("product_category_name").distinct()
    gaps = products.join(known, "product_category_name", "left_anti")
    return gaps.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"), F.count_distinct("product_id").alias("distinct_products"))


#: Columns that a line or a payment needs to be loaded, and its value.
LOADED_ROWS = {"shop_orders": ((), None), "order_items": (("seller_id", "product_id", "price"), "price"),
               "order_payments": (("payment_value",), "payment_value")}


def load_reconciliation(raw: RawSource) -> DataFrame:
    """What became of every raw order, line and payment: loaded, or why not.

    Equal rows are counted together first. What an order has is one row per
    order id, reduced before it is joined to the rows.
    """
    counted = {}
    for table in LOADED_ROWS:
        rows = raw[table].withColumns({c: parse_money(c) for c in MONEY_COLUMNS.get(table, ())})
        counted[table] = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    complete = {table: reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in needed], F.lit(True))
                for table, (needed, _) in LOADED_ROWS.items()}
    has = _union([rows.where(complete[table]).select("order_id", F.lit(table).alias("has")) for table, rows in counted.items()])
    orders = has.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        *[F.max(F.col("has") == table).alias(f"_{table}") for table in LOADED_ROWS])
    frames = []
    for table, (_, value) in LOADED_ROWS.items():
        outcome = F.when(F.col("order_id").isNull(), "no_order_id").when(~complete[table], "incomplete")
        for needed, reason in (("shop_orders", "unknown_order"), ("order_items", "no_items"), ("order_payments", "no_payment")):
            outcome = outcome.when(~F.coalesce(f"_{needed}", F.lit(False)), reason)
        each = F.explode(F.array(F.struct(outcome.otherwise("loaded").alias("outcome"), F.lit(1).cast("bigint").alias("n")),
                                 F.struct(F.lit("repeat").alias("outcome"), (F.col("_n") - 1).alias("n"))))
        worth = F.coalesce(F.col(value), F.lit(0)) if value else F.lit(None)
        rows = counted[table].join(orders, "order_id", "left").select(worth.cast(MONEY_TYPE).alias("value"), each.alias("r")).where("r.n > 0")
        frames.append(rows.groupBy(F.lit(table).alias("table_name"), F.col("r.outcome").alias("outcome")).agg(
            F.sum("r.n").alias("row_count"), F.sum(F.col("value") * F.col("r.n")).cast(SUM_TYPE).alias("value")))
    return _union(frames)


# (fact, key column, natural id it was looked up from)
FACT_LOOKUPS = (
    ("fact_orders", "customer_key", "customer_id"),
    ("fact_order_items", "fact_order_key", "order_id"),
    ("fact_order_items", "customer_key", "customer_id"),
    ("fact_order_items", "merchant_key", "merchant_id"),
    ("fact_order_items", "product_key", "product_id"),
    ("fact_payments", "fact_order_key", "order_id"),
    ("fact_payments", "customer_key", "customer_id"),
    ("fact_payments", "payment_type_key", "payment_type"),
)


def unresolved_lookups(s: StarSchema) -> DataFrame:
    """Fact rows whose non-NULL natural id found no key, per key column."""
    sources = {
        "fact_orders": s.keyed_orders,
        "fact_order_items": s.fact_order_items_wide,
        "fact_payments": s.fact_payments_wide,
    }
    frames = []
    for table in ("fact_orders", "fact_order_items", "fact_payments"):
        lookups = [(k, n) for t, k, n in FACT_LOOKUPS if t == table]
        measures = [F.count(F.lit(1)).alias("rows")] + [
            F.count_if(F.col(n).isNotNull() & F.col(k).isNull()).alias(f"{k}__unresolved")
            for k, n in lookups]
        wide = sources[table].agg(*measures)
        stack = F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(k).alias("key_column"),
                     F.col("rows").alias("rows"), F.col(f"{k}__unresolved").alias("unresolved"))
            for k, _ in lookups]))
        frames.append(wide.select(stack.alias("r")).select("r.*"))
    return _union(frames)


# Declared constraints of the star schema.
WAREHOUSE_UNIQUE = {
    "dim_customer": ("customer_id",), "dim_merchant": ("merchant_id",),
    "dim_product": ("product_id",), "dim_payment_type": ("payment_type",),
    "dim_date": ("full_date",), "fact_orders": ("order_id",),
}
FACT_REFERENCES = {
    "fact_orders": (("customer_key", "dim_customer"),),
    "fact_order_items": (("fact_order_key", "fact_orders"), ("customer_key", "dim_customer"),
                         ("merchant_key", "dim_merchant"), ("product_key", "dim_product")),
    "fact_payments": (("fact_order_key", "fact_orders"), ("customer_key", "dim_customer"),
                      ("payment_type_key", "dim_payment_type")),
}
FACT_COLUMNS = {"fact_orders": FACT_ORDERS_COLUMNS, "fact_order_items": FACT_ORDER_ITEMS_COLUMNS,
                "fact_payments": FACT_PAYMENTS_COLUMNS}


def declared_constraints(table: str, columns: list[str]) -> list[Constraint]:
    """The keys, not-NULL columns and references of one warehouse table."""
    unique = WAREHOUSE_UNIQUE.get(table, ())
    required = [*unique]
    if table == "dim_date":
        required = columns
    if table.startswith("fact_"):
        required = list(dict.fromkeys([*unique, "order_id", "customer_key"]))
    references = [(column, parent, column) for column, parent in FACT_REFERENCES.get(table, ())]
    references += [(c, "dim_date", "date_key") for c in FACT_COLUMNS.get(table, ()) if c.endswith("date_key")]
    return [Constraint(table, columns[0], "primary_key"),
            *[Constraint(table, c, "unique") for c in unique],
            *[Constraint(table, c, "not_null") for c in required],
            *[Constraint(table, c, "foreign_key", parent, key) for c, parent, key in references]]


def warehouse_constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the declared keys, not-NULL columns and references.

    One row per (table, column, kind); run before the tables are written,
    because Parquet tables do not enforce constraints.
    """
    return constraint_violations(tables, [c for table, df in tables.items() for c in declared_constraints(table, df.columns)])


def fanout_audit(s: StarSchema) -> DataFrame:
    """Joined-grain versus source-grain totals: rows of the detail facts and
    the two value sums of the order fact."""
    dec = "decimal(38,2)"
    joined = s.fact_orders.agg(F.sum("total_item_value").alias("i"), F.sum("total_payment_value").alias("p"))
    source = s.fact_orders_source_grain.agg(F.sum("total_item_value").alias("i"),
                                            F.sum("total_payment_value").alias("p"))
    rows = [
        ("item_rows", s.fact_order_items.agg(F.count(F.lit(1)).alias("v")),
         s.item_lines.agg(F.count(F.lit(1)).alias("v"))),
        ("payment_rows", s.fact_payments.agg(F.count(F.lit(1)).alias("v")),
         s.payment_lines.agg(F.count(F.lit(1)).alias("v"))),
        ("total_item_value", joined.select(F.col("i").alias("v")), source.select(F.col("i").alias("v"))),
        ("total_payment_value", joined.select(F.col("p").alias("v")), source.select(F.col("p").alias("v"))),
    ]
    frames = [scalar_row("measure", m, {"joined_value": j, "source_value": x}, dec)
              for m, j, x in rows]
    return _union(frames)


def load_reconciliation_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_reconciliation(RawSource(spark, raw_dir))


def raw_duplicate_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_duplicate_report(RawSource(spark, raw_dir))


def orphan_references_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return orphan_references(RawSource(spark, raw_dir))


def timestamp_parse_failures_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return timestamp_parse_failures(RawSource(spark, raw_dir))


def check_type_bounds_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return check_type_bounds(RawSource(spark, raw_dir))


def category_translation_gaps_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return category_translation_gaps(RawSource(spark, raw_dir))


def unresolved_lookups_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return unresolved_lookups(StarSchema.from_raw(spark, raw_dir))


def warehouse_constraint_check_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse_constraint_check(StarSchema.from_raw(spark, raw_dir).tables())


def fanout_audit_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fanout_audit(StarSchema.from_raw(spark, raw_dir))


def _orphan_references_sql() -> str:
    views = ", ".join(sql_raw_view(name) for name in RAW_DATASETS)
    return f"WITH {views}\n" + " UNION ALL ".join(
        f"SELECT '{child}.{c}->{parent}.{p}' AS reference, count(*) AS child_rows, "
        f"count(*) FILTER (NOT known) AS orphan_rows, count(DISTINCT v) FILTER (NOT known) AS orphan_keys "
        f"FROM (SELECT {c} AS v, {c} IN (SELECT {p} FROM raw_{parent} WHERE {p} IS NOT NULL) AS known "
        f"FROM raw_{child} WHERE {c} IS NOT NULL)" for child, c, parent, p in RAW_REFERENCES)


def _raw_duplicate_report_sql() -> str:
    parts = []
    for name, spec in RAW_DATASETS.items():
        money = ", ".join(f"{sql_parse_money(c)} AS {c}" for c in MONEY_COLUMNS.get(name, ()))
        rows = f"(SELECT *{f' REPLACE ({money})' if money else ''} FROM raw_{name})"
        keys = list(spec.natural_key or ())
        conflicts = (f"(SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM {rows}) WHERE "
                     f"{' AND '.join(f'{k} IS NOT NULL' for k in keys)} GROUP BY {', '.join(keys)} HAVING count(*) > 1))"
                     if keys else "NULL")
        parts.append(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {rows}) AS row_count, "
                     f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {rows})) AS distinct_rows, "
                     f"{conflicts} AS conflicting_keys")
    return f"WITH {', '.join(sql_raw_view(name) for name in RAW_DATASETS)}\n" + " UNION ALL ".join(parts)


ORPHAN_REFERENCES_SQL = _orphan_references_sql()
RAW_DUPLICATE_REPORT_SQL = _raw_duplicate_report_sql()


def _load_reconciliation_sql() -> str:
    typed = {"shop_orders": "", "order_items": f" REPLACE ({sql_parse_money('price')} AS price, {sql_parse_money('freight_value')} AS freight_value)",
             "order_payments": f" REPLACE ({sql_parse_money('payment_value')} AS payment_value)"}
    checks = {"unknown_order": "shop_orders", "no_items": "order_items", "no_payment": "order_payments"}
    views = [sql_raw_view(t) for t in typed]
    views += [f"all_{t} AS (SELECT *{replace}, row_number() OVER (PARTITION BY COLUMNS(*)) AS copy FROM raw_{t})".replace(
        "COLUMNS(*)", ", ".join(sql_parse_money(c) if c in MONEY_COLUMNS.get(t, ()) else c for c in RAW_DATASETS[t].column_names))
        for t, replace in typed.items()]
    parts = []
    for table, (needed, value) in LOADED_ROWS.items():
        missing = " OR ".join(f"{c} IS NULL" for c in needed) or "false"
        known = " ".join(
            f"WHEN order_id NOT IN (SELECT order_id FROM all_{t} WHERE order_id IS NOT NULL"
            f"{''.join(f' AND {c} IS NOT NULL' for c in LOADED_ROWS[t][0])}) THEN '{reason}'" for reason, t in checks.items())
        worth = f"coalesce(sum({value}), 0)" if value else "NULL"
        parts.append(
            f"SELECT '{table}' AS table_name, CASE WHEN copy > 1 THEN 'repeat' WHEN order_id IS NULL THEN 'no_order_id' "
            f"WHEN {missing} THEN 'incomplete' {known} ELSE 'loaded' END AS outcome, count(*) AS row_count, {worth} AS value "
            f"FROM all_{table} GROUP BY 1, 2")
    return f"WITH {', '.join(views)}\n" + " UNION ALL ".join(parts)


LOAD_RECONCILIATION_SQL = _load_reconciliation_sql()
