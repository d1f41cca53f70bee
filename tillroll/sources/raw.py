"""Raw marketplace datasets: declared schemas, required columns and readers.

The source delivers headed CSV text. Every column is text except a few
declared `bigint` and `double` columns. Readers normalise column names, cast
declared columns by name (never by position) and read the null tokens as NULL.
The same readers serve Parquet copies of the raw tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.text import normalize_name, null_if_token


@dataclass(frozen=True)
class DatasetSpec:
    """Declared shape of one raw dataset."""

    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
    natural_key: tuple[str, ...] | None = None
    multiline: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def declared_types(self) -> dict[str, str]:
        return dict(self.columns)


def _text(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, "string") for n in names)


ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

SHOP_ORDERS = DatasetSpec(
    "shop_orders",
    _text("order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS),
    required=("order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS),
    natural_key=("order_id",),
)
SHOP_CUSTOMERS = DatasetSpec(
    "shop_customers",
    _text("customer_id", "customer_unique_id", "customer_zip_code_prefix",
          "customer_city", "customer_state"),
    required=("customer_id", "customer_unique_id", "customer_zip_code_prefix",
              "customer_city", "customer_state"),
    natural_key=("customer_id",),
)
SHOP_SELLERS = DatasetSpec(
    "shop_sellers",
    _text("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    required=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    natural_key=("seller_id",),
)
SHOP_PRODUCTS = DatasetSpec(
    "shop_products",
    _text("product_id", "product_category_name") + tuple(
        (c, "double") for c in (
            "product_name_length", "product_description_length", "product_photos_qty",
            "product_weight_g", "product_length_cm", "product_height_cm",
            "product_width_cm")),
    required=("product_id", "product_category_name"),
    natural_key=("product_id",),
)
ORDER_ITEMS = DatasetSpec(
    "order_items",
    (("order_id", "string"), ("order_item_id", "bigint"), ("product_id", "string"),
     ("seller_id", "string"), ("shipping_limit_date", "string"), ("price", "string"),
     ("freight_value", "string")),
    required=("order_id", "seller_id", "product_id", "shipping_limit_date", "price",
              "freight_value"),
    natural_key=("order_id", "order_item_id"),
)
ORDER_PAYMENTS = DatasetSpec(
    "order_payments",
    (("order_id", "string"), ("payment_sequential", "bigint"), ("payment_type", "string"),
     ("payment_installments", "bigint"), ("payment_value", "string")),
    required=("order_id", "payment_type", "payment_installments", "payment_value"),
    natural_key=("order_id", "payment_sequential"),
)
ORDER_REVIEWS = DatasetSpec(
    "order_reviews",
    (("review_id", "string"), ("order_id", "string"), ("review_score", "bigint"),
     ("review_comment_title", "string"), ("review_comment_message", "string"),
     ("review_creation_date", "string"), ("review_answer_timestamp", "string")),
    natural_key=("review_id", "order_id"),
    multiline=True,
)
GEOLOCATION = DatasetSpec(
    "geolocation",
    (("geolocation_zip_code_prefix", "string"), ("geolocation_lat", "double"),
     ("geolocation_lng", "double"), ("geolocation_city", "string"),
     ("geolocation_state", "string")),
)
CATEGORY_NAMES = DatasetSpec(
    "category_names",
    _text("product_category_name", "product_category_name_english"),
    natural_key=("product_category_name",),
)

# The nine raw datasets, in the order the load validates them.
RAW_DATASETS: dict[str, DatasetSpec] = {
    spec.name: spec
    for spec in (SHOP_CUSTOMERS, SHOP_SELLERS, ORDER_ITEMS, SHOP_PRODUCTS, CATEGORY_NAMES,
                 ORDER_REVIEWS, SHOP_ORDERS, GEOLOCATION, ORDER_PAYMENTS)
}


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Apply the column-name rule to every column; two names that collide fail."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.toDF(*names) if names != df.columns else df


def map_null_tokens(df: DataFrame) -> DataFrame:
    """Read the null tokens as NULL in every text column."""
    exprs = [
        null_if_token(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*exprs)


def conform_declared_types(df: DataFrame, spec: DatasetSpec | None) -> DataFrame:
    """Cast declared columns by name; undeclared (extra) columns pass unchanged.

    Text that does not parse as a declared number becomes NULL rather than
    failing the scan.
    """
    if spec is None:
        return df
    declared = spec.declared_types
    exprs = []
    for f in df.schema.fields:
        target = declared.get(f.name)
        if target is None or f.dataType.simpleString() == target:
            exprs.append(F.col(f.name))
        elif isinstance(f.dataType, StringType):
            exprs.append(F.trim(F.col(f.name)).try_cast(target).alias(f.name))
        else:
            exprs.append(F.col(f.name).try_cast(target).alias(f.name))
    return df.select(*exprs)


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Headed UTF-8 CSV as text columns: doubled quotes, quoted newlines when
    `multiline`, blank lines skipped, values not trimmed."""
    return (spark.read
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", multiline)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("mode", "PERMISSIVE")
            .csv(path))


def dataset_path(raw_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{raw_dir.rstrip('/')}/{name}.{fmt}"


def read_dataset(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet",
                 spec: DatasetSpec | None = None) -> DataFrame:
    """Read one raw dataset by name from `raw_dir` (`<name>.parquet` or
    `<name>.csv`), with normalised names, declared types and null tokens read
    as NULL. A missing dataset raises."""
    spec = spec or RAW_DATASETS.get(name)
    path = dataset_path(raw_dir, name, fmt)
    if fmt == "csv":
        df = read_csv(spark, path, multiline=bool(spec and spec.multiline))
    else:
        df = spark.read.format(fmt).load(path)
    df = normalize_column_names(df)
    return map_null_tokens(conform_declared_types(df, spec))


class RawSource:
    """Lazy access to the raw datasets of one source folder."""

    def __init__(self, spark: SparkSession, raw_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.raw_dir = raw_dir
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_dataset(self.spark, self.raw_dir, name, self.fmt)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


def sql_raw_view(name: str) -> str:
    """DuckDB CTE `raw_<name>` reading a raw table with null tokens as NULL."""
    from tillroll.functions.text import sql_null_if_token

    spec = RAW_DATASETS[name]
    cols = ", ".join(
        f"{sql_null_if_token(c)} AS {c}" if t == "string" else f"CAST({c} AS {t.upper()}) AS {c}"
        for c, t in spec.columns)
    return f"raw_{name} AS (SELECT {cols} FROM {name})"
