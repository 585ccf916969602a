"""Declared schemas of the raw café tables and a loader that enforces them.

Raw exports are read with these schemas, never with inference, and a missing column is
an error rather than a silent column of NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POS_LINES = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("terminal_id", T.IntegerType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("sold_at", T.TimestampNTZType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(8, 2)),
    T.StructField("gross_amount", T.DecimalType(12, 2)),
    T.StructField("discount_rate", T.DecimalType(3, 2)),
    T.StructField("channel", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("modifiers", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

BRANCHES = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("market_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("time_zone", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("list_price", T.DecimalType(8, 2)),
    T.StructField("launched_on", T.DateType()),
    T.StructField("retired_on", T.DateType()),
    T.StructField("is_seasonal", T.BooleanType()),
])

MEMBERS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("email_hash", T.StringType()),
    T.StructField("signup_at", T.TimestampNTZType()),
    T.StructField("home_branch_id", T.LongType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("segment", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("marketing_opt_in", T.BooleanType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SALES_TARGETS = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("target_amount", T.DecimalType(14, 2)),
    T.StructField("set_at", T.TimestampNTZType()),
])

MARKETS = T.StructType([
    T.StructField("market_id", T.LongType()),
    T.StructField("market_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("median_household_income", T.LongType()),
    T.StructField("cafes_per_10k", T.DoubleType()),
    T.StructField("retail_rent_sqft", T.DecimalType(8, 2)),
    T.StructField("metro_tier", T.StringType()),
])

PROMOTIONS = T.StructType([
    T.StructField("promotion_id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("promotion_name", T.StringType()),
    T.StructField("starts_on", T.DateType()),
    T.StructField("ends_on", T.DateType()),
    T.StructField("discount_rate", T.DecimalType(3, 2)),
])

SCHEMAS: dict[str, T.StructType] = {
    "pos_lines": POS_LINES,
    "branches": BRANCHES,
    "products": PRODUCTS,
    "members": MEMBERS,
    "sales_targets": SALES_TARGETS,
    "markets": MARKETS,
    "promotions": PROMOTIONS,
}


class SchemaMismatch(ValueError):
    """A raw file lacks a declared column or holds one of an incompatible type."""


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns, in order, cast to their declared types.

    Extra columns are dropped. A missing column raises, and casts are ANSI casts, so a
    value that does not fit the declared type fails the job instead of turning NULL.
    """
    present = {f.name for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
    current = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append(c if current[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table at ``path`` in Parquet or headered CSV with its declared schema."""
    schema = SCHEMAS[name]
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = (
            spark.read.format("csv")
            .option("header", "true")
            .option("mode", "FAILFAST")
            .option("enforceSchema", "false")
            .schema(schema)
            .load(path)
        )
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, schema, name)


@dataclass
class CafeTables:
    """The raw tables of one chain, loaded lazily from a folder or given as DataFrames.

    ``folder/<name>.parquet`` (or ``.csv``) is read on first use. Tables passed in
    ``frames`` are used as given, which lets callers run any report on data they
    already hold.
    """

    spark: SparkSession
    folder: str | None = None
    fmt: str = "parquet"
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not given and no folder is set")
            sep = "" if self.folder.endswith("/") else "/"
            self.frames[name] = read_table(self.spark, f"{self.folder}{sep}{name}.{self.fmt}", name, self.fmt)
        return self.frames[name]

    @property
    def pos_lines(self) -> DataFrame:
        return self.table("pos_lines")

    @property
    def branches(self) -> DataFrame:
        return self.table("branches")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def members(self) -> DataFrame:
        return self.table("members")

    @property
    def sales_targets(self) -> DataFrame:
        return self.table("sales_targets")

    @property
    def markets(self) -> DataFrame:
        return self.table("markets")

    @property
    def promotions(self) -> DataFrame:
        return self.table("promotions")


def as_tables(spark: SparkSession, data: "str | CafeTables") -> CafeTables:
    """Accept a folder of raw tables or an existing :class:`CafeTables`."""
    if isinstance(data, CafeTables):
        return data
    return CafeTables(spark, folder=str(data))
