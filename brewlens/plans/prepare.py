"""Loading and maintaining the clean tables: POS line ingestion with quarantine, the
sales fact, the current member, target and branch tables, the member history, daily
incremental merges of arriving lines, report export and the monthly close.

Every job that writes takes the folder to write to. When none is given it writes to a
fresh folder under the session's shared checkpoint folder and returns the table read
back from storage, so what a caller sees is what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlens.functions import (
    SPAN_END,
    SPAN_LAST_DAY,
    SPAN_START,
    day,
    in_period,
    money,
    month_start,
    net_amount,
    open_on,
    ratio,
    ts,
)
from brewlens.operators.versions import LINE_KEY, current_lines, latest_rows
from brewlens.plans.common import current_members
from brewlens.plans.targets import current_targets, target_status
from brewlens.session import materialize, new_work_dir, path_exists
from brewlens.sources import add_partitions, as_tables, read_partitions, read_version, write_partitions, write_version
from brewlens.sources.tables import POS_LINES

CLEAN_LINES = T.StructType(
    POS_LINES.fields
    + [
        T.StructField("sale_date", T.DateType()),
        T.StructField("net_amount", T.DecimalType(38, 4)),
        T.StructField("month", T.DateType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in POS_LINES.fields] + ["sale_date", "month", "net_amount"]


def _with_derived(df: DataFrame) -> DataFrame:
    return df.withColumn("sale_date", F.to_date("sold_at")).withColumn("month", month_start("sold_at")).withColumn(
        "net_amount", money(net_amount())
    )


def ingest_pos_lines(
    spark: SparkSession, data, out_dir: str | None = None, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Clean POS lines: the current row of every line, rejected rows quarantined.

    The raw export is read with its declared schema (a missing column fails the job).
    The current row of a line is its latest-ingested row; a current row selling outside
    ``[start, end)`` or naming a product missing from the menu goes to
    ``<out_dir>/quarantine`` with its reason (see :func:`read_quarantine`), the rest to
    ``<out_dir>/lines``, both partitioned by month (read them with :func:`read_clean_lines` and
    :func:`read_quarantine`). Every month present in the input is replaced, also where all of
    its rows are now rejected; loads of other months keep their rows, and a rerun doubles nothing.
    """
    t = as_tables(spark, data)
    out = out_dir or new_work_dir(spark, "ingest")
    current = latest_rows(t.pos_lines, LINE_KEY, "ingested_at")
    known = t.products.select("product_id").distinct().withColumn("_known", F.lit(True))
    flagged = current.join(known, "product_id", "left").withColumn(
        "reject_reason",
        F.when(~in_period("sold_at", start, end), "out_of_span").when(F.col("_known").isNull(), "unknown_product"),
    ).drop("_known")
    flagged = materialize(spark, _with_derived(flagged))
    rejected = flagged.where(F.col("reject_reason").isNotNull()).select(*CLEAN_COLUMNS, "reject_reason")
    # A row without a reason stands for each month loaded, so that a month whose rejected
    # rows have all been repaired is replaced as well.
    loaded = flagged.select("month").distinct()
    rejected = rejected.unionByName(loaded, allowMissingColumns=True)
    accepted = flagged.where(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)
    # Only partitions that hold a row are replaced: a loaded month without accepted lines gets one
    # row without a sale date, which takes the place of what was stored.
    emptied = loaded.join(accepted.select("month").distinct(), "month", "left_anti")
    accepted = accepted.unionByName(emptied, allowMissingColumns=True)
    write_partitions(rejected, f"{out}/quarantine", ("month",))
    write_partitions(accepted, f"{out}/lines", ("month",))
    return read_clean_lines(spark, out)


def read_clean_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted lines under ``out_dir``."""
    return read_partitions(spark, f"{out_dir}/lines", CLEAN_LINES).where(F.col("sale_date").isNotNull()).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected rows under ``out_dir``, each with its ``reject_reason``."""
    schema = T.StructType([*CLEAN_LINES.fields, T.StructField("reject_reason", T.StringType())])
    rows = read_partitions(spark, f"{out_dir}/quarantine", schema)
    return rows.where(F.col("reject_reason").isNotNull()).select(*CLEAN_COLUMNS, "reject_reason")


FACT = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("receipt_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("sold_at", T.TimestampNTZType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("gross_amount", T.DecimalType(12, 2)),
    T.StructField("net_amount", T.DecimalType(38, 4)),
    T.StructField("channel", T.StringType()),
    T.StructField("market_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("month", T.DateType()),
])
FACT_COLUMNS = [
    "branch_id", "receipt_id", "line_no", "member_id", "product_id", "sold_at", "sale_date", "month", "hour",
    "quantity", "gross_amount", "net_amount", "channel", "market_name", "region", "category", "product_name",
    "segment", "tier",
]


def sales_fact_build(
    spark: SparkSession, data, out_dir: str | None = None, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """The sales fact: every current sold line with branch, product and current member
    attributes, written partitioned by month.

    Guest lines (no member) skip the member join: they would all share the NULL key
    and land in one task. Lines are never dropped or multiplied: every dimension is
    reduced to one row per key before its left join.
    """
    t = as_tables(spark, data)
    out = out_dir or new_work_dir(spark, "sales_fact")
    lines = current_lines(t.pos_lines, start, end)
    geo = t.branches.select("branch_id", "market_id").join(
        t.markets.select("market_id", "market_name", "region"), "market_id", "left"
    ).drop("market_id")
    prod = t.products.select("product_id", "category", "product_name")
    lines = lines.select(
        "branch_id", "receipt_id", "line_no", "member_id", "product_id", "sold_at", "quantity", "gross_amount", "discount_rate",
        "channel", "month",
    )
    mem = current_members(t.members).select("member_id", "segment", "tier")
    members = lines.where(F.col("member_id").isNotNull()).join(mem, "member_id", "left")
    guests = lines.where(F.col("member_id").isNull()).withColumn("segment", F.lit(None).cast("string")).withColumn(
        "tier", F.lit(None).cast("string")
    )
    # Names and derived columns come last: the shuffles by member and by month move none of them.
    fact = members.unionByName(guests).hint("rebalance", "month")
    fact = fact.join(geo, "branch_id", "left").join(prod, "product_id", "left").select(
        *[c for c in FACT_COLUMNS if c not in ("sale_date", "hour", "net_amount")],
        F.to_date("sold_at").alias("sale_date"),
        F.hour("sold_at").cast("int").alias("hour"),
        money(net_amount()).alias("net_amount"),
    )
    write_partitions(fact.select(*[f.name for f in FACT.fields]), out, ("month",), rebalance=False)
    return read_partitions(spark, out, FACT).select(*FACT_COLUMNS)


def member_profile_upsert(spark: SparkSession, data, table_root: str | None = None) -> DataFrame:
    """The current member table: one row per member from its latest profile version,
    with the number of distinct versions. Written as a new version of the table, which
    replaces the previous one for every reader."""
    t = as_tables(spark, data)
    root = table_root or new_work_dir(spark, "members")
    versions = t.members.groupBy("member_id").agg(F.count_distinct("updated_at").alias("versions"))
    cur = current_members(t.members).join(versions, "member_id")
    cols = [f.name for f in t.members.schema.fields] + ["versions"]
    write_version(cur.select(*cols), root)
    return read_version(spark, root).select(*cols)


def target_revision_merge(spark: SparkSession, data, table_root: str | None = None) -> DataFrame:
    """The current target table: per branch, month (first day) and category (NULL is the
    whole-branch target) the latest upload, with the number of distinct uploads."""
    t = as_tables(spark, data)
    root = table_root or new_work_dir(spark, "targets")
    cur = current_targets(t.sales_targets).select("branch_id", "month", "category", "target_amount", "set_at", "uploads")
    write_version(cur, root)
    return read_version(spark, root).select("branch_id", "month", "category", "target_amount", "set_at", "uploads")


def branch_dimension_build(
    spark: SparkSession, data, first_day: str = SPAN_START, last_day: str = SPAN_LAST_DAY
) -> DataFrame:
    """The branch dimension with market attributes, whether the branch was open at the
    end of the span and its open days within the span (market from market_id, never
    from the typed city)."""
    t = as_tables(spark, data)
    b = t.branches.join(t.markets.select("market_id", "market_name", "region", "metro_tier"), "market_id", "left")
    first = F.greatest(F.col("opened_on"), day(first_day))
    stop = F.least(F.coalesce(F.col("closed_on"), F.date_add(day(last_day), 1)), F.date_add(day(last_day), 1))
    return b.select(
        "branch_id", "branch_name", "format", "market_id", "market_name", "region", "metro_tier", "opened_on",
        "closed_on", open_on(day(last_day)).alias("open_at_end"),
        F.greatest(F.datediff(stop, first), F.lit(0)).cast("bigint").alias("open_days"),
    )


HISTORY = ["member_id", "tier", "home_branch_id", "segment", "valid_from", "valid_to", "is_current"]


def _close_intervals(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy("member_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return versions.select(
        "member_id", "tier", "home_branch_id", "segment", "valid_from", nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def merge_member_history(history: DataFrame | None, members: DataFrame) -> DataFrame:
    """Merge member profile versions into a stored history.

    Only members with new versions are rebuilt (their previous current row gets its
    ``valid_to``); the history of all other members passes through untouched.
    """
    new = members.select(
        "member_id", "tier", "home_branch_id", "segment", F.col("updated_at").alias("valid_from")
    ).dropDuplicates(["member_id", "valid_from"])
    if history is None:
        return _close_intervals(new)
    known = history.select("member_id", "valid_from")
    fresh = new.join(known, ["member_id", "valid_from"], "left_anti")
    touched = fresh.select("member_id").distinct()
    untouched = history.join(touched, "member_id", "left_anti").select(*HISTORY)
    old = history.join(touched, "member_id", "left_semi").select(
        "member_id", "tier", "home_branch_id", "segment", "valid_from"
    )
    rebuilt = _close_intervals(old.unionByName(fresh))
    return untouched.unionByName(rebuilt)


def member_history_scd2(spark: SparkSession, data, table_root: str | None = None) -> DataFrame:
    """Profile history with validity intervals: one row per member version, valid until
    the next version (NULL for the current one). If ``table_root`` already holds a
    history, the new versions are merged into it and a new version of the table is
    written."""
    t = as_tables(spark, data)
    root = table_root or new_work_dir(spark, "member_history")
    stored = None
    if path_exists(spark, root):
        try:
            stored = read_version(spark, root)
        except FileNotFoundError:
            stored = None
    merged = merge_member_history(stored, t.members)
    write_version(merged.select(*HISTORY), root)
    return read_version(spark, root).select(*HISTORY)


MERGED_COLUMNS = [
    "branch_id", "receipt_id", "line_no", "member_id", "product_id", "sold_at", "quantity", "gross_amount",
    "discount_rate", "ingested_at", "sale_date", "month", "net_amount",
]
DELTA = T.StructType(
    POS_LINES.fields + [T.StructField("month", T.DateType()), T.StructField("arrival_month", T.DateType())]
)


def _progress_path(root: str) -> str:
    return f"{root}/_progress"


def last_applied_day(spark: SparkSession, root: str) -> dt.date | None:
    """The last arrival day recorded as merged into the line table at ``root``."""
    path = _progress_path(root)
    if not path_exists(spark, path):
        return None
    row = spark.read.schema("last_day date").json(path).agg(F.max("last_day")).first()
    return row[0] if row else None


def merge_arrivals(
    spark: SparkSession,
    arrivals: DataFrame,
    root: str,
    products: DataFrame | None = None,
    through: str | None = None,
    chunk_days: int = 64,
    start: str | None = SPAN_START,
    end: str | None = SPAN_END,
) -> list[dt.date]:
    """Merge arriving POS rows into the clean line table at ``root``, arrival day by
    arrival day in ascending order, and return the days applied.

    Rows selling outside ``[start, end)`` (and, when ``products`` is given, rows naming
    an unknown product) are not merged. Each run of up to ``chunk_days`` arrival days is
    one Spark job that adds those days' rows to the table; only then is the last applied
    day recorded. Stored rows are never rewritten, and readers see, per line, the row with
    the latest ``ingested_at`` (see :func:`read_merged_lines`). So a job stopped at any
    point can run again: a row stored twice counts once. Of each line the latest row of every
    sale month is kept, so that a correction which moves a sale to another month leaves the
    same rows whether or not both arrive in one job.

    The last recorded day may have been merged before it was over. It is opened again, and
    its rows that are not stored yet are added.
    """
    done = last_applied_day(spark, root)
    arrival_day = F.to_date("ingested_at")
    pending = arrivals.select(arrival_day.alias("d")).distinct()
    if done is not None:
        pending = pending.where(F.col("d") >= F.lit(done))
    if through is not None:
        pending = pending.where(F.col("d") <= day(through))
    days = sorted(r["d"] for r in pending.collect())
    accepted = arrivals.where(in_period("sold_at", start, end))
    if products is not None:
        accepted = accepted.join(products.select("product_id").distinct(), "product_id", "left_semi")
    for i in range(0, len(days), chunk_days):
        chunk = days[i:i + chunk_days]
        lo, hi = chunk[0], chunk[-1] + dt.timedelta(days=1)
        batch = accepted.where((F.col("ingested_at") >= ts(lo)) & (F.col("ingested_at") < ts(hi)))
        batch = batch.withColumn("month", month_start("sold_at"))
        batch = latest_rows(batch, (*LINE_KEY, "month"), "ingested_at", cluster_by=LINE_KEY).select(
            *[f.name for f in POS_LINES.fields], "month", month_start("ingested_at").alias("arrival_month")
        )
        if chunk[0] == done and path_exists(spark, f"{root}/deltas"):
            stored = spark.read.schema(DELTA).parquet(f"{root}/deltas").where(
                (F.col("arrival_month") == day(done.replace(day=1))) & (F.col("ingested_at") >= ts(done))
            )
            batch = batch.join(stored.select(*LINE_KEY, "ingested_at"), [*LINE_KEY, "ingested_at"], "left_anti").select(*batch.columns)
        add_partitions(batch, f"{root}/deltas", ("month", "arrival_month"))
        spark.createDataFrame([(chunk[-1],)], "last_day date").coalesce(1).write.mode("append").json(_progress_path(root))
    return days


def read_merged_lines(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """The clean line table at ``root``: per line the latest-ingested merged row, with
    sale date, month and net amount. ``month`` prunes the read to one month's folders."""
    deltas = spark.read.schema(DELTA).parquet(f"{root}/deltas")
    if month is not None:
        deltas = deltas.where(F.col("month") == day(month))
    cur = latest_rows(deltas, LINE_KEY, "ingested_at")
    return cur.select(
        *[c for c in MERGED_COLUMNS if c not in ("sale_date", "net_amount")],
        F.to_date("sold_at").alias("sale_date"),
        money(net_amount()).alias("net_amount"),
    ).select(*MERGED_COLUMNS)


def pos_lines_incremental_merge(
    spark: SparkSession, data, table_root: str | None = None, chunk_days: int = 64
) -> DataFrame:
    """Apply every arrival day of the POS export, in order, to the clean line table and
    return the table. Rerunning continues after the last day applied."""
    t = as_tables(spark, data)
    root = table_root or new_work_dir(spark, "clean_lines")
    merge_arrivals(spark, t.pos_lines, root, products=t.products, chunk_days=chunk_days)
    return read_merged_lines(spark, root)


REPORT = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 4)),
    T.StructField("receipts", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("month", T.DateType()),
])


def branch_month_report(t, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Revenue, receipts and units per branch and month."""
    lines = current_lines(t.pos_lines, start, end)
    return lines.groupBy("month", "branch_id").agg(
        money(F.sum("net")).alias("revenue"), F.count_distinct("receipt_id").alias("receipts"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def monthly_report_export(
    spark: SparkSession, data, out_dir: str | None = None, fmt: str = "parquet", overwrite: bool = False
) -> DataFrame:
    """Write the branch-month revenue report to a folder with one sub-folder per month,
    as Parquet or headered CSV, and return it as read back from storage.

    An existing folder is refused unless ``overwrite`` is set; then only the months
    written are replaced.
    """
    t = as_tables(spark, data)
    out = out_dir or new_work_dir(spark, "monthly_report")
    report = branch_month_report(t)
    write_partitions(report.select(*[f.name for f in REPORT.fields]), out, ("month",), fmt=fmt, overwrite=overwrite)
    back = read_partitions(spark, out, REPORT, fmt=fmt)
    return back.select("month", "branch_id", "revenue", "receipts", "units")


CLOSE = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("actual", T.DecimalType(38, 4)),
    T.StructField("target_amount", T.DecimalType(14, 2)),
    T.StructField("attainment", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("month", T.DateType()),
])


def monthly_close_run(
    spark: SparkSession, data, month: str = "2024-12-01", workspace: str | None = None, chunk_days: int = 64
) -> DataFrame:
    """A month's close: merge the POS arrivals received so far into the line table,
    refresh the current targets, and write (or rewrite) the month's attainment report.

    Returns the month's report as stored: per branch with lines or a whole-branch
    target in the month, actual, target, attainment and status.
    """
    t = as_tables(spark, data)
    ws = workspace or new_work_dir(spark, "close")
    # The line table serves every month's close, so it takes lines of any sale date.
    merge_arrivals(spark, t.pos_lines, f"{ws}/lines", chunk_days=chunk_days, start=None, end=None)
    targets = target_revision_merge(spark, t, f"{ws}/targets")
    m = dt.date.fromisoformat(month).replace(day=1).isoformat()
    lines = read_merged_lines(spark, f"{ws}/lines", month=m)
    actual = lines.groupBy("branch_id").agg(F.sum("net_amount").alias("actual"))
    target = targets.where(F.col("category").isNull() & (F.col("month") == day(m))).select(
        "branch_id", "target_amount"
    )
    j = actual.join(target, "branch_id", "full").withColumn(
        "actual", F.coalesce(F.col("actual"), F.lit(0).cast("decimal(38,4)"))
    )
    has_target = F.col("target_amount").isNotNull() & (F.col("target_amount") != 0)
    report = j.select(
        "branch_id", money(F.col("actual")).alias("actual"), "target_amount",
        F.when(has_target, ratio("actual", "target_amount")).alias("attainment"),
        target_status("actual", "target_amount").alias("status"), day(m).alias("month"),
    )
    write_partitions(report, f"{ws}/attainment", ("month",))
    back = read_partitions(spark, f"{ws}/attainment", CLOSE).where(F.col("month") == day(m))
    return back.select("branch_id", "month", "actual", "target_amount", "attainment", "status")
