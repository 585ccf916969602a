"""Stored tables and the shuffles before them move no more than they need. Sales are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from brewlens.operators import versions
from brewlens.plans import prepare
from brewlens.sources import add_partitions
from tests.made_up import line, tables


def test_the_sales_fact_gets_its_names_after_the_last_shuffle(spark, tmp_path, monkeypatch):
    plans, write = [], prepare.write_partitions

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, *args, **options)

    monkeypatch.setattr(prepare, "write_partitions", noted)
    data = tables(spark, pos_lines=[line(1, "2024-03-05 09:10")], products=[{"product_id": 1, "product_name": "Mocha"}])
    assert [r.product_name for r in prepare.sales_fact_build(spark, data, str(tmp_path / "fact")).collect()] == ["Mocha"]
    assert plans[0].index("product_name") < plans[0].index("RebalancePartitions")


def test_added_rows_are_written_by_the_tasks_that_hold_them(spark, tmp_path):
    rows = spark.range(0, 8, 1, 4).withColumn("month", F.lit(1))
    add_partitions(rows, str(tmp_path / "t"), ("month",))
    assert len(list((tmp_path / "t" / "month=1").glob("*.parquet"))) == 4


def test_tasks_for_receipts_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(versions, "TASK_LINES", 2)
    data = tables(spark, pos_lines=[line(i, "2024-03-05 09:10") for i in range(1, 31)])
    assert versions.current_lines(data.pos_lines, "2024-01-01", "2025-01-01", by_receipt=True).rdd.getNumPartitions() == 15
