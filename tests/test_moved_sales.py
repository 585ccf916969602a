"""Corrections that move a sale to another time, and loads whose rows are all rejected, leave the
same tables whatever the size of the batches. Sales are made up, figures worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from brewlens.plans import members, operations, prepare
from tests.made_up import line, rows, tables

MOVED = [line(1, "2024-03-05 09:10"), line(1, "2024-04-02 10:00", "2024-04-02 11:00", "6.00"), line(2, "2024-03-06 09:00", amount="7.00")]


@pytest.mark.parametrize("chunk_days", [1, 64])
def test_each_month_closes_with_its_own_latest_rows(spark, tmp_path, chunk_days):
    for month, want in (("2024-03-01", 12.0), ("2024-04-01", 6.0)):
        got = prepare.monthly_close_run(spark, tables(spark, pos_lines=MOVED), month, str(tmp_path / month), chunk_days).collect()
        assert [float(r.actual) for r in got] == [want]


def test_a_month_whose_rows_are_all_rejected_keeps_no_line(spark, tmp_path):
    out, menu = str(tmp_path / "ingest"), [{"product_id": 1}]
    prepare.ingest_pos_lines(spark, tables(spark, pos_lines=[line(1, "2024-01-05 09:00"), line(2, "2024-02-05 09:00")], products=menu), out)
    corrected = [line(1, "2024-01-05 09:00"), line(1, "2024-01-05 09:00", "2024-01-09 09:00", product=99)]
    assert [r.receipt_id for r in prepare.ingest_pos_lines(spark, tables(spark, pos_lines=corrected, products=menu), out).collect()] == [2]
    assert [(r.receipt_id, r.product_id) for r in prepare.read_quarantine(spark, out).collect()] == [(1, 99)]


def test_quality_checks_read_the_export_once(spark):
    sale = line(1, "2024-05-05 09:00")
    lines = [sale, sale, line(1, "2024-05-05 09:00", "2024-05-08 09:00", quantity=0), line(2, "2031-05-05 09:00", "2024-05-05 09:00", product=9, member_id=7, discount_rate=Decimal("1.10"))]
    report = operations.sales_quality_checks(spark, tables(spark, pos_lines=lines, branches=[{"branch_id": 1}], products=[{"product_id": 1}]))
    assert {r.check: r.bad_rows for r in report.collect() if r.bad_rows} == {
        "exact_repeat": 1, "superseded": 1, "out_of_span": 1, "unknown_product": 1, "unknown_member": 1, "nonpositive_quantity": 1,
        "null_discount": 3, "discount_above_one": 1, "late_arrival": 1, "arrived_before_sale": 1,
    }


@pytest.fixture
def cluster_store(spark, tmp_path):
    """A default file system in which paths without a scheme are not local ones."""
    conf, used = spark.sparkContext._jsc.hadoopConfiguration(), {}
    (tmp_path / "disk").mkdir()
    settings = {"fs.defaultFS": "viewfs://chain/", "fs.viewfs.mounttable.chain.link./shared": f"file://{tmp_path}/disk", "fs.viewfs.mounttable.chain.link./tmp": "file:///tmp"}
    for key, value in settings.items():
        used[key] = conf.get(key)
        conf.set(key, value)
    yield "/shared"
    for key, value in used.items():
        conf.set(key, value) if value else conf.unset(key)
