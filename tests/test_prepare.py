"""The jobs that keep tables: repeated loads, loads within a day, stops and restarts.

Expected figures are worked out by hand from a few made-up lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from brewlens.plans import prepare
from brewlens.sources import CafeTables
from brewlens.sources.tables import BRANCHES, MARKETS, MEMBERS, POS_LINES, PRODUCTS, SALES_TARGETS


def _rows(spark, schema, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _line(receipt: int, sold: str, ingested: str, amount: str = "5.00", product: int = 1, branch: int = 1) -> dict:
    return {
        "receipt_id": receipt, "line_no": 1, "branch_id": branch, "terminal_id": 1, "product_id": product, "quantity": 1,
        "sold_at": dt.datetime.fromisoformat(sold), "ingested_at": dt.datetime.fromisoformat(ingested),
        "unit_price": Decimal(amount), "gross_amount": Decimal(amount), "channel": "in_store", "payment_type": "card",
    }


def _tables(spark, lines: list[dict], targets: list[dict] = (), members: list[dict] = ()):
    return CafeTables(spark, frames={
        "pos_lines": _rows(spark, POS_LINES, lines), "branches": _rows(spark, BRANCHES, []), "markets": _rows(spark, MARKETS, []),
        "products": _rows(spark, PRODUCTS, [{"product_id": 1, "product_name": "Flat white"}]), "members": _rows(spark, MEMBERS, list(members)),
        "sales_targets": _rows(spark, SALES_TARGETS, list(targets)),
    })


NOON = _line(1, "2024-03-05 09:00", "2024-03-05 12:00")
EVENING = _line(2, "2024-03-05 17:00", "2024-03-05 20:00", "7.00")
CORRECTED = _line(1, "2024-03-05 09:00", "2024-03-05 21:00", "6.00")


def _merged(df) -> dict:
    return {r.receipt_id: float(r.net_amount) for r in df.collect()}


def test_two_merges_within_a_day_keep_every_line(spark, tmp_path):
    root = str(tmp_path / "lines")
    assert _merged(prepare.pos_lines_incremental_merge(spark, _tables(spark, [NOON]), root)) == {1: 5.0}
    later = _tables(spark, [EVENING, CORRECTED])
    assert _merged(prepare.pos_lines_incremental_merge(spark, later, root)) == {1: 6.0, 2: 7.0}
    before = spark.read.parquet(f"{root}/deltas").count()
    assert _merged(prepare.pos_lines_incremental_merge(spark, later, root)) == {1: 6.0, 2: 7.0}
    assert spark.read.parquet(f"{root}/deltas").count() == before


def test_a_merge_stopped_inside_a_batch_can_run_again(spark, tmp_path, monkeypatch):
    root, tables = str(tmp_path / "lines"), _tables(spark, [NOON, EVENING, _line(3, "2024-03-06 08:00", "2024-03-06 09:00")])
    add, calls = prepare.add_partitions, []

    def stops_after_writing(*args):
        add(*args)
        calls.append(1)
        raise RuntimeError("stopped")

    monkeypatch.setattr(prepare, "add_partitions", stops_after_writing)
    with pytest.raises(RuntimeError):
        prepare.pos_lines_incremental_merge(spark, tables, root, chunk_days=1)
    monkeypatch.setattr(prepare, "add_partitions", add)
    assert calls and prepare.last_applied_day(spark, root) is None
    assert _merged(prepare.pos_lines_incremental_merge(spark, tables, root, chunk_days=1)) == {1: 5.0, 2: 7.0, 3: 5.0}


def test_closing_any_month_counts_its_sales(spark, tmp_path):
    lines = [_line(1, "2024-12-31 23:00", "2025-01-02 01:00"), _line(2, "2025-01-10 10:00", "2025-01-10 11:00")]
    targets = [{"branch_id": 1, "month": dt.date(2025, 1, 1), "target_amount": Decimal("4.00"), "set_at": dt.datetime(2024, 12, 1)}]
    tables, workspace = _tables(spark, lines, targets), str(tmp_path / "close")
    for month, actual, status in (("2024-12-01", 5.0, "no_target"), ("2025-01-01", 5.0, "met"), ("2025-01-01", 5.0, "met")):
        rows = prepare.monthly_close_run(spark, tables, month, workspace).collect()
        assert [(r.branch_id, float(r.actual), r.status) for r in rows] == [(1, actual, status)]


def test_quarantine_keeps_the_rejects_of_every_load(spark, tmp_path):
    out = str(tmp_path / "ingest")
    january = [_line(1, "2024-01-05 09:00", "2024-01-05 10:00", product=9), _line(2, "2024-01-05 09:00", "2024-01-05 10:00")]
    february = [_line(3, "2024-02-05 09:00", "2024-02-05 10:00", product=9), _line(4, "2031-02-05 09:00", "2024-02-05 10:00")]
    for load in (january, february, february):
        prepare.ingest_pos_lines(spark, _tables(spark, load), out)
    rejected = {r.receipt_id: r.reject_reason for r in prepare.read_quarantine(spark, out).collect()}
    assert rejected == {1: "unknown_product", 3: "unknown_product", 4: "out_of_span"}
    assert prepare.read_quarantine(spark, out).count() == 3
    repaired = [_line(1, "2024-01-05 09:00", "2024-01-07 10:00")]
    clean = prepare.ingest_pos_lines(spark, _tables(spark, january + repaired), out)
    assert sorted(r.receipt_id for r in clean.collect()) == [1, 2]
    assert sorted(r.receipt_id for r in prepare.read_quarantine(spark, out).collect()) == [3, 4]


def test_report_export_as_csv_refuses_a_used_folder(spark, tmp_path):
    out = str(tmp_path / "report")
    first = _tables(spark, [_line(1, "2024-01-05 09:00", "2024-01-05 10:00"), _line(2, "2024-02-05 09:00", "2024-02-05 10:00")])
    prepare.monthly_report_export(spark, first, out, fmt="csv")
    changed = _tables(spark, [_line(2, "2024-02-05 09:00", "2024-02-06 10:00", "9.00")])
    with pytest.raises(FileExistsError):
        prepare.monthly_report_export(spark, changed, out, fmt="csv")
    got = prepare.monthly_report_export(spark, changed, out, fmt="csv", overwrite=True).collect()
    assert sorted((str(r.month), float(r.revenue)) for r in got) == [("2024-01-01", 5.0), ("2024-02-01", 9.0)]


def test_member_history_merges_new_versions_into_the_stored_table(spark, tmp_path):
    root = str(tmp_path / "history")
    version = lambda day, tier: {"member_id": 1, "tier": tier, "updated_at": dt.datetime(2024, 1, day)}
    for versions in ([version(1, "green")], [version(1, "green"), version(9, "gold")]):
        got = prepare.member_history_scd2(spark, _tables(spark, [], members=versions), root).orderBy("valid_from").collect()
    assert [(r.tier, r.valid_to and r.valid_to.day, r.is_current) for r in got] == [("green", 9, False), ("gold", None, True)]
