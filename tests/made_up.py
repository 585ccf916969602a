"""Small made-up tables for tests whose expected figures are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from brewlens.sources import SCHEMAS, CafeTables


def rows(spark, schema, values: list[dict]):
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def line(receipt: int, sold: str, ingested: str | None = None, amount: str = "5.00", product: int = 1, branch: int = 1, **more) -> dict:
    """A sale of one item. It arrives an hour after it was made unless ``ingested`` says when."""
    sold_at = dt.datetime.fromisoformat(sold)
    return {
        "receipt_id": receipt, "line_no": 1, "branch_id": branch, "terminal_id": 1, "product_id": product, "quantity": 1, "sold_at": sold_at,
        "ingested_at": dt.datetime.fromisoformat(ingested) if ingested else sold_at + dt.timedelta(hours=1),
        "unit_price": Decimal(amount), "gross_amount": Decimal(amount), "channel": "in_store", "payment_type": "card",
    } | more


def tables(spark, **values: list[dict]) -> CafeTables:
    """All raw tables; those that aren't named are empty."""
    return CafeTables(spark, frames={name: rows(spark, schema, values.get(name, [])) for name, schema in SCHEMAS.items()})
