"""The order-line fact: order headers joined to their lines within one extract batch.

FACT(b) pairs every header row of batch b with every detail row of batch b that has
the same sales_order_id.  Repeated rows on either side multiply and unmatched rows
drop out, as an inner equi-join does.  Joining across batches would pair an order
re-sent in a later extract with the lines of an earlier one, so batch_no is part of
the join key; there is no key on the fact itself.

Typing happens before the join, on each side, so the shuffle carries parsed
timestamps and decimals rather than text, and each header is parsed once rather
than once per line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import line_total, parse_decimal, parse_timestamp, round_money, to_smallint
from starload.schemas import FACT_COLUMNS
from starload.sources import bind_columns

# Extract columns the fact needs, with their types.
FACT_HEADER_COLUMNS = {
    "sales_order_id": "bigint",
    "batch_no": "int",
    "order_date": "string",
    "customer_id": "bigint",
    "tax_amt": "string",
}
FACT_DETAIL_COLUMNS = {
    "sales_order_id": "bigint",
    "batch_no": "int",
    "order_qty": "int",
    "product_id": "bigint",
    "unit_price": "string",
}

JOIN_KEYS = ["sales_order_id", "batch_no"]


def _only_batches(df: DataFrame, batches: Iterable[int] | None) -> DataFrame:
    if batches is None:
        return df
    return df.where(F.col("batch_no").isin([int(b) for b in batches]))


def fact_headers(header: DataFrame, batches: Iterable[int] | None = None) -> DataFrame:
    """Header side of the fact: order date parsed, tax as money."""
    h = _only_batches(bind_columns(header, FACT_HEADER_COLUMNS, "order_header"), batches)
    return h.select(
        "sales_order_id",
        "batch_no",
        parse_timestamp("order_date", "order_header.order_date").alias("order_date"),
        "customer_id",
        parse_decimal("tax_amt", "order_header.tax_amt", 19, 4).alias("tax_amt"),
    )


def fact_lines(detail: DataFrame, batches: Iterable[int] | None = None) -> DataFrame:
    """Detail side of the fact: the exact price kept for the line total."""
    d = _only_batches(bind_columns(detail, FACT_DETAIL_COLUMNS, "order_detail"), batches)
    return d.select(
        "sales_order_id",
        "batch_no",
        "product_id",
        F.col("order_qty").alias("source_qty"),
        parse_decimal("unit_price", "order_detail.unit_price").alias("exact_price"),
    )


def dated_orders(header: DataFrame, detail: DataFrame, batches: Iterable[int] | None = None) -> DataFrame:
    """batch_no, order_date of each header copy that has at least one line in its batch.

    These are the order dates the fact rows carry, so their per-batch maximum is
    the fact's.  The lines are cut down to their distinct order keys with a partial
    aggregate before the shuffle, and the headers are semi-joined to them, which
    moves far less data than joining every line.
    """
    keys = fact_lines(detail, batches).select(*JOIN_KEYS).distinct()
    return fact_headers(header, batches).select(*JOIN_KEYS, "order_date").join(keys, JOIN_KEYS, "left_semi")


def batch_facts(
    header: DataFrame,
    detail: DataFrame,
    batches: Iterable[int] | None = None,
    strict: bool = True,
) -> DataFrame:
    """FACT(b) rows of the given batches (all batches when None), with batch_no.

    With strict=False the quantity keeps its source integer (column source_qty is
    added) instead of failing on a value outside the SMALLINT range; the constraint
    report uses this to count such rows.
    """
    batches = list(batches) if batches is not None else None
    joined = fact_headers(header, batches).join(fact_lines(detail, batches), JOIN_KEYS, "inner")
    cols = [
        F.col("batch_no"),
        F.col("sales_order_id"),
        F.col("order_date"),
        F.col("customer_id"),
        F.col("product_id"),
        round_money(F.col("exact_price")).alias("unit_price"),
        (to_smallint("source_qty", "order_detail.order_qty") if strict else F.col("source_qty").try_cast("smallint")).alias(
            "order_qty"
        ),
        F.col("tax_amt"),
        line_total(F.col("exact_price"), F.col("source_qty")).alias("total_amount"),
    ]
    if not strict:
        cols.append(F.col("source_qty"))
    return joined.select(*cols)


def sales_fact(header: DataFrame, detail: DataFrame, batch: int = 0) -> DataFrame:
    """FACT(batch): the eight stored fact columns built from one extract batch."""
    return batch_facts(header, detail, [batch]).select(*FACT_COLUMNS)
