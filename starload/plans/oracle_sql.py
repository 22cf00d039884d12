"""Reference SQL, in DuckDB's dialect, for the fact build and the batch replay.

Each statement reads the extract and stored tables registered as views under their
own names.  Tests run them next to the Spark jobs and compare results; other plan
modules build their statements on the fact and warehouse-fact CTEs defined here.
"""

from __future__ import annotations

from starload.functions.missing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def missing(col: str) -> str:
    """SQL predicate: col is null or a missing-value token."""
    return f"({col} IS NULL OR {col} IN ({_TOKENS}))"


def text(col: str) -> str:
    """SQL expression: col with missing-value tokens as null."""
    return f"(CASE WHEN {missing(col)} THEN NULL ELSE {col} END)"


def ts(col: str) -> str:
    """SQL expression: extract date text as a timestamp truncated to microseconds."""
    return f"(CASE WHEN {missing(col)} THEN NULL ELSE CAST(substr({col}, 1, 26) AS TIMESTAMP) END)"


def dec(col: str, p: int = 28, s: int = 10) -> str:
    """SQL expression: amount text as DECIMAL(p,s)."""
    return f"(CASE WHEN {missing(col)} THEN NULL ELSE CAST({col} AS DECIMAL({p},{s})) END)"


# FACT(b) rows of every batch, with batch_no: headers joined to lines within a batch.
BATCH_FACTS_CTE = f"""
fact_headers AS (
    SELECT sales_order_id, batch_no, {ts('order_date')} AS order_date, customer_id,
           {dec('tax_amt', 19, 4)} AS tax_amt
    FROM order_header
),
fact_lines AS (
    SELECT sales_order_id, batch_no, product_id, order_qty, {dec('unit_price')} AS price
    FROM order_detail
),
batch_facts AS (
    SELECT h.batch_no, h.sales_order_id, h.order_date, h.customer_id, l.product_id,
           CAST(l.price AS DECIMAL(19,4)) AS unit_price, CAST(l.order_qty AS SMALLINT) AS order_qty,
           h.tax_amt, CAST(l.price * l.order_qty AS DECIMAL(19,4)) AS total_amount
    FROM fact_headers h JOIN fact_lines l
      ON h.sales_order_id = l.sales_order_id AND h.batch_no = l.batch_no
)"""

FACT_COLUMNS_SQL = "sales_order_id, order_date, customer_id, product_id, unit_price, order_qty, tax_amt, total_amount"

# The stored fact after replaying every batch in order, batch by batch: the mark for
# batch b+1 is the latest date of S once batch b's rows after its mark are appended.
REPLAY_CTE = (
    "WITH RECURSIVE"
    + BATCH_FACTS_CTE
    + f""",
stored AS (SELECT {FACT_COLUMNS_SQL} FROM staged_sales_order),
batch_marks(batch_no, mark) AS (
    SELECT 1, coalesce((SELECT max(order_date) FROM (
               SELECT order_date FROM stored
               UNION ALL SELECT order_date FROM batch_facts WHERE batch_no = 0) s),
           TIMESTAMP '1900-01-01 00:00:00')
    UNION ALL
    SELECT m.batch_no + 1,
           greatest(m.mark, coalesce((SELECT max(f.order_date) FROM batch_facts f
                                      WHERE f.batch_no = m.batch_no AND f.order_date > m.mark), m.mark))
    FROM batch_marks m
    WHERE m.batch_no < (SELECT max(batch_no) FROM order_header)
),
cut_facts AS (
    SELECT f.*, m.mark, (f.batch_no = 0 OR coalesce(f.order_date > m.mark, false)) AS loaded
    FROM batch_facts f LEFT JOIN batch_marks m ON f.batch_no = m.batch_no
),
replayed AS (
    SELECT {FACT_COLUMNS_SQL} FROM stored
    UNION ALL SELECT {FACT_COLUMNS_SQL} FROM cut_facts WHERE loaded
),
warehouse_fact AS (SELECT DISTINCT * FROM replayed)"""
)

SALES_FACT_SQL = "WITH" + BATCH_FACTS_CTE + f"\nSELECT {FACT_COLUMNS_SQL} FROM batch_facts WHERE batch_no = 0"

UNION_BATCH_FACTS_SQL = "WITH" + BATCH_FACTS_CTE + f"\nSELECT batch_no, {FACT_COLUMNS_SQL} FROM batch_facts"

REPLAY_INCREMENTS_SQL = REPLAY_CTE + "\nSELECT * FROM warehouse_fact"

FACT_HIGH_WATER_MARK_SQL = (
    "WITH"
    + BATCH_FACTS_CTE
    + f"""
SELECT coalesce(max(order_date), TIMESTAMP '1900-01-01 00:00:00') AS mark FROM (
    SELECT order_date FROM staged_sales_order
    UNION ALL SELECT order_date FROM batch_facts WHERE batch_no = 0) s"""
)

INCREMENT_MARKS_SQL = (
    REPLAY_CTE
    + """
SELECT m.batch_no, m.mark,
       count(f.batch_no) AS fact_rows,
       count(*) FILTER (WHERE f.loaded) AS appended,
       count(f.batch_no) - count(*) FILTER (WHERE f.loaded) AS dropped
FROM batch_marks m LEFT JOIN cut_facts f ON f.batch_no = m.batch_no
WHERE m.batch_no IN (SELECT DISTINCT batch_no FROM order_header WHERE batch_no > 0)
GROUP BY m.batch_no, m.mark"""
)

BATCH_RECONCILIATION_SQL = (
    REPLAY_CTE
    + """,
hb AS (SELECT batch_no, count(*) AS header_rows FROM order_header GROUP BY batch_no),
db AS (SELECT batch_no, count(*) AS detail_rows FROM order_detail GROUP BY batch_no),
fb AS (SELECT batch_no, count(*) AS fact_rows, count(*) FILTER (WHERE loaded) AS loaded
       FROM cut_facts GROUP BY batch_no)
SELECT coalesce(hb.batch_no, db.batch_no) AS batch_no,
       coalesce(header_rows, 0) AS header_rows, coalesce(detail_rows, 0) AS detail_rows,
       coalesce(fact_rows, 0) AS fact_rows, coalesce(loaded, 0) AS loaded,
       coalesce(fact_rows, 0) - coalesce(loaded, 0) AS dropped
FROM hb FULL JOIN db ON hb.batch_no = db.batch_no
LEFT JOIN fb ON fb.batch_no = coalesce(hb.batch_no, db.batch_no)"""
)

LATE_INCREMENT_ROWS_SQL = (
    REPLAY_CTE
    + f"""
SELECT {FACT_COLUMNS_SQL},
       CASE WHEN order_date IS NULL THEN 'undated' WHEN order_date = mark THEN 'on_mark'
            ELSE 'before_mark' END AS reason
FROM cut_facts WHERE batch_no = 1 AND NOT loaded"""
)
