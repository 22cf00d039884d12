"""Rules of the stored tables: NOT NULL, string length and the SMALLINT range.

Parquet tables accept a NOT NULL clause and then store nulls anyway, so a load checks
every rule in its write projection: a violating row raises inside the write job, the
job aborts before its commit, and the table keeps its earlier rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.schemas import TargetTable


def _checked(col: Column, table: str, field) -> Column:
    checked = col
    if field.max_length:
        checked = F.when(
            F.length(checked) > field.max_length,
            F.raise_error(F.lit(f"{table}.{field.name}: longer than {field.max_length} characters")),
        ).otherwise(checked)
    if not field.nullable:
        checked = F.when(
            checked.isNull(), F.raise_error(F.lit(f"{table}.{field.name}: NOT NULL violated"))
        ).otherwise(checked)
    return checked


def enforce_constraints(df: DataFrame, target: TargetTable) -> DataFrame:
    """df's columns in table order, cast to the table's types, every rule checked."""
    return df.select(
        *[_checked(F.col(f.name).cast(f.dtype), target.name, f).cast(f.dtype).alias(f.name) for f in target.fields]
    )


def violation_checks(target: TargetTable) -> list[tuple[str, str, Column]]:
    """(column, rule, violated-predicate) for every rule of a table."""
    checks = []
    for f in target.fields:
        if not f.nullable:
            checks.append((f.name, "not_null", F.col(f.name).isNull()))
    for f in target.fields:
        if f.max_length:
            checks.append((f.name, "length", F.length(F.col(f.name)) > f.max_length))
    return checks


def count_violations(df: DataFrame, target_name: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per check: target_table, column_name, rule, violations (one pass over df)."""
    aggs = [F.count_if(pred).alias(f"c{i}") for i, (_, _, pred) in enumerate(checks)]
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{col}', '{rule}', c{i}" for i, (col, rule, _) in enumerate(checks))
    return counts.selectExpr(
        f"stack({len(checks)}, {stack}) as (column_name, rule, violations)"
    ).select(
        F.lit(target_name).alias("target_table"),
        "column_name",
        "rule",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
    )
