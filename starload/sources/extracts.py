"""Extract sources.

Columns are always found by name, whatever their order in the file, and extra
columns are ignored.  A required column that is absent fails the job before any
data is read.  CSV extracts arrive as text; they are read as strings and cast by
name to the declared types, never by position and never with schema inference.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starload.functions.parse import strict_cast


class MissingColumnError(ValueError):
    """A required extract column is absent."""

    def __init__(self, table: str, columns: list[str]):
        super().__init__(f"{table}: required column(s) missing: {', '.join(columns)}")
        self.table = table
        self.columns = columns


def bind_columns(df: DataFrame, columns: dict[str, str], table: str) -> DataFrame:
    """Select `columns` (name -> Spark type) from df by name, case-insensitively.

    A column that the source holds as text but the spec types otherwise (a CSV
    extract) is cast strictly: missing-value tokens become null and other
    unparseable text fails the job.
    """
    present = {c.lower(): c for c in df.columns}
    absent = [c for c in columns if c.lower() not in present]
    if absent:
        raise MissingColumnError(table, absent)
    out = []
    for name, dtype in columns.items():
        source = present[name.lower()]
        col = F.col(f"`{source}`")
        source_type = df.schema[source].dataType
        if isinstance(source_type, StringType) and dtype != "string":
            col = strict_cast(col, dtype, f"{table}.{name}")
        elif source_type.simpleString() != dtype:
            col = col.cast(dtype)
        out.append(col.alias(name))
    return df.select(*out)


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table of a folder holding `<name>.parquet` (or `<name>.csv`) files."""
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return read_csv_extract(spark, path)
    return spark.read.format(fmt).load(path)


def read_csv_extract(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A comma-separated extract with a header line, every column as text.

    Quotes inside quoted fields are doubled, as the order system writes them.  No
    schema is inferred: typing happens by column name in bind_columns.  All files of
    one read must have the same header line, or the job fails; files with another
    column order or other columns load correctly when read apart.  Blanks around
    values are kept, since trailing blanks tell names apart.  A line break
    inside a quoted field needs multiline=True, which makes Spark read each file
    whole in one task; by default files are split into many tasks.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


@dataclass
class Sources:
    """The extract and stored tables of one folder, read lazily and cached per name."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    _tables: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name, self.fmt)
        return self._tables[name]

    @property
    def order_header(self) -> DataFrame:
        return self.table("order_header")

    @property
    def order_detail(self) -> DataFrame:
        return self.table("order_detail")

    @property
    def customer_snapshot(self) -> DataFrame:
        return self.table("customer_snapshot")

    @property
    def product_master(self) -> DataFrame:
        return self.table("product_master")

    @property
    def product_category(self) -> DataFrame:
        return self.table("product_category")

    @property
    def staged_sales_order(self) -> DataFrame:
        return self.table("staged_sales_order")

    @property
    def staged_customer(self) -> DataFrame:
        return self.table("staged_customer")

    @property
    def staged_product(self) -> DataFrame:
        return self.table("staged_product")
