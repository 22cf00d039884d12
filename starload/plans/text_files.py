"""Reading extracts that arrive as lines of comma-separated files.

The lines of many files lie in one table.  Each file's first line names its columns, in
an order of its own, so values are bound by the names of their own file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import null_if_missing, parse_decimal, parse_timestamp, to_smallint
from starload.functions.parse import strict_cast
from starload.plans.staging import StagingLoader, increment_batches, loader_for
from starload.schemas import SALES_ORDER
from starload.session import scratch_folder
from starload.sources import Sources

# Columns without which an extract can't be loaded.
REQUIRED = {
    "order_header": ("sales_order_id", "order_date", "customer_id", "tax_amt"),
    "order_detail": ("sales_order_id", "product_id", "unit_price", "order_qty"),
    "customer": ("customer_id", "company_name", "sales_person"),
    "product": ("product_id", "name", "product_category_id"),
    "product_category": ("product_category_id", "name"),
}
# First lines sent to all tasks at most.
BROADCAST_FILES = 10_000
MONEY = lambda value, name: parse_decimal(value, name, 19, 4)
KEY = lambda value, name: strict_cast(value, "bigint", name)
TEXT = lambda value, name: null_if_missing(value)
COLUMNS = {
    "sales_order_id": KEY,
    "order_date": parse_timestamp,
    "due_date": parse_timestamp,
    "ship_date": parse_timestamp,
    "customer_id": KEY,
    "online_order_flag": lambda value, name: strict_cast(value, "boolean", name),
    "ship_method": TEXT,
    "sub_total": MONEY,
    "tax_amt": MONEY,
    "freight": MONEY,
    "total_due": MONEY,
    "sales_order_detail_id": KEY,
    "order_qty": lambda value, name: to_smallint(strict_cast(value, "int", name), name),
    "product_id": KEY,
    "unit_price": parse_decimal,
    "unit_price_discount": parse_decimal,
    "company_name": TEXT,
    "sales_person": TEXT,
    "product_category_id": KEY,
    "name": TEXT,
}


def _plain(name: str) -> str:
    """SalesOrderID and sales_order_id alike."""
    return name.replace("_", "").lower()


def bind_text_extracts(lines: DataFrame) -> DataFrame:
    """One row per record of the files in `lines`, its values as text under the library's column names.

    Each row has the extract and batch_no of its file.  Columns that a file lacks are null
    and its further columns are ignored.  A file without a column that its load needs fails
    the job.  The files' first lines are sent to all tasks where there are few, so that the
    records of one large file stay spread over many.
    """
    first = lines.where(F.col("line_no") == 1)
    width, files = first.agg(F.max(F.size(F.split("line", ","))), F.count("*")).first()
    width = width or 1
    schema = ", ".join(f"c{i} string" for i in range(width))

    def fields(line: Column) -> Column:
        return F.from_csv(line, schema, {"escape": '"'})

    names = F.transform(F.array(*(F.col(f"f.c{i}") for i in range(width))), lambda n: F.lower(F.replace(n, F.lit("_"), F.lit(""))))
    needed = F.create_map(*(x for k, v in REQUIRED.items() for x in (F.lit(k), F.array(*(F.lit(_plain(c)) for c in v)))))
    lacking = F.array_except(F.coalesce(needed[F.col("extract")], F.array().cast("array<string>")), "names")
    headers = (
        first.select("file_id", "extract", fields(F.col("line")).alias("f"))
        .select("file_id", "extract", names.alias("names"))
        .select(
            "file_id",
            F.when(
                F.size(lacking) > 0,
                F.raise_error(F.concat_ws(" ", F.lit("file"), "file_id", F.lit("lacks"), F.array_join(lacking, ", "))).cast("array<string>"),
            )
            .otherwise(F.col("names"))
            .alias("names"),
        )
    )
    records = lines.where(F.col("line_no") > 1).select("file_id", "extract", "batch_no", fields(F.col("line")).alias("f"))
    few = F.broadcast(headers) if files <= BROADCAST_FILES else headers
    bound = records.join(few, "file_id").withColumn("values", F.array(*(F.col(f"f.c{i}") for i in range(width))))
    value = lambda name: F.get("values", (F.array_position("names", F.lit(_plain(name))) - 1).cast("int"))
    return bound.select("extract", "batch_no", *(value(name).alias(name) for name in COLUMNS))


def read_text_extracts(lines: DataFrame) -> DataFrame:
    """One typed row per record of the files in `lines`, as bind_text_extracts names them.

    A value that can't be parsed fails the job.
    """
    texts = bind_text_extracts(lines)
    return texts.select("extract", "batch_no", *(parse(F.col(name), name).alias(name) for name, parse in COLUMNS.items()))


@dataclass
class FileExtracts:
    """The extracts of comma-separated files, stored by extract and batch so that a load reads only its own."""

    rows: DataFrame

    def of(self, extract: str) -> DataFrame:
        return self.rows.where(F.col("extract") == extract)

    order_header = property(lambda self: self.of("order_header"))
    order_detail = property(lambda self: self.of("order_detail"))
    customer_snapshot = property(lambda self: self.of("customer"))
    product_master = property(lambda self: self.of("product"))
    product_category = property(lambda self: self.of("product_category"))


def store_text_extracts(lines: DataFrame) -> FileExtracts:
    """Splits the files' lines once and stores their values as text; fails if a file lacks a needed column."""
    spark = lines.sparkSession
    folder = scratch_folder(spark, "file-extracts")
    texts = bind_text_extracts(lines)
    texts.write.partitionBy("extract", "batch_no").parquet(folder)
    return FileExtracts(spark.read.schema(texts.schema).parquet(folder))


def load_text_extracts(loader: StagingLoader, lines: DataFrame) -> None:
    """A whole staging run over the batches that the files in `lines` hold.

    Files are split before anything is loaded.  A value that breaks a rule of a table fails
    that table's load, which keeps its earlier rows.
    """
    extracts = store_text_extracts(lines)
    loader.run(extracts, increment_batches(extracts.order_header))


def csv_extract_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record of the comma-separated extract files, typed like the extract tables."""
    return read_text_extracts(Sources(spark, sf_dir).table("extract_file_line"))


def load_extract_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored fact after loading every extract file, with the customers and products loaded as well."""
    loader, s = loader_for(spark, sf_dir, "files")
    load_text_extracts(loader, s.table("extract_file_line"))
    return loader.table(SALES_ORDER)
