"""Running a text function over a column of documents inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Documents handed to a worker at once, so that a task holds few texts as Python strings.
SLICE = 1000


class Numbered(dict):
    """Numbers each new key in order."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def map_texts(
    docs: DataFrame,
    make_worker: Callable[[], Callable[[list], Sequence[Iterable]]],
    results: str,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The `keep` columns of every row and the columns that a worker computes from its text.

    make_worker runs once per task; the worker takes a list of texts (None for a null)
    and returns one sequence per column of `results`, a DDL schema.  Other columns of
    docs are not read; a kept column that has the name of a result gives way to it.
    """
    added = StructType.fromDDL(results)
    keep = [c for c in keep if c not in added.names]
    schema = StructType([docs.schema[c] for c in keep] + added.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = make_worker()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                computed = worker(part.column(len(keep)).to_pylist())
                columns = [part.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                columns += [pa.array(v, arrow.field(len(keep) + i).type) for i, v in enumerate(computed)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(run, schema)


def read_documents(spark, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")
