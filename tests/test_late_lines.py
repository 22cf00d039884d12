"""Order lines that land after their headers are loaded like any others."""

from __future__ import annotations

from pyspark.sql import functions as F

from starload.sources import Sources
from starload.streaming.extracts import DailyRevenueStream, IncrementalLoadStream
from tests.compare import assert_same_rows


def test_late_lines_give_the_same_result(spark, small_dir, tmp_path):
    sources = Sources(spark, small_dir)
    late = F.pmod("sales_order_detail_id", F.lit(2)) == 0
    lines = sources.order_detail
    waves = {"early": [lines, lines.limit(0)], "late": [lines.where(~late | late.isNull()), lines.where(late)]}
    loaded, revenue = {}, {}
    for name, parts in waves.items():
        headers, details = f"{tmp_path}/{name}/header", f"{tmp_path}/{name}/detail"
        sources.order_header.write.partitionBy("batch_no").parquet(headers)
        for part in parts:
            part.write.mode("append").partitionBy("batch_no").parquet(details)
            load = IncrementalLoadStream(spark, sources.staged_sales_order, headers, details, f"{tmp_path}/{name}/load")
            days = DailyRevenueStream(spark, headers, details, f"{tmp_path}/{name}/days")
            load.start().awaitTermination()
            days.start().awaitTermination()
        loaded[name] = [load.stored_after(), load.dropped()]
        revenue[name] = days.totals()
    for early, lately in zip(loaded["early"], loaded["late"]):
        assert_same_rows(lately, [tuple(r) for r in early.collect()])
    assert_same_rows(revenue["late"], [tuple(r) for r in revenue["early"].collect()])


def test_later_extracts_are_cut_again_only_if_their_mark_moved(spark, small_dir, tmp_path, monkeypatch):
    sources = Sources(spark, small_dir)
    headers, details = f"{tmp_path}/header", f"{tmp_path}/detail"
    sources.order_header.write.partitionBy("batch_no").parquet(headers)
    # Extract 1's lines arrive last, first one of an old order, then all others.
    own = F.col("batch_no") == 1
    oldest = sources.order_detail.where(own).join(sources.order_header.where(own & (F.col("order_date") < "2023-01-15")), "sales_order_id", "left_semi")
    first = oldest.limit(1).cache()
    rest = sources.order_detail.where(own).exceptAll(first)
    cut = []
    process = IncrementalLoadStream.process
    monkeypatch.setattr(IncrementalLoadStream, "process", lambda self, batch: (cut.append(batch), process(self, batch)))
    waves = []
    for part in (sources.order_detail.where(~own), first, rest):
        part.write.mode("append").partitionBy("batch_no").parquet(details)
        load = IncrementalLoadStream(spark, sources.staged_sales_order, headers, details, f"{tmp_path}/load")
        load.start().awaitTermination()
        waves.append(cut[:])
        cut.clear()
    # Only extract 2 follows directly on the dates of extract 1.
    assert waves == [[0, 1, 2, 3, 4, 5], [1, 2], [1, 2]]
