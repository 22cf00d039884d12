"""Streaming jobs, landed in two waves with a restart between, against DuckDB."""

from __future__ import annotations

import pytest

from starload.plans import streams
from tests.compare import assert_same_rows
from tests.conftest import duckdb_over

CASES = [
    (streams.stream_incremental_load, streams.STREAM_INCREMENTAL_LOAD_SQL),
    (streams.stream_late_row_audit, streams.STREAM_LATE_ROW_AUDIT_SQL),
    (streams.stream_daily_revenue, streams.STREAM_DAILY_REVENUE_SQL),
    (streams.stream_dedup_detail_lines, streams.STREAM_DEDUP_DETAIL_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_reference(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    got = job(spark, folder)
    want = duckdb_over(folder).execute(sql).fetchall()
    assert_same_rows(got, want)
