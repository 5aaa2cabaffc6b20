"""Check corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

import duckdb
import pytest

from stopflow.llm import queries, sql
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_classes, queries.benchmark_overlap]
)
def test_query_matches_reference_sql(spark, sample_root, query):
    data_dir = sample_root / "sf0.01"
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    result_df = query(spark, str(data_dir))
    expected = conn.sql(getattr(sql, query.__name__.upper()))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
