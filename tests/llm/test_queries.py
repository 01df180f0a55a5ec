"""Tests that the built-in corpus queries return the same rows as their reference SQL."""

from pathlib import Path

import duckdb
import pytest

from sendscope.crosscheck import crosscheck_sql
from sendscope.llm import queries
from tests.support import assert_same_rows

QUERIES_WITH_SQL = sorted(
    path.stem for path in Path(queries.__file__).parent.glob("sql/*.sql")
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_tables(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("benchmark", "documents", "embeddings", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    expected = connection.sql(crosscheck_sql(name))
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
