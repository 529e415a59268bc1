"""Compare every row and column of the corpus queries with their reference SQL."""

import duckdb
import pytest

from siloscope.llm import queries, queries_sql
from tests.support import assert_same_rows, submit_selected_checks, collect_as_dicts

SQL_BY_QUERY = {
    queries.line_deduplicated_documents: queries_sql.LINE_DEDUPLICATED_DOCUMENTS,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}


def compare_with_sql(spark, data_dir, query):
    """Assert that a query matches its SQL on the tables in ``data_dir``, and return the row count."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    actual_df = query(spark.newSession(), data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(collect_as_dicts(actual_df), expected.to_pylist())
    return len(expected)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_dir):
    return submit_selected_checks(
        request, lambda query: compare_with_sql(spark, data_dir, query)
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_sample_tables(on_sample_tables, query):
    assert on_sample_tables[query].result() > 0
