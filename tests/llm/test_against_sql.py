"""Compare corpus jobs with their SQL equivalents in DuckDB, where one exists."""

from collections import Counter

import duckdb
import pytest

from nightkeep.llm import queries, queries_sql
from tests.llm.support import collect_multiset


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.find_exact_duplicates, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.filter_urls, queries_sql.URL_VERDICTS),
    ],
    ids=["exact duplicates", "URL verdicts"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        result_df = job(spark, medium_dir)
        assert result_df.columns == expected.columns
        assert collect_multiset(result_df) == Counter(expected.fetchall())
