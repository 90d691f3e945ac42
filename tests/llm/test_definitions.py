"""Test the corpus queries that can be expressed in SQL against their reference SQL."""

import pytest

from nearcast.llm import queries
from nearcast.llm.__main__ import main
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["near_duplicates", "nearest_vectors", "exact_duplicates"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(sample_dir, getattr(queries, f"{name.upper()}_SQL"))
    assert expected.num_rows
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["exact_duplicates", sample_dir, f"{tmp_path}/result"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        run_sql(sample_dir, queries.EXACT_DUPLICATES_SQL),
    )
