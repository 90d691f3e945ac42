"""Tests comparing each query with its reference SQL on the sample export, edge-case rows and empty tables."""

import json
import sys

import pytest

from nearcast.cli import get_queries
from nearcast.plans.footfall import footfall_lift
from nearcast.plans.proximity import best_running_campaign, uncovered_fixes
from nearcast.queries.export import ExportDataset
from nearcast.schemas import NOTIFICATION_SCHEMA
from tests.compare import assert_same_rows, run_sql

QUERIES = get_queries()
REFERENCE_SQL = {
    name: definition
    for name, query in QUERIES.items()
    if (
        definition := getattr(
            sys.modules[query.__module__], f"{name.upper()}_SQL", None
        )
    )
}


def check(spark, query_name, data_dir):
    result_df = QUERIES[query_name](spark, data_dir)
    expected = run_sql(data_dir, REFERENCE_SQL[query_name])
    if "payload" in result_df.columns:
        # Equivalent JSON can be serialized in different ways, so compare the parsed values.
        for row in result_df.collect():
            assert json.loads(row.payload) == {
                field: row[field] for field in NOTIFICATION_SCHEMA.names
            }
        result_df = result_df.drop("payload")
        expected = expected.drop_columns("payload")
    assert_same_rows(result_df, expected)
    return expected.num_rows


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_sample_export(spark, sample_dir, name):
    assert check(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_edge_cases(spark, scattered, awkward_dir, name):
    assert check(spark, name, awkward_dir) > 0


@pytest.mark.parametrize(
    "plan", [best_running_campaign, uncovered_fixes, footfall_lift]
)
@pytest.mark.parametrize("most_tried", [0, 3])
def test_period_lookup_matches_linear_scan(spark, awkward_dir, plan, most_tried):
    dataset = ExportDataset(spark, awkward_dir)
    input_dfs = dataset.fixes(), dataset.campaigns()
    assert_same_rows(
        plan(*input_dfs, most_tried=most_tried), plan(*input_dfs).toArrow()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, configure, empty_dir, name):
    configure({"spark.sql.shuffle.partitions": "1"})
    if name in REFERENCE_SQL:
        check(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
