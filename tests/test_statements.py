"""Check each query against its DuckDB reference SQL, where available."""

import pytest

from liftwise.queries.catalog import QUERIES
from tests.support import assert_matches_sql, get_reference_sql

ORDERED_QUERIES = {
    "funnel_by_group",
    "funnel_sql_report",
    "group_metrics",
    "segment_metrics",
    "segment_metrics_rounded",
    "cohort_retention",
    "users_preview",
}


@pytest.mark.parametrize("tables", ["small_folder", "awkward_folder", "empty_folder"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, folder),
        folder,
        get_reference_sql(name),
        name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_queries_without_reference_sql_accept_empty_tables(spark, empty_folder, name):
    fixed_row_counts = {
        "aa_test_calibration": 200,
        "bootstrap_effect_interval": 2,
        "randomization_test": 1,
        "synthetic_dataset_export": 3,
    }
    assert len(QUERIES[name](spark, empty_folder).collect()) == fixed_row_counts.get(
        name, 0
    )
