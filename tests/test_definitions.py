"""Tests that every query with a SQL definition returns the same result as that SQL."""

from __future__ import annotations

from contextlib import nullcontext

import pytest

from tallyhouse.cli import get_named_queries
from tallyhouse.definitions import list_definitions, get_sql_definition
from tests.support import (
    force_large_table_plans,
    assert_matches_sql,
    run_selected_jobs,
    settings,
)

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if name in list_definitions()
}


@pytest.fixture(scope="module", params=["generated", "messy", "empty"])
def outcomes(request, spark):
    """Check each selected query. The messy dataset uses large-table plans and a time zone far from UTC."""
    data_dir = request.getfixturevalue(request.param)

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_sql_definition(name), data_dir
        )

    is_messy = request.param == "messy"
    timezone_override = settings(
        spark, {"spark.sql.session.timeZone": "Pacific/Auckland" if is_messy else "UTC"}
    )
    with timezone_override, (
        force_large_table_plans(spark) if is_messy else nullcontext()
    ):
        return run_selected_jobs(request, check_query)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(outcomes, name):
    outcomes[name].result()


def test_unknown_definition_raises_key_error_with_name():
    with pytest.raises(KeyError, match="no_such_query"):
        get_sql_definition("no_such_query")
