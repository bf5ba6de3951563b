"""Check that each named query with a DuckDB SQL equivalent returns the same rows as that SQL."""

import pytest

from swipebeat.plans import (
    campaigns_sql,
    cards_sql,
    charts_sql,
    feed_sql,
    fraud_sql,
    social_sql,
)
from swipebeat.plans.catalog import named_queries
from tests.comparing import assert_matches_sql

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in named_queries()
    for module in (
        cards_sql,
        fraud_sql,
        feed_sql,
        charts_sql,
        campaigns_sql,
        social_sql,
    )
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        named_queries()[name](spark, data_dir), data_dir, SQL_STATEMENTS[name]
    )
