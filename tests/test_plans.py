"""Test that every plan with a reference DuckDB statement matches its columns, types and rows exactly."""

import pytest

from hiretally.plans import statements
from hiretally.plans.catalog import PLANS
from tests.compare import assert_matches_sql


def test_every_sql_statement_has_a_plan():
    assert set(statements.names()) <= set(PLANS)


@pytest.mark.parametrize("name", statements.names())
def test_plan_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_matches_sql(PLANS[name](spark, odd_dir), statements.statement(name), odd_dir)


@pytest.mark.parametrize("name", statements.names())
def test_plan_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        PLANS[name](spark, sample_dir), statements.statement(name), sample_dir
    )


@pytest.mark.parametrize("name", sorted(set(PLANS) - set(statements.names())))
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).isEmpty()
