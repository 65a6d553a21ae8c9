"""Tests for daily balances when transactions exceed the per-task row limit."""

import pytest

from tallymill.reports.ledger import average_daily_balance, overdraft_spells
from tallymill.sources.tables import DataFolder
from tests.support import (
    assert_matches_sql,
    get_explicit_partition_counts,
    physical_plan,
)


@pytest.mark.usefixtures("small_tasks", "small_hot_keys")
@pytest.mark.parametrize("query", [average_daily_balance, overdraft_spells])
def test_balances_are_computed_with_bounded_partition_size(spark, awkward_dir, query):
    result = query(spark, awkward_dir)
    n_rows = DataFolder(spark, awkward_dir).transactions().count()
    assert (
        max(get_explicit_partition_counts(physical_plan(result)), default=0)
        >= n_rows / 200
    )
    assert_matches_sql(query, awkward_dir, result)
