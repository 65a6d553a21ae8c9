"""Tests for the monthly backfill of the classified table when transactions exceed the per-task row limit."""

import pytest

from tallymill.incremental.backfill import classified_month_backfill
from tallymill.sources.tables import DataFolder
from tests.support import assert_matches_sql, get_explicit_partition_counts


@pytest.mark.usefixtures("small_tasks", "small_hot_keys", "no_broadcasts")
def test_backfill_merges_and_writes_with_bounded_partition_size(
    spark, awkward_dir, written_plans
):
    result = classified_month_backfill(spark, awkward_dir)
    n_rows = DataFolder(spark, awkward_dir).transactions().count()
    assert (
        max(get_explicit_partition_counts(written_plans[0]), default=0) >= n_rows / 100
    )
    assert "REBALANCE_PARTITIONS_BY_COL" in written_plans[0]
    assert_matches_sql(classified_month_backfill, awkward_dir, result)
