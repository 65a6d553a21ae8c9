"""Tests for the daily volume check on inputs that exceed the per-task row limit."""

import pytest

from tallymill.quality.volumes import daily_volume_check
from tallymill.sources.tables import DataFolder
from tests.support import (
    assert_matches_sql,
    get_explicit_partition_counts,
    physical_plan,
)


@pytest.mark.usefixtures("small_tasks", "small_hot_keys")
def test_distinct_id_count_uses_bounded_partition_size(spark, awkward_dir):
    result_df = daily_volume_check(spark, awkward_dir)
    row_count = DataFolder(spark, awkward_dir).transactions().count()
    assert (
        max(get_explicit_partition_counts(physical_plan(result_df)), default=0)
        >= row_count / 200
    )
    assert_matches_sql(daily_volume_check, awkward_dir, result_df)
