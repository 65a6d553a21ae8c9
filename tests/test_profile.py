"""Tests for profiling columns whose cardinality is too high for a single task."""

import pytest

from tallymill.quality.inputs import column_profile
from tallymill.sources.tables import DataFolder
from tests.support import (
    assert_matches_sql,
    get_explicit_partition_counts,
    physical_plan,
)


@pytest.mark.usefixtures("small_tasks", "small_hot_keys")
def test_high_cardinality_column_is_profiled_with_bounded_partition_size(
    spark, awkward_dir
):
    result = column_profile(spark, awkward_dir)
    row_count = DataFolder(spark, awkward_dir).transactions().count()
    assert (
        max(get_explicit_partition_counts(physical_plan(result)), default=0)
        >= row_count / 200
    )
    assert_matches_sql(column_profile, awkward_dir, result)
