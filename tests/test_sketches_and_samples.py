"""Tests that approximate and sampled results stay within their stated error bounds."""

import math

import pytest
from pyspark.sql.functions import col

from tallymill.quality.audit_sample import AUDIT_WEIGHTS, draw_audit_sample
from tallymill.sources.tables import DataFolder
from tests.support import sql, texts


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_audit_sample_has_expected_size_per_class(spark, data_dir):
    sample = draw_audit_sample(DataFolder(spark, data_dir).transactions()).toPandas()
    [class_counts] = sql(
        data_dir,
        """SELECT count(*) FILTER (amount < 500) AS low, count(*) FILTER (amount BETWEEN 500 AND 1000) AS medium,
            count(*) FILTER (amount > 1000) AS high FROM (SELECT DISTINCT * FROM complete_transactions)""",
    ).to_pylist()
    assert not sample.duplicated().any() and sample.notna().all(axis=None)
    assert (sample.weight == sample.classification.map(AUDIT_WEIGHTS)).all()
    for name, weight in AUDIT_WEIGHTS.items():
        expected = class_counts[name] / weight
        assert (
            abs((sample.classification == name).sum() - expected)
            <= 5 * math.sqrt(expected) + 1
        )


def test_sample_membership_depends_only_on_row_values_and_seed(spark, awkward_dir):
    transactions = DataFolder(spark, awkward_dir).transactions()
    sample = draw_audit_sample(transactions)
    account_filter = col("account_id") == "a0"
    assert texts(
        draw_audit_sample(transactions.union(transactions).repartition(5))
    ) == texts(sample)
    assert texts(draw_audit_sample(transactions.where(account_filter))) == texts(
        sample.where(account_filter)
    )
    assert texts(draw_audit_sample(transactions, seed=1)) != texts(sample)
