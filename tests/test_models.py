"""Model tests: exact methods are checked against brute force, the others against holdout data."""

import math
from dataclasses import replace
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, least, lit, regexp_replace, when

from tallymill import schemas
from tallymill.functions.money import DEPOSIT
from tallymill.models import (
    amount_classes,
    anomalies,
    clipping,
    dormancy,
    forecast,
    imputation,
    segments,
)
from tallymill.periods import HOLDOUT_START
from tallymill.sources.tables import DataFolder
from tests.support import compute_roc_auc, bank, make_dataframe, sql, texts

SINGLE_HOLDER_TABLES = (
    [("a", "c", "checking", "1.00")],
    [("c", "Ada Quill", "2018-01-01")],
)


def make_single_account_bank(spark, amounts):
    transactions = [
        (str(i), "a", "2020-01-01", amount, "deposit")
        for i, amount in enumerate(amounts)
    ]
    return bank(spark, transactions, *SINGLE_HOLDER_TABLES)


def replace_holdout_values(column, value):
    return when(
        (col("transaction_date") >= HOLDOUT_START) & isnotnull(column), value
    ).otherwise(col(column))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_fitted_classes_match_row_level_k_means(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = sql(
        data_dir,
        "SELECT amount, ln(amount) AS size, classification FROM merged WHERE amount > 0",
    ).to_pandas()
    for _ in range(20):
        centroids = rows.groupby("classification")["size"].mean().sort_values()
        rows["classification"] = centroids.index[
            np.abs(rows[["size"]].to_numpy() - centroids.to_numpy()).argmin(axis=1)
        ]
    expected = {
        name: (
            len(group),
            group.amount.min(),
            group.amount.max(),
            pytest.approx(math.exp(group["size"].mean())),
        )
        for name, group in rows.groupby("classification")
    }
    assert {
        row[0]: row[1:]
        for row in amount_classes.fitted_amount_classes(spark, data_dir).collect()
    } == expected


def test_amount_class_is_dropped_once_empty(spark):
    amounts = ["499.00", "500.00", "1000.00", "1001.00", "-3.00"]
    fitted = amount_classes.fit_amount_classes(make_single_account_bank(spark, amounts))
    assert texts(fitted.drop("typical_amount")) == [
        "high 2 1000.00 1001.00",
        "low 2 499.00 500.00",
    ]


def compute_expected_clipped_stats(amounts):
    inliers = [int(amount * 100) for amount in amounts]
    for _ in range(10):
        n, total, sum_sq = (
            len(inliers),
            sum(inliers),
            sum(cents * cents for cents in inliers),
        )
        inliers = [
            cents
            for cents in inliers
            if (n * cents - total) ** 2 * (n - 1) <= 9 * n * (n * sum_sq - total**2)
        ]
    mean = (Decimal(sum(inliers)) / len(inliers) / 100).quantize(
        Decimal("0.000001"), ROUND_HALF_UP
    )
    return len(inliers), len(amounts) - len(inliers), mean


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.usefixtures("small_hot_keys")
def test_clipped_averages_match_exact_arithmetic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    customers = sql(
        data_dir, "SELECT customer_id, list(amount) AS amounts FROM merged GROUP BY ALL"
    ).to_pylist()
    result = {
        row[0]: row[1:]
        for row in clipping.clipped_avg_per_customer(spark, data_dir).collect()
    }
    assert result == {
        customer["customer_id"]: compute_expected_clipped_stats(customer["amounts"])
        for customer in customers
    }


@pytest.mark.usefixtures("small_hot_keys")
def test_clipping_keeps_boundary_values_and_handles_max_amounts(spark):
    cases = {
        "on_the_limit": ["0.10"] * 17 + ["0.07", "0.13"],
        "alone": ["5.00"],
        "constant": ["0.10"] * 30,
        "huge": ["9999999999999999.99"] * 20 + ["9999999999999999.98"],
        "hot": ["9999999999999999.99"] * 3000 + ["-9999999999999999.99"] * 5,
    }
    amounts = {
        name: [Decimal(text) for text in values] for name, values in cases.items()
    }
    rows = [(name, amount) for name, values in amounts.items() for amount in values]
    result = clipping.compute_clipped_averages(
        spark.createDataFrame(rows, "customer_id string, amount decimal(18,2)")
    )
    assert {row[0]: row[1:] for row in result.collect()} == {
        name: compute_expected_clipped_stats(a) for name, a in amounts.items()
    }


def test_segments_are_compact_and_features_match_sql(spark, sample_dir):
    result = (
        segments.customer_segments(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    features = sql(
        sample_dir,
        """SELECT ln(count(*)) AS a, avg(ln(1 + abs(amount))) AS b, avg((lower(transaction_type) = 'deposit')::INT) AS c
        FROM merged GROUP BY customer_id ORDER BY customer_id""",
    ).to_pandas()
    np.testing.assert_allclose(result[[*segments.FEATURES]], features)

    points = (features / features.std()).to_numpy()
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), result.segment].sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_single_customer_forms_one_segment(spark):
    assert [
        row.segment
        for row in segments.segment_customers(
            make_single_account_bank(spark, ["1.00"])
        ).collect()
    ] == [0]


def test_type_prediction_meets_holdout_auc_without_label_leakage(spark, sample_dir):
    transactions = DataFolder(spark, sample_dir).transactions()
    predicted = imputation.predict_types(transactions)
    rows = predicted.toPandas()
    holdout = rows.dropna()
    assert rows.deposit_probability.between(0, 1).all()
    assert (
        compute_roc_auc(
            holdout.deposit_probability,
            holdout.transaction_type.str.lower() == "deposit",
        )
        >= 0.75
    )

    relabelled = replace_holdout_values(
        "transaction_type",
        regexp_replace("transaction_type", "(?i)^withdrawal$", DEPOSIT),
    )
    recomputed = imputation.predict_types(
        transactions.withColumn("transaction_type", relabelled)
    )
    assert texts(recomputed.drop("transaction_type")) == texts(
        predicted.drop("transaction_type")
    )


def test_amount_estimates_beat_median_baseline_without_holdout_leakage(
    spark, sample_dir
):
    transactions = DataFolder(spark, sample_dir).transactions()
    estimated = imputation.estimate_amounts(transactions)
    [errors] = sql(
        sample_dir,
        """SELECT avg(abs(ln(estimated_amount / amount))) AS model, avg(abs(ln((
            SELECT median(amount) FROM complete_transactions WHERE amount > 0 AND transaction_date < '2021-07-01'
        ) / amount))) AS baseline FROM estimated""",
        estimated=estimated,
    ).to_pylist()
    assert errors["model"] <= 0.8 * errors["baseline"]

    capped_amount = least("amount", lit(Decimal("1.00")))
    recomputed = imputation.estimate_amounts(
        transactions.withColumn(
            "amount", replace_holdout_values("amount", capped_amount)
        )
    )
    assert texts(recomputed.drop("amount")) == texts(estimated.drop("amount"))


def test_imputation_covers_exactly_the_eligible_rows_without_training_data(spark):
    transactions = make_dataframe(
        spark,
        schemas.TRANSACTIONS,
        [("typeless", "a", "2020-01-01", "5.00", None)] * 2
        + [
            ("amountless", "b", "2020-01-01", None, "fee"),
            ("neither", "a", "2020-01-01", None, None),
            ("held_out", "new", "2021-07-01", "9.00", "DEPOSIT"),
            ("refund", "a", "2021-08-01", "-9.00", "fee"),
            ("accountless", None, "2021-08-01", "9.00", "deposit"),
        ],
    )
    types = imputation.predict_types(transactions).select(
        "transaction_id", "deposit_probability"
    )
    assert texts(types) == ["held_out 0.5", "typeless 0.5", "typeless 0.5"]
    amounts = imputation.estimate_amounts(transactions).select(
        "transaction_id", "estimated_amount"
    )
    assert texts(amounts) == ["amountless 1.0", "held_out 1.0"]


def test_dormancy_prediction_uses_only_pre_holdout_data(spark, sample_dir):
    transactions = DataFolder(spark, sample_dir).transactions()
    predicted = dormancy.predict_dormancy(transactions).orderBy("account_id").toPandas()
    expected = sql(
        sample_dir,
        """SELECT account_id,
            DATE '2021-07-01' - max(transaction_date) FILTER (transaction_date < '2021-07-01') AS idle,
            NOT bool_or(transaction_date BETWEEN '2021-07-01' AND '2021-09-30') AS quiet
        FROM complete_transactions GROUP BY account_id HAVING idle IS NOT NULL ORDER BY account_id""",
    ).to_pandas()
    assert predicted.iloc[:, :3].to_numpy().tolist() == expected.to_numpy().tolist()
    assert compute_roc_auc(predicted.quiet_probability, predicted.went_quiet) >= 0.8

    history = transactions.where(col("transaction_date") < HOLDOUT_START)
    recomputed = dormancy.predict_dormancy(history).orderBy("account_id").toPandas()
    np.testing.assert_allclose(
        recomputed.quiet_probability, predicted.quiet_probability
    )


def test_forecast_is_competitive_with_recent_mean_without_holdout_leakage(
    spark, sample_dir
):
    tables = DataFolder(spark, sample_dir).bank()
    predicted = forecast.forecast_weeks(tables)
    weeks = sql(
        sample_dir,
        """SELECT *,
            (SELECT count(*) FROM merged m WHERE m.classification = p.classification
                AND transaction_date BETWEEN week_start AND week_start + 6) AS counted,
            (SELECT count(*) / 13 FROM merged m WHERE m.classification = p.classification
                AND transaction_date BETWEEN '2021-03-29' AND '2021-06-27') AS baseline
        FROM predicted p""",
        predicted=predicted,
    ).to_pandas()
    assert len(weeks) == 39 and weeks.week_start.min() == date(2021, 6, 28)
    assert (weeks.actual_count == weeks.counted).all()
    assert (weeks.forecast_count - weeks.counted).abs().sum() <= 1.15 * (
        weeks.baseline - weeks.counted
    ).abs().sum()

    recomputed = forecast.forecast_weeks(
        tables.where(col("transaction_date") < date(2021, 6, 28))
    )
    assert texts(recomputed.drop("actual_count")) == texts(
        predicted.drop("actual_count")
    )


def test_type_and_amount_imputation_count_duplicate_rows(spark):
    def make_history(account, common, rare):
        return [("1", account, "2020-01-01", *common)] * 5000 + [
            ("2", account, "2020-02-01", *rare)
        ] * 50

    rows = make_history("saver", ("20.00", "deposit"), ("20.00", "withdrawal"))
    rows += make_history("spender", ("20.00", "withdrawal"), ("20.00", "deposit"))
    rows += make_history(
        "small", ("2.00", "fee"), ("99999999999999.99", "fee")
    ) + make_history("big", ("90", "fee"), ("2.00", "fee"))
    rows += [
        ("3", account, "2020-03-01", "20.00", None) for account in ("saver", "spender")
    ]
    rows += [("4", account, "2020-03-01", None, "fee") for account in ("small", "big")]
    transactions = make_dataframe(spark, schemas.TRANSACTIONS, rows)
    types = dict(
        imputation.predict_types(transactions)
        .select("account_id", "deposit_probability")
        .collect()
    )
    assert types["saver"] > 0.9 and types["spender"] < 0.1
    amounts = dict(
        imputation.estimate_amounts(transactions)
        .select("account_id", "estimated_amount")
        .collect()
    )
    assert amounts == pytest.approx({"small": 2, "big": 90}, rel=0.01)


def test_forecast_uses_oldest_rows_and_is_robust_to_bulk_loads_and_placeholder_dates(
    spark, sample_dir
):
    tables = DataFolder(spark, sample_dir).bank()
    [busiest_account] = sql(sample_dir, "SELECT mode(account_id) FROM merged")[
        0
    ].to_pylist()

    def compute_forecast_total(extra_rows):
        forecasts = forecast.forecast_weeks(
            replace(tables, transactions=tables.transactions.union(extra_rows))
        )
        return forecasts.agg(F.sum("forecast_count")).first()[0]

    duplicates = [
        ("1", busiest_account, day, "0.37", "deposit")
        for day in ("2021-05-05", "1970-01-01")
    ] * 30_000
    baseline = compute_forecast_total(tables.transactions.limit(0))
    assert compute_forecast_total(
        make_dataframe(spark, schemas.TRANSACTIONS, duplicates)
    ) == pytest.approx(baseline, rel=0.01)
    assert (
        compute_forecast_total(
            tables.transactions.where("year(transaction_date) = 2019")
        )
        < 0.97 * baseline
    )


def test_forecast_handles_single_day_or_empty_history(spark):
    def get_forecast_counts(day):
        tables = bank(
            spark, [("1", "a", day, "5.00", "deposit")], *SINGLE_HOLDER_TABLES
        )
        return [row.forecast_count for row in forecast.forecast_weeks(tables).collect()]

    assert all(0 <= count < 50 for count in get_forecast_counts("2021-06-27"))
    assert all(0 <= count < 0.01 for count in get_forecast_counts("2020-01-01"))
    assert set(get_forecast_counts("2021-06-28")) == {0}


def test_anomaly_scores_detect_amount_timing_and_direction_outliers(spark):
    mondays = [date(2020, 1, 6) + timedelta(weeks=week) for week in range(60)]
    normal_rows = [
        (f"usual{i}", "a", day, f"{40 + i % 20}.00", "withdrawal")
        for i, day in enumerate(mondays)
    ]
    injected_rows = [
        ("amount", "a", "2020-01-06", "90000.00", "withdrawal"),
        ("timing", "a", "2020-01-05", "50.00", "withdrawal"),
        ("timing", "a", "1970-01-05", "50.00", "withdrawal"),
        ("direction", "a", "2020-01-06", "50.00", "deposit"),
        ("only_row", "b", "2020-01-06", "50.00", "withdrawal"),
        ("incomplete", "a", None, "50.00", "deposit"),
    ]
    accounts = [*SINGLE_HOLDER_TABLES[0], ("b", "c", "savings", "0.00")]
    scored = anomalies.score_transactions(
        bank(spark, normal_rows + injected_rows, accounts, SINGLE_HOLDER_TABLES[1])
    )
    ranked = scored.orderBy(desc("anomaly_score")).collect()
    assert len(ranked) == 65
    assert sorted(row.transaction_id for row in ranked[:4]) == [
        "amount",
        "direction",
        "timing",
        "timing",
    ]
    assert all(row.main_reason == row.transaction_id for row in ranked[:4])


def test_anomaly_scores_detect_inflated_amounts_in_sample_data(spark, sample_dir):
    tables = DataFolder(spark, sample_dir).bank()
    # Simulate data entry errors: add three extra zeros to the amount in about 1% of rows.
    is_mistyped = col("transaction_id").endswith("00")
    amount = (
        when(is_mistyped, col("amount") * 1000)
        .otherwise(col("amount"))
        .try_cast(schemas.MONEY)
    )
    corrupted_tables = replace(
        tables, transactions=tables.transactions.withColumn("amount", amount)
    )
    scored = anomalies.score_transactions(corrupted_tables)
    rows = scored.select("anomaly_score", is_mistyped.alias("mistyped")).toPandas()
    assert np.isfinite(rows.anomaly_score).all()
    assert compute_roc_auc(rows.anomaly_score, rows.mistyped) >= 0.95
