"""Registry of built-in queries on the bank tables. Each takes a session and data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.incremental import (
    accounts,
    backfill,
    history,
    restatements,
    totals,
    transactions,
)
from tallymill.models import (
    amount_classes,
    anomalies,
    clipping,
    dormancy,
    forecast,
    identity,
    imputation,
    segments,
)
from tallymill.plans import batch, conversion, enrichment, merge, monthly_close
from tallymill.privacy import erasure, pseudonyms
from tallymill.quality import (
    audit_sample,
    drift,
    duplicates,
    exports,
    feed,
    inputs,
    keys,
    merge_audit,
    repairs,
    volumes,
)
from tallymill.reports import (
    amounts,
    customers,
    households,
    ledger,
    patterns,
    sketches,
    trends,
)
from tallymill.sources import tables
from tallymill.streaming import bursts, ingest, live_reports, new_accounts

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES = (
    conversion.convert_csv_tables,
    conversion.csv_to_reports_run,
    batch.full_batch_run,
    batch.total_deposits_withdrawals,
    batch.total_balance_by_account_type,
    batch.avg_transaction_per_customer,
    batch.classified_data,
    batch.weekly_aggregates,
    batch.largest_transactions,
    monthly_close.monthly_close_run,
    merge.merged_data,
    merge.merged_data_keep_unmatched,
    merge.merged_data_deduplicated,
    enrichment.label_raw_transactions,
    tables.parquet_scan_typed,
    audit_sample.stratified_audit_sample,
    duplicates.suspected_double_postings,
    duplicates.duplicate_customer_pairs,
    exports.csv_reject_report,
    exports.account_snapshot_diff,
    exports.feed_export_reconciliation,
    feed.feed_lateness,
    feed.feed_corrections,
    inputs.table_row_counts,
    inputs.column_profile,
    inputs.incomplete_row_quarantine,
    keys.orphan_keys,
    keys.repeated_keys,
    keys.transaction_id_gaps,
    merge_audit.row_loss_by_month,
    merge_audit.join_fanout_by_account,
    merge_audit.unrecognized_transaction_types,
    merge_audit.transactions_before_joining,
    repairs.repaired_transactions,
    volumes.daily_volume_check,
    drift.export_drift_check,
    erasure.departed_customer_erasure,
    pseudonyms.pseudonymized_tables,
    amounts.rank_in_class,
    amounts.amount_percentiles,
    amounts.class_cutoff_sensitivity,
    customers.customer_overview,
    customers.top_customers_per_month,
    customers.customer_volume_deciles,
    customers.join_cohort_activity,
    customers.customer_class_migration,
    households.customer_households,
    households.household_monthly_flows,
    households.apportioned_customer_flows,
    ledger.monthly_account_statement,
    ledger.running_net_flow,
    ledger.average_daily_balance,
    ledger.overdraft_spells,
    ledger.rolling_30_day_flows,
    ledger.dormant_accounts,
    patterns.recurring_payments,
    patterns.missed_recurring_payments,
    patterns.reversal_matching,
    patterns.unusual_amounts,
    sketches.approx_active_customers,
    sketches.approx_amount_quantiles,
    sketches.approx_heavy_accounts,
    trends.weekly_trend_by_class,
    trends.flow_subtotals,
    trends.balance_by_type_once_per_account,
    accounts.account_changes_upsert,
    backfill.classified_month_backfill,
    history.account_history,
    history.feed_with_account_as_of,
    history.month_end_balance_by_type,
    restatements.restated_months,
    totals.incremental_monthly_totals,
    transactions.feed_upsert_transactions,
    bursts.stream_account_bursts,
    ingest.stream_csv_ingest,
    ingest.stream_drop_redeliveries,
    live_reports.stream_classified_data,
    live_reports.stream_monthly_totals,
    live_reports.stream_weekly_counts,
    live_reports.stream_customer_average,
    live_reports.stream_largest_transactions,
    new_accounts.stream_new_account_join,
    amount_classes.fitted_amount_classes,
    anomalies.transaction_anomaly_scores,
    clipping.clipped_avg_per_customer,
    dormancy.dormancy_prediction,
    forecast.weekly_count_forecast,
    identity.customer_identity_resolution,
    imputation.missing_type_prediction,
    imputation.missing_amount_estimate,
    segments.customer_segments,
)

QUERIES: dict[str, Query] = {query.__name__: query for query in _QUERIES}
