"""Each job against its reference SQL (DuckDB over the same Parquet tables)."""

import os

import pytest

from payrank.plans import csv_jobs, feature_jobs, fraud_jobs, link_jobs, pair_jobs, payments_jobs
from tests.compare import assert_same_rows

CASES = [
    (fraud_jobs.fraud_mean_amount, fraud_jobs.FRAUD_MEAN_AMOUNT_SQL),
    (fraud_jobs.fraud_type_ranking, fraud_jobs.FRAUD_TYPE_RANKING_SQL),
    (fraud_jobs.fraud_label_amounts, fraud_jobs.FRAUD_LABEL_AMOUNTS_SQL),
    (fraud_jobs.payments_amount_rejects, fraud_jobs.PAYMENTS_AMOUNT_REJECTS_SQL),
    (fraud_jobs.fraud_flag_values, fraud_jobs.FRAUD_FLAG_VALUES_SQL),
    (fraud_jobs.fraud_rate_by_type, fraud_jobs.FRAUD_RATE_BY_TYPE_SQL),
    (fraud_jobs.fraud_mean_by_type, fraud_jobs.FRAUD_MEAN_BY_TYPE_SQL),
    (fraud_jobs.fraud_hourly_summary, fraud_jobs.FRAUD_HOURLY_SUMMARY_SQL),
    (fraud_jobs.flagged_rule_quality, fraud_jobs.FLAGGED_RULE_QUALITY_SQL),
    (fraud_jobs.payer_concentration, fraud_jobs.PAYER_CONCENTRATION_SQL),
    (fraud_jobs.fraud_amount_outliers, fraud_jobs.FRAUD_AMOUNT_OUTLIERS_SQL),
    (fraud_jobs.fraud_figures_restated, fraud_jobs.FRAUD_FIGURES_RESTATED_SQL),
    (feature_jobs.payer_activity_24h, feature_jobs.PAYER_ACTIVITY_24H_SQL),
    (feature_jobs.payee_history_at_payment, feature_jobs.PAYEE_HISTORY_AT_PAYMENT_SQL),
    (payments_jobs.payments_csv_files, payments_jobs.PAYMENTS_CSV_FILES_SQL),
    (pair_jobs.pair_values_sorted, pair_jobs.PAIR_VALUES_SORTED_SQL),
    (payments_jobs.payments_dedup, payments_jobs.PAYMENTS_DEDUP_SQL),
    (csv_jobs.payments_csv_ingest, csv_jobs.PAYMENTS_CSV_INGEST_SQL),
    (csv_jobs.csv_fraud_means, csv_jobs.CSV_FRAUD_MEANS_SQL),
    (csv_jobs.csv_fraud_type_ranking, csv_jobs.CSV_FRAUD_TYPE_RANKING_SQL),
    (csv_jobs.csv_file_summary, csv_jobs.CSV_FILE_SUMMARY_SQL),
    (pair_jobs.pair_lines_parse, pair_jobs.PAIR_LINES_PARSE_SQL),
    (pair_jobs.pair_value_groups, pair_jobs.PAIR_VALUE_GROUPS_SQL),
    (pair_jobs.pair_amount_means, pair_jobs.PAIR_AMOUNT_MEANS_SQL),
    (pair_jobs.pair_type_counts, pair_jobs.PAIR_TYPE_COUNTS_SQL),
    (pair_jobs.pair_type_counts_text_order, pair_jobs.PAIR_TYPE_COUNTS_TEXT_ORDER_SQL),
    (link_jobs.page_snapshot, link_jobs.PAGE_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    assert_same_rows(job(spark, tables), tables, sql)
