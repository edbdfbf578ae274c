"""Compare every query that has an exact result against its DuckDB reference SQL."""

import pytest

from tabletwin.plans import (
    disclosure,
    disclosure_sql,
    distributions,
    distributions_sql,
    exchange,
    exchange_sql,
    fidelity,
    fidelity_sql,
    profiling,
    profiling_sql,
    score_log,
    score_log_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    exchange.csv_ingest: exchange_sql.CSV_INGEST,
    exchange.csv_file_audit: exchange_sql.CSV_FILE_AUDIT,
    exchange.csv_type_inference: exchange_sql.CSV_TYPE_INFERENCE,
    exchange.synthetic_csv_export: exchange_sql.EXPORTED_SYNTHETIC_ROWS,
    profiling.table_profile: profiling_sql.TABLE_PROFILE,
    profiling.metadata_detect: profiling_sql.COLUMN_TYPES,
    profiling.class_distribution: profiling_sql.CLASS_DISTRIBUTION,
    profiling.imbalance_ratio: profiling_sql.IMBALANCE_RATIO,
    profiling.synthetic_preview: profiling_sql.SYNTHETIC_PREVIEW,
    profiling.class_comparison: profiling_sql.CLASS_COMPARISON,
    profiling.fraud_rate_gap: profiling_sql.FRAUD_RATE_GAP,
    profiling.fraud_rate_gap_by_issuer: profiling_sql.FRAUD_RATE_GAP_BY_ISSUER,
    profiling.summary_statistics: profiling_sql.SUMMARY_STATISTICS,
    profiling.class_feature_summary: profiling_sql.CLASS_FEATURE_SUMMARY,
    profiling.important_columns: profiling_sql.IMPORTANT_COLUMNS,
    profiling.synthetic_range_check: profiling_sql.SYNTHETIC_RANGE_CHECK,
    distributions.plot_kind_by_column: distributions_sql.PLOT_KIND_BY_COLUMN,
    distributions.histogram_density: distributions_sql.HISTOGRAM_DENSITY,
    distributions.class_rank_correlations: distributions_sql.CLASS_RANK_CORRELATIONS,
    distributions.mode_normalize: distributions_sql.MODE_NORMALIZE,
    fidelity.column_shapes_numeric: fidelity_sql.COLUMN_SHAPES_NUMERIC,
    fidelity.amount_shape_by_issuer: fidelity_sql.AMOUNT_SHAPE_BY_ISSUER,
    fidelity.column_shapes_categorical: fidelity_sql.COLUMN_SHAPES_CATEGORICAL,
    fidelity.category_coverage: fidelity_sql.CATEGORY_COVERAGE,
    fidelity.pair_trends_correlation: fidelity_sql.PAIR_TRENDS_CORRELATION,
    fidelity.pair_trends_contingency: fidelity_sql.PAIR_TRENDS_CONTINGENCY,
    fidelity.quality_details: fidelity_sql.QUALITY_DETAILS,
    fidelity.quality_report: fidelity_sql.QUALITY_REPORT,
    fidelity.quality_report_mixed: fidelity_sql.QUALITY_REPORT_MIXED,
    fidelity.quality_by_class: fidelity_sql.QUALITY_BY_CLASS,
    fidelity.quality_by_run: fidelity_sql.QUALITY_BY_RUN,
    training.tstr_set_summary: training_sql.SET_SUMMARY,
    training.class_weights: training_sql.CLASS_WEIGHTS,
    score_log.confusion_matrix: score_log_sql.CONFUSION_MATRIX,
    score_log.binary_metrics: score_log_sql.BINARY_METRICS,
    score_log.classification_report: score_log_sql.CLASSIFICATION_REPORT,
    score_log.threshold_sweep: score_log_sql.THRESHOLD_SWEEP,
    score_log.roc_auc_by_model: score_log_sql.ROC_AUC_BY_MODEL,
    score_log.retention_by_run: score_log_sql.RETENTION_BY_RUN,
    score_log.final_assessment_by_run: score_log_sql.FINAL_ASSESSMENT_BY_RUN,
    disclosure.exact_copy_rate: disclosure_sql.EXACT_COPY_RATE,
    disclosure.release_synthetic: disclosure_sql.RELEASE_VERDICTS,
    disclosure.attribute_inference_risk: disclosure_sql.ATTRIBUTE_GUESSES,
    streams.stream_csv_ingest: exchange_sql.CSV_INGEST,
    streams.stream_class_balance: streams_sql.HOURLY_CLASS_BALANCE,
    streams.stream_summary_statistics: streams_sql.RUN_SUMMARIES,
    streams.stream_model_metrics: streams_sql.CLASSIFIER_METRICS,
    streams.stream_shape_drift: streams_sql.DAILY_SHAPE_DRIFT,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, result, folder):
    assert_same_rows(result, folder.sql(SQL_BY_QUERY[query]))
