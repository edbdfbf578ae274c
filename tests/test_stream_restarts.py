"""Streams that are stopped, replayed and resumed produce the same result as a batch run."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tabletwin.layout import CSV_HEADER, LABEL
from tabletwin.models.classifier import FraudClassifier
from tabletwin.plans import exchange_sql, streams_sql
from tabletwin.sources.tables import read_table, stream_table, table_path
from tabletwin.streaming import ingest, monitors, refresh, serving
from tabletwin.streaming.ingest import csv_line_ingest
from tests import made_up
from tests.brute_force import assert_same_dependence, assert_same_marginals
from tests.support import FEW_TREES, assert_same_rows


@pytest.fixture
def job_folder(tmp_path):
    return tmp_path / "job"


@pytest.fixture
def interrupted(spark, awkward, tmp_path, job_folder):
    """Return a helper that streams a table in two batches with a crash and restart in between."""

    def run_with_restart(table_name, start_job, is_early=None):
        rows = pq.read_table(awkward.file(table_name))
        is_early = is_early(rows) if is_early else np.arange(rows.num_rows) % 5 < 2
        source_dir = Path(table_path(str(tmp_path), table_name))
        source_dir.mkdir()

        def run_stream():
            return start_job(
                stream_table(spark, str(tmp_path), table_name), str(job_folder)
            ).catch_up()

        pq.write_table(rows.filter(is_early), source_dir / "early.parquet")
        run_stream()
        # Clear the commit log to simulate a crash between writing and committing the batch.
        for commit_file in (job_folder / "progress" / "commits").iterdir():
            commit_file.unlink()
        pq.write_table(rows.filter(pc.invert(is_early)), source_dir / "late.parquet")
        return run_stream()

    return run_with_restart


def test_csv_lines_are_buffered_until_header_arrives(interrupted, awkward, job_folder):
    def is_early(lines):
        is_header = np.equal(lines["line_no"], 1)
        is_first_file = np.equal(lines["file_id"], 0)
        return np.where(is_header, ~is_first_file, np.arange(lines.num_rows) % 2 == 0)

    result = interrupted("csv_lines", csv_line_ingest, is_early)
    assert_same_rows(result.toArrow(), awkward.sql(exchange_sql.CSV_INGEST))
    audit = awkward.sql(exchange_sql.CSV_FILE_AUDIT).to_pandas().set_index("file_id")
    files_with_header = (
        awkward.table("csv_lines").query("line_no == 1").file_id.unique()
    )
    quarantine = pd.read_parquet(job_folder / "quarantine")
    assert len(quarantine) == audit.n_rejected[files_with_header].sum()
    assert set(quarantine.reason) == {
        "bad_header",
        "field_count",
        "bad_number",
        "bad_label",
    }


def test_buffered_rows_read_per_batch_stay_constant(
    spark, tmp_path, job_folder, monkeypatch
):
    """Each of 20 micro-batches contains three lines of one file and the previous file's header."""
    source_dir = Path(table_path(str(tmp_path), "csv_lines"))
    source_dir.mkdir()
    for batch in range(20):
        texts = [",".join(CSV_HEADER), *["1," * 30 + "0"] * 3]
        lines = made_up.table(
            "csv_lines",
            file_id=[batch - 1, *[batch] * 3],
            line_no=range(1, 5),
            line_text=texts,
        )
        pq.write_table(lines, source_dir / f"{batch}.parquet")
        os.utime(source_dir / f"{batch}.parquet", (1e9 + batch, 1e9 + batch))
    read_counts, original_lookup = [], ingest.lookup

    def counting_lookup(pending_df, *args):
        read_counts.append(pending_df.count())
        return original_lookup(pending_df, *args)

    monkeypatch.setattr(ingest, "lookup", counting_lookup)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    line_stream = stream_table(
        session, str(tmp_path), "csv_lines", max_files_per_batch=1
    )
    assert csv_line_ingest(line_stream, str(job_folder)).catch_up().count() == 3 * 19
    assert read_counts == [3] * 19


def test_refreshed_generator_weights_early_and_late_rows_equally(
    interrupted, spark, awkward, job_folder
):
    def is_early(payments):
        return pc.fill_null(pc.less(payments["v1"], 0), False)

    class_counts = interrupted("real_txns", refresh.generator_refresh, is_early)
    real = awkward.table("real_txns")
    assert dict(class_counts.collect()) == real[LABEL].value_counts().to_dict()
    (job_folder / "generator" / "batch_id=2").mkdir()
    generator = refresh.load_latest_generator(spark, str(job_folder))
    rows = generator.sample_classes(spark, {0: 3000}).toPandas()
    assert_same_marginals(rows, real[real[LABEL] == 0])
    assert_same_dependence(rows, real[real[LABEL] == 0])


def test_class_balance(interrupted, awkward):
    result = interrupted("real_txns", monitors.hourly_class_balance)
    assert_same_rows(result.toArrow(), awkward.sql(streams_sql.HOURLY_CLASS_BALANCE))


def test_run_summaries(interrupted, spark, awkward):
    real = read_table(spark, awkward.path, "real_txns")
    result = interrupted(
        "synth_txns", lambda df, path: monitors.run_summaries(df, real, path)
    )
    assert_same_rows(result.toArrow(), awkward.sql(streams_sql.RUN_SUMMARIES))


def test_classifier_metrics(interrupted, awkward):
    result = interrupted("holdout_scores", monitors.classifier_metrics).drop(
        "trained_on_digest"
    )
    assert_same_rows(result.toArrow(), awkward.sql(streams_sql.CLASSIFIER_METRICS))


def test_shape_drift(interrupted, spark, awkward):
    synth = read_table(spark, awkward.path, "synth_txns")
    result = interrupted(
        "real_txns", lambda df, path: monitors.daily_shape_drift(df, synth, path)
    )
    assert_same_rows(result.toArrow(), awkward.sql(streams_sql.DAILY_SHAPE_DRIFT))


def test_scoring_reuses_saved_classifier_after_restart(
    interrupted, spark, awkward, job_folder
):
    training_data_iter = iter([read_table(spark, awkward.path, "synth_txns")])

    def start_job(payments, folder):
        return serving.fraud_scoring(
            payments, next(training_data_iter, None), folder, FEW_TREES
        )

    result = interrupted("real_txns", start_job)
    model = FraudClassifier.load(spark, str(job_folder / "classifier"))
    expected = model.score(read_table(spark, awkward.path, "real_txns")).select(
        result.columns
    )
    assert_same_rows(result.toArrow(), expected.toArrow())


def test_requests_are_fulfilled_exactly_once(interrupted, spark, awkward, job_folder):
    training_data_iter = iter([read_table(spark, awkward.path, "real_txns")])

    def start_job(requests, folder):
        return serving.order_service(requests, next(training_data_iter, None), folder)

    receipts = (
        interrupted("sample_requests", start_job).toPandas().set_index("request_id")
    )
    requests = (
        awkward.table("sample_requests").drop_duplicates().set_index("request_id")
    )
    assert sorted(receipts.index) == sorted(requests.index)
    filled = receipts[receipts.status == "filled"]
    written_counts = pd.read_parquet(job_folder / "rows").request_id.value_counts()
    assert written_counts.to_dict() == filled.n_delivered.to_dict()
    assert written_counts.to_dict() == requests.n_rows[filled.index].to_dict()
