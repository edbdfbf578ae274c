"""Unit tests for small components, with hand-computed expected values."""

import csv
import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabletwin.functions.randomness import (
    normal_cdf,
    normal_quantile,
    draw_normal,
    draw_uniform,
)
from tabletwin.functions.ratings import (
    RATINGS,
    joint_status,
    quality_tier,
    retention_tier,
)
from tabletwin.functions.space import Space
from tabletwin.functions.values import to_number, from_number
from tabletwin.layout import AMOUNT, CSV_HEADER, LABEL, ROW_ID
from tabletwin.models.classifier import FraudClassifier
from tabletwin.models.mixed import generate_like
from tabletwin.operators.moments import summary_table, top_columns
from tabletwin.operators.pair import TablePair
from tabletwin.operators.profile import detect_types
from tabletwin.operators.quality import quality_scores
from tabletwin.operators.split import held_out_counts
from tabletwin.plans.inputs import AUTHORISATION_TYPES
from tabletwin.sources.csv_lines import ingest
from tabletwin.sources.csv_tables import may_have_line_breaks, read_csv_as_strings
from tabletwin.sources.folders import locate
from tabletwin.sources.labelled import ColumnRoles, load_table, write_titled_csv
from tabletwin.sources.outputs import write_table
from tabletwin.sources.payments import write_payment_csv
from tabletwin.sources.tables import create_literal_table, read_table

EXCELLENT, GOOD, ACCEPTABLE, POOR = RATINGS


@pytest.mark.parametrize(
    ("rate", "expected"),
    [
        (
            quality_tier,
            {(0.9,): EXCELLENT, (0.8,): GOOD, (0.7,): ACCEPTABLE, (0.6999,): POOR},
        ),
        (retention_tier, {(89.9999999,): EXCELLENT, (89.99,): GOOD, (70,): ACCEPTABLE}),
        (
            joint_status,
            {(0.85, 85): EXCELLENT, (0.99, 75): GOOD, (0.65, 120): ACCEPTABLE},
        ),
        (joint_status, {(0.64, 100): POOR, (None, 100): POOR, (0.99, None): POOR}),
    ],
)
def test_rating_lower_bounds_are_inclusive(spark, rate, expected):
    ratings = [
        rate(*(F.lit(value).cast("double") for value in case)) for case in expected
    ]
    assert list(spark.range(1).select(ratings).first()) == list(expected.values())


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({0: 997, 1: 3}, {0: 249, 1: 1}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({1: 5}, {1: 2}),
        ({}, {}),
    ],
)
def test_held_out_counts_use_largest_remainder_method(sizes, expected):
    assert held_out_counts(sizes) == expected


def test_keyed_random_numbers_are_independent_and_deterministic():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    draws = np.hstack(
        [
            draw_normal(keys, "first", 3),
            normal_quantile(draw_uniform(keys, "second", 2)),
        ]
    )
    np.testing.assert_allclose(np.cov(draws.T), np.eye(5), atol=0.03)
    np.testing.assert_array_equal(draw_normal(keys[7:9], "first", 3), draws[7:9, :3])
    np.testing.assert_allclose(
        normal_cdf(np.array([-9, 0, 1.959964])), [0, 0.5, 0.975], atol=1e-6
    )


@pytest.mark.parametrize("most", [1, 3, None])
def test_cells_near_returns_distance_lower_bound_for_unvisited_cells(most):
    rng = np.random.default_rng(2)
    targets, queries = rng.standard_t(3, (2, 400, 5))
    space = Space.fit(targets, np.ones(5), depth=4)
    query_indices, cells, lower_bounds = space.cells_near(
        queries, np.full(400, 0.8), most
    )
    target_cells = space.cell_of(targets)
    for i, query in enumerate(queries):
        skipped = targets[~np.isin(target_cells, cells[query_indices == i])]
        assert (
            np.linalg.norm(skipped - query, axis=1).min(initial=np.inf)
            >= lower_bounds[i]
        )
    assert most is not None or lower_bounds.min() >= 0.8


def test_timestamps_and_dates_round_trip_through_numbers(spark):
    dst_gap_timestamp = datetime.datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [(dst_gap_timestamp, datetime.date(1969, 12, 31), 7), (None, None, None)]
    df = create_literal_table(spark, rows, "moment timestamp_ntz, day date, count int")
    numeric_df = df.select(
        [to_number(f.name, f.dataType).alias(f.name) for f in df.schema]
    )
    assert numeric_df.first().day == -86_400e6
    assert (
        numeric_df.select(
            [from_number(f.name, f.dataType) for f in df.schema]
        ).collect()
        == rows
    )


def test_top_columns_falls_back_to_other_columns_and_preserves_tie_order(spark):
    names = ["wide", "v2", "v1", "v3", "amount"]
    rows = [(0, 1, 1, None, 5), (100, 2, 2, 9, 5)]
    df = create_literal_table(
        spark, rows, ", ".join(f"{name} double" for name in names)
    )
    selected = [
        row.column_name for row in sorted(top_columns(df, names, top_n=9).collect())
    ]
    assert selected == ["amount", "v2", "v1", "v3", "wide"]


def test_summary_excludes_columns_missing_from_one_table(spark):
    real_df = create_literal_table(
        spark, [(1, 5), (3, 6)], "amount double, time_s double"
    )
    (row,) = summary_table(
        TablePair(real_df, real_df.select("amount").limit(1)), real_df.columns
    ).collect()
    assert row == ("amount", 2.0, pytest.approx(2**0.5), 1.0, 3.0, 1.0, None, 1.0, 1.0)


def test_identical_tables_get_perfect_quality_scores_with_detected_types(
    spark, awkward
):
    real_df = read_table(spark, awkward.path, "real_auths").drop("memo")
    types = detect_types(real_df, ids=["auth_id"])
    assert types == {"auth_id": "id", **AUTHORISATION_TYPES}
    scores = quality_scores(TablePair(real_df, real_df), types).first()
    assert scores == (pytest.approx(1), pytest.approx(1), pytest.approx(1), EXCELLENT)


@pytest.mark.parametrize("columns", [["credit_limit"], ["entry_mode", "is_online"]])
def test_generate_like_supports_all_numeric_or_all_categorical_tables(
    spark, awkward, columns
):
    real_df = read_table(spark, awkward.path, "real_auths").select(columns)
    types = detect_types(real_df)
    synthetic_df = generate_like(real_df, types).drop("sample_no")
    assert (
        synthetic_df.dtypes == real_df.dtypes
        and synthetic_df.count() == real_df.count()
    )
    assert (
        quality_scores(TablePair(real_df, synthetic_df), types).first().shape_score
        > 0.9
    )


@pytest.mark.parametrize("label", [0, 1])
def test_classifier_trained_on_single_class_predicts_that_class(spark, awkward, label):
    real_df = read_table(spark, awkward.path, "real_txns")
    scored_df = FraudClassifier.fit(real_df.filter(F.col(LABEL) == label)).score(
        real_df
    )
    assert scored_df.select("predicted").distinct().collect() == [(label,)]


def test_rejected_lines_are_quarantined_with_text_and_reason(spark, tmp_path):
    # These lines are fabricated, and all but one are intentionally malformed.
    valid_line = "1," * 30 + "0"
    reasons = {
        "x" + valid_line: "bad_number",
        valid_line[:-1] + "3": "bad_label",
        valid_line[2:]: "field_count",
    }
    lines = [",".join(CSV_HEADER), valid_line, " ", *reasons]
    rows = [*((1, *line) for line in enumerate(lines, 1)), (2, 2, valid_line)]
    lines_df = create_literal_table(
        spark, rows, "file_id bigint, line_no bigint, line_text string"
    )
    for _ in range(2):
        ingested_df = ingest(
            lines_df, str(tmp_path / "table"), str(tmp_path / "quarantine")
        )
    assert [row.line_no for row in ingested_df.collect()] == [2]
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_text", "reason"
    )
    assert sorted(rejected_df.collect()) == sorted(
        {**reasons, valid_line: "no_header"}.items()
    )


def test_csv_output_preserves_full_double_precision(spark, tmp_path):
    numbers = [-0.0, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, 2e-3, 1e23]
    df = create_literal_table(
        spark, enumerate(numbers), f"{LABEL} int, {AMOUNT} double"
    )
    written = write_payment_csv(df, str(tmp_path / "out")).orderBy(LABEL).collect()
    assert [row.amount.hex() for row in written] == [number.hex() for number in numbers]


def test_csv_round_trip_preserves_mixed_types_and_exact_text(spark, tmp_path):
    timestamp = datetime.datetime(2024, 3, 10, 2, 30, 0, 1)
    date = datetime.date(1969, 12, 31)
    texts = ["", " padded ", "NA", 'a "note",\non two\\lines', None]
    rows = [
        (n, text, timestamp, date, n / 4, n % 2 == 0) for n, text in enumerate(texts)
    ]
    rows.append((9, "last", None, None, None, None))
    schema = "code bigint, note string, at timestamp_ntz, on date, share double, flag boolean"
    df = create_literal_table(spark, rows, schema)
    assert sorted(write_titled_csv(df, f"{tmp_path}/out").collect()) == rows
    loaded_df = load_table(
        spark, f"{tmp_path}/out", roles=ColumnRoles("flag")
    ).rows.drop(ROW_ID)
    assert loaded_df.dtypes == df.dtypes and sorted(loaded_df.collect()) == rows


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        ('"","a, ""b""",plain', False),
        ('"' + '""' * 50_000 + '",,', False),
        ('1,"two\nlines",3', True),
        ('1,"ends in ""\n"" and goes on",3', True),
        ('5" disk,"two\nlines",3" disk', True),
    ],
    ids=[
        "closed",
        "many quotes",
        "open",
        "escaped at the break",
        "even number of quotes",
    ],
)
def test_detects_multiline_csv_fields(spark, tmp_path, record, expected):
    (tmp_path / "in.csv").write_text(f'\ufeff"a",b,"c"\r\n{record}\r\n')
    assert may_have_line_breaks(spark, str(tmp_path / "in.csv")) == expected


@pytest.mark.parametrize("note", ['a, "b"', "two\nlines"])
def test_csv_file_is_split_across_tasks(spark, tmp_path, note):
    rows = [(number, note, number % 2) for number in range(2_000)]
    with open(tmp_path / "in.csv", "w", newline="") as file:
        csv.writer(file).writerows([("number", "note", "flag"), *rows])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 8_000)
    loaded_df = load_table(session, file.name, roles=ColumnRoles("flag")).rows
    assert sorted(loaded_df.drop(ROW_ID).collect()) == rows
    assert len(loaded_df.inputFiles()) > 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_csv_splits_preserve_record_boundaries_and_order(spark, tmp_path, line_end):
    long_text = "\n".join(["1,like a row,2"] * 200)
    parsed_by_raw = {
        '5" disk': '5" disk',
        '"ends in ""\n"" and\r\n\ngoes\ron"': 'ends in "\n" and\r\n\ngoes\ron',
        '"\n"': "\n",
        '""': "",
        "": None,
        f'"{long_text}"': long_text,
    }
    pairs = [(left, right) for left in parsed_by_raw for right in parsed_by_raw]
    records = ['\ufeff"left", right', "", *map(",".join, pairs)]
    (tmp_path / "in put.csv").write_bytes(line_end.join(records).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    df = read_csv_as_strings(
        session, str(tmp_path / "in put.csv"), has_line_breaks=True
    )
    rows = df.select("left", "right", F.spark_partition_id().alias("task")).collect()
    assert len({row.task for row in rows}) > 1
    assert [row[:2] for row in rows] == [
        (parsed_by_raw[left], parsed_by_raw[right]) for left, right in pairs
    ]


def test_multiline_csv_files_require_matching_headers(spark, tmp_path):
    for day in (1, 2):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}/in.csv").write_text('a,b\n"x\ny",z\n')
    df = read_csv_as_strings(spark, str(tmp_path), has_line_breaks=True)
    assert df.collect() == [("x\ny", "z", 1), ("x\ny", "z", 2)]
    (tmp_path / "day=2/in.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="other titles"):
        read_csv_as_strings(spark, str(tmp_path), has_line_breaks=True).collect()


def test_only_staged_copy_is_marked_delete_on_exit(spark, tmp_path):
    (tmp_path / "in.csv").write_text("Amount,Class\n1.5,0\n")
    (part_file,) = load_table(spark, str(tmp_path / "in.csv")).rows.inputFiles()
    file_system, source = locate(spark, str(tmp_path / "in.csv"))
    staged_dir = locate(spark, part_file)[1].getParent()
    delete_on_exit = [
        file_system.cancelDeleteOnExit(path)
        for path in (staged_dir, staged_dir.getParent(), source)
    ]
    assert delete_on_exit == [True, False, False]


@pytest.mark.parametrize(
    "write",
    [
        write_table,
        write_titled_csv,
        lambda df, path: FraudClassifier.fit(df).save(df.sparkSession, path),
    ],
    ids=["parquet", "csv", "classifier"],
)
def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path, write):
    notes_file = tmp_path / "work [2024]" / "notes.txt"
    notes_file.parent.mkdir()
    notes_file.write_text("keep")
    df = create_literal_table(spark, [(1.5, 0)], f"{AMOUNT} double, {LABEL} int")
    with pytest.raises(ValueError, match="files that no job wrote"):
        write(df, str(notes_file.parent))
    assert notes_file.read_text() == "keep"


def test_csv_input_accepts_quoted_fields_and_null_markers(spark, tmp_path):
    header = ",".join(f'"{name}"' for name in CSV_HEADER)
    (tmp_path / "in.csv").write_text(f'{header}\r\n1e2, n/a ,NULL,{"0," * 27}"1.0"\r\n')
    (row,) = load_table(spark, str(tmp_path / "in.csv")).rows.collect()
    assert (row.time_s, row.v1, row.v2, row.class_label) == (100, None, None, 1)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        # These files are fabricated and intentionally malformed.
        ("Time,Amount\n1,2\n", "needs a class"),
        (",".join(CSV_HEADER) + "\nsoon" + ",0" * 30, "Time is not a number: soon"),
        ("Time,Class\n1,0.5\n", "Class is not a whole number: 0.5"),
        ('note,Class\n"two\nlines",0,surplus\n', "MALFORMED"),
    ],
)
def test_load_table_raises_on_malformed_csv(spark, tmp_path, text, message):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        load_table(spark, str(tmp_path / "in.csv"))
