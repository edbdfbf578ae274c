"""CLI jobs: outputs, error handling and resuming after an interruption."""

import pandas as pd
import pytest

from tabletwin.cli import main
from tabletwin.jobs import end_to_end
from tabletwin.layout import CSV_HEADER, PAYMENT_COLUMNS
from tabletwin.plans.disclosure_sql import RELEASE_VERDICTS
from tabletwin.sources.outputs import SUMMARY_HEADER

pytestmark = pytest.mark.usefixtures("spark")


def run(*command, **options):
    return main(
        [*command, "--quiet", *(f"--{name}={value}" for name, value in options.items())]
    )


def read_csv(folder, **options):
    return pd.concat(
        [pd.read_csv(part, **options) for part in sorted(folder.glob("*.csv"))]
    )


def file_names(folder):
    return sorted(folder.rglob("part-*"))


def write_export(table, path):
    """Write a CSV that mimics an external export: columns reversed, and NA for missing values."""
    renamed = table[list(PAYMENT_COLUMNS)].set_axis(CSV_HEADER, axis=1)
    renamed.iloc[:, ::-1].to_csv(path, index=False, na_rep="NA")
    return path


def test_train_reads_csv_and_sample_overwrites_output(awkward, tmp_path):
    real = awkward.table("real_txns")
    model = tmp_path / "model"
    output = tmp_path / "rows"
    source = write_export(real, tmp_path / "real.csv")
    reports = tmp_path / "reports"
    assert (
        run("train", real=source, model=model, output=output, reports=reports, rows=700)
        == 0
    )

    rows = read_csv(output)
    assert list(rows.columns) == list(CSV_HEADER) and len(rows) == 700
    assert read_csv(reports / "real_shape").values.tolist() == [[len(real), 31]]
    for name, labels in (
        ("real_classes", real.class_label),
        ("synthetic_classes", rows.Class),
    ):
        counts = read_csv(reports / name).set_index("class_label").n_rows
        assert counts.to_dict() == labels.value_counts().to_dict()
    types = read_csv(reports / "column_types").set_index("column_name").semantic_type
    assert list(types.index[types == "categorical"]) == ["class_label"]
    assert list(read_csv(reports / "synthetic_preview").v1) == list(rows.V1.head(5))

    assert run("sample", model=model, output=output, rows=40, label=1) == 0
    assert list(read_csv(output).Class) == [1] * 40
    assert (
        run("sample", "--min-amount=100", model=model, output=output, rows=40, label=1)
        == 0
    )
    assert read_csv(output).Amount.between(100, real.amount.max()).sum() == 40
    assert run("sample", "--min-amount=1e9", model=model, output=output, label=1) == 1
    assert run("sample", model=model, output=output, label=9) == 1


def test_visualize_skips_unplottable_columns_and_lists_outputs(
    awkward, tmp_path, caplog
):
    real = awkward.table("real_txns").assign(time_s=5.0, v7=lambda df: df.v7 * 1e13)
    synthetic = real.head(250).assign(class_label=0)
    stale_partition = tmp_path / "out" / "curves" / "column=v28"
    stale_partition.mkdir(parents=True)
    paths = {
        "real": write_export(real, tmp_path / "real.csv"),
        "output": tmp_path / "out",
    }
    assert (
        run(
            "visualize",
            synthetic=write_export(synthetic, tmp_path / "twin.csv"),
            **paths,
        )
        == 0
    )

    curves = {
        path.name: read_csv(path) for path in stale_partition.parent.glob("column=*")
    }
    assert {name: set(rows.plot_kind) for name, rows in curves.items()} == {
        "column=amount": {"kde"},
        "column=v7": {"histogram"},
        "column=v8": {"kde"},
        "column=v12": {"kde"},
    }
    assert "Skipping the real curve of time_s" in caplog.text
    gap = read_csv(paths["output"] / "fraud_rate_gap").gap_pct.item()
    assert gap == pytest.approx(100 * (real.class_label == 1).mean())
    summary = read_csv(paths["output"] / "summary_statistics", dtype=str)
    assert list(summary.columns) == list(SUMMARY_HEADER.values())
    means = real[["amount", "time_s", "class_label"]].mean()
    assert list(summary["Real Mean"]) == [f"{mean:.4f}" for mean in means]
    output_names = {
        path.rsplit("/", 1)[1] for path in read_csv(paths["output"] / "outputs").path
    }
    assert output_names >= {*curves, "class_comparison", "summary_statistics"}


def test_release_publishes_valid_rows_and_quarantines_rejected_rows(awkward, tmp_path):
    paths = {"real": awkward.file("real_txns"), "synthetic": awkward.file("synth_txns")}
    assert run("release", output=tmp_path, **paths) == 0
    expected = (
        awkward.sql(RELEASE_VERDICTS).to_pandas().verdict.value_counts().to_dict()
    )
    released = read_csv(tmp_path / "released")
    assert list(released.columns) == list(CSV_HEADER) and len(released) == expected.pop(
        "released"
    )
    assert (
        pd.read_parquet(tmp_path / "held_back").verdict.value_counts().to_dict()
        == expected
    )


def test_resumed_run_reruns_only_incomplete_or_stale_stages(
    awkward, tmp_path, monkeypatch
):
    options = {
        "real": awkward.file("real_txns"),
        "output": tmp_path,
        "rows": 600,
        "trees": 1,
    }
    original_visualize = end_to_end.visualize

    def fail_before_commit(*args):
        original_visualize(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "visualize", fail_before_commit)
        run("run", **options)
    stages = ("generator", "synthetic", "evaluation", "comparison")
    files_before = {name: file_names(tmp_path / name) for name in stages}

    assert run("run", **options) == 0
    changed = [
        name for name in stages if file_names(tmp_path / name) != files_before[name]
    ]
    assert changed == ["comparison"]
    assert read_csv(tmp_path / "summary").n_synthetic.item() == 600
    report_sizes = {
        path.name: len(read_csv(path)) for path in (tmp_path / "evaluation").iterdir()
    }
    assert report_sizes == {
        "assessment": 1,
        "quality": 1,
        "column_types": 31,
        "column_shapes": 31,
        "pair_trends": 465,
        "set_sizes": 3,
        "confusion_matrices": 8,
        "class_metrics": 10,
        "retention": 3,
    }

    # Regenerating the synthetic rows invalidates the downstream reports.
    assert run("run", stage="train", method="adversarial", epochs=1, **options) == 0
    rerun_stages = []
    for stage in ("evaluate", "visualize"):
        monkeypatch.setattr(
            end_to_end, stage, lambda *_, stage=stage: rerun_stages.append(stage)
        )
    assert run("run", **options) == 0
    assert rerun_stages == ["evaluate", "visualize"]


@pytest.mark.parametrize("method", ["copula", "adversarial"])
def test_jobs_infer_features_from_input_schema(awkward, tmp_path, method):
    subset = awkward.table("real_txns")[["v1", "v2", "issuer_id", "class_label"]]
    header = ["V40", "V2", "bank no.", "Class"]
    subset.set_axis(header, axis=1).to_csv(tmp_path / "in.csv", index_label="line")
    options = {"rows": 300, "trees": 1, "method": method, "epochs": 1, "ignore": "line"}
    assert run("run", real=tmp_path / "in.csv", output=tmp_path / "out", **options) == 0
    assert list(read_csv(tmp_path / "out" / "synthetic").columns) == header
    plotted = read_csv(tmp_path / "out" / "summary").plotted_columns.item()
    assert plotted in ("v2,v40,bank_no_", "v40,v2,bank_no_")


def test_run_preserves_all_columns_with_custom_target_and_strings(
    awkward, tmp_path, caplog
):
    real = awkward.table("real_auths")[
        ["amount", "entry_mode", "auth_ts", "credit_limit"]
    ]
    real = real.set_axis(["Balance", "Channel", "Time", "value"], axis=1)
    real["is_fraud"] = real.Channel.eq("web").map({True: "yes", False: "no"})
    real.to_csv(tmp_path / "in.csv", index=False)
    paths = {"real": tmp_path / "in.csv", "output": tmp_path / "out"}
    assert (
        run("run", target="fraud", **paths) == 1
        and "target column fraud" in caplog.text
    )
    assert (
        run("run", target="is_fraud", **paths) == 1 and "positive value" in caplog.text
    )

    assert (
        run("run", target="is_fraud", positive="yes", rows=900, trees=1, **paths) == 0
    )
    summary = read_csv(paths["output"] / "summary")
    model = paths["output"] / "generator"
    assert list(read_csv(paths["output"] / "synthetic").columns) == list(real.columns)
    assert summary.synthetic_f1.item() == 1 and summary.quality_score.item() > 0.9
    assert (
        run("sample", model=model, output=tmp_path / "more", rows=30, label="yes") == 0
    )
    assert read_csv(tmp_path / "more").Channel.tolist() == ["web"] * 30


def test_visualize_without_numeric_columns_skips_plots_but_compares_classes(
    awkward, tmp_path
):
    awkward.table("real_auths")[["entry_mode", "is_online"]].to_parquet(
        tmp_path / "in.parquet"
    )
    paths = dict.fromkeys(("real", "synthetic"), tmp_path / "in.parquet")
    assert run("visualize", target="is_online", output=tmp_path / "out", **paths) == 0
    assert read_csv(tmp_path / "out" / "plotted_columns").empty
    assert list(read_csv(tmp_path / "out" / "class_comparison").gap_pct) == [0, 0]


def test_missing_synthetic_column_fails_evaluate_but_not_visualize(
    awkward, tmp_path, caplog
):
    awkward.table("synth_txns").drop(columns="amount").to_parquet(
        tmp_path / "twin.parquet"
    )
    paths = {"real": awkward.file("real_txns"), "synthetic": tmp_path / "twin.parquet"}
    assert run("evaluate", **paths) == 1 and "lacks amount" in caplog.text
    assert run("visualize", output=tmp_path / "out", **paths) == 0
    assert "Skipping the synthetic curve of amount" in caplog.text
    summary = read_csv(tmp_path / "out" / "summary_statistics")
    assert list(summary.Column) == ["time_s", "class_label"]


def test_missing_upstream_stage_fails_with_clear_error(awkward, tmp_path, caplog):
    assert (
        run("run", real=awkward.file("real_txns"), output=tmp_path, stage="evaluate")
        == 1
    )
    assert "train first" in caplog.text


@pytest.mark.parametrize(
    ("command", "paths", "message"),
    [
        ("train", ["real", "model", "output"], "real table was not found"),
        ("retrain", ["real", "model"], "real table was not found"),
        ("evaluate", ["real", "synthetic"], "real table was not found"),
        ("visualize", ["real", "synthetic", "output"], "real table was not found"),
        ("sample", ["model", "output"], "no completely saved generator"),
    ],
)
def test_missing_input_fails_with_clear_error(
    command, paths, message, tmp_path, caplog
):
    assert run(command, **{name: tmp_path / name for name in paths}) == 1
    assert message in caplog.text


def test_train_rejects_table_without_labels(awkward, tmp_path, caplog):
    source = write_export(
        awkward.table("real_txns").assign(class_label=None), tmp_path / "in.csv"
    )
    assert (
        run("train", real=source, model=tmp_path / "model", output=tmp_path / "rows")
        == 1
    )
    assert "no labelled rows" in caplog.text


def test_output_does_not_overwrite_input(awkward, tmp_path, caplog):
    (tmp_path / "data").mkdir()
    source = write_export(awkward.table("real_txns"), tmp_path / "data" / "real.csv")
    assert (
        run(
            "train",
            real=source,
            model=tmp_path / "model",
            output=f"{tmp_path}/x/../data",
        )
        == 1
    )
    assert "would replace" in caplog.text and source.exists()


@pytest.mark.parametrize("output", ["notes", "notes/plan.txt"])
def test_output_does_not_overwrite_unrelated_files(awkward, tmp_path, caplog, output):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "plan.txt").write_text("keep me")
    paths = {"model": tmp_path / "model", "output": tmp_path / output}
    assert run("train", real=awkward.file("real_txns"), **paths) == 1
    assert "no job wrote" in caplog.text and (tmp_path / "notes" / "plan.txt").exists()


def test_restarted_stream_does_not_double_count(awkward, tmp_path):
    for _ in range(2):
        assert run("stream", "balance", tables=awkward.path, output=tmp_path) == 0
    n_with_event_time = awkward.table("real_txns").time_s.count()
    assert pd.read_parquet(tmp_path / "result").n_rows.sum() == n_with_event_time
