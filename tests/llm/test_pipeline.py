import pyarrow.parquet as pq

import corpus_pipeline
from tabletwin.llm.tables import SCHEMAS
from tabletwin.sources.tables import create_literal_table, table_path
from tests.llm.made_up import EDGE_CASE_ROWS, make_junk_text, prose

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def run_stages(spark, tmp_path, rows, labels, benchmark_items) -> list[list[dict]]:
    docs = [
        (doc_id, text, None, source, len(text or "")) for doc_id, text, source in rows
    ]
    for name, table_rows in (
        ("documents", docs),
        ("labels", labels),
        ("benchmark", benchmark_items),
    ):
        create_literal_table(spark, table_rows, SCHEMAS[name]).write.parquet(
            table_path(str(tmp_path), name)
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stages = [
        pq.read_table(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert [stage.column_names for stage in stages] == [COLUMNS] * 4 + [
        [*COLUMNS, "copy_no"]
    ]
    assert result_df.count() == stages[-1].num_rows
    return [stage.to_pylist() for stage in stages]


def test_each_stage_handles_its_target_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {n: prose(n, 80 + 5 * n) for n in range(120)}
    spam = {n: make_junk_text(n) for n in range(200, 240)}
    duplicates = {300: clean[0], 301: clean[119] + "again"}
    contaminated = {400: f"{prose(400)} {prose(401, 20)}"}
    # The email address is synthetic test data.
    with_pii = {500: f"{prose(500)} jo@example.org {prose(501)}"}
    texts = clean | spam | duplicates | contaminated | with_pii
    rows = [
        (doc_id, text, f"s{doc_id % 4}") for doc_id, text in texts.items()
    ] + EDGE_CASE_ROWS
    labels = [(doc_id, int(doc_id in clean), 0) for doc_id in clean | spam]

    *intermediate_stages, mixed = run_stages(
        spark, tmp_path, rows, labels, [(1, prose(401, 20))]
    )
    quality_filtered, deduplicated, decontaminated, redacted = (
        {row["doc_id"]: row["text"] for row in stage if row["doc_id"] in texts}
        for stage in intermediate_stages
    )
    assert quality_filtered == clean | duplicates | contaminated | with_pii
    assert deduplicated == clean | contaminated | with_pii
    assert decontaminated == clean | with_pii
    assert redacted == clean | {500: with_pii[500].replace("jo@example.org", "[EMAIL]")}
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    assert {row["text"] for row in mixed} <= {
        row["text"] for row in intermediate_stages[-1]
    }
    assert {row["copy_no"] for row in mixed} <= {1, 2, 3}


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert run_stages(spark, tmp_path, [], [], []) == [[]] * 5
