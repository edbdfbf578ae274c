"""Reports that run each corpus operator on a data directory's full tables, one row per document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.llm import quality_classifier, quality_rules, secret_scan
from tabletwin.llm.decontamination import compute_benchmark_overlap
from tabletwin.llm.licence_templates import PHRASES
from tabletwin.llm.licences import LicenceIndex
from tabletwin.llm.mixing import assign_cyclic_weights, plan_mix
from tabletwin.llm.pii import PiiDetector
from tabletwin.llm.pii_candidates import CERTAIN_KINDS
from tabletwin.llm.pii_examples import generate_synthetic_examples
from tabletwin.llm.simhash import find_near_duplicate_groups
from tabletwin.llm.tables import is_held_out, read_corpus_table, training_labels
from tabletwin.sources.folders import checkpoint


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus.

    Sources are weighted 1, 2, 3, 1, ... in alphabetical order and repeated at most three times.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and digest of known-format secrets, plus all secret spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = secret_scan.RandomnessModel.fit(secret_scan.build_labelled_tokens(docs))
    kinds = [fmt.kind for fmt in secret_scan.FORMATS]
    known_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return _build_span_report(secret_scan.scan_secrets(docs, model), known_spans, kinds)


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fixed licence phrase positions, matched labels and highest score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    phrases = F.filter("matches", lambda match: match["template"] < len(PHRASES))
    scanned = LicenceIndex.fit(docs).scan(docs)
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and digest of unambiguous PII, plus all PII spans."""
    detector = PiiDetector.fit(generate_synthetic_examples(spark))
    findings = detector.find(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(
        findings, F.filter("spans", lambda span: span["is_certain"]), CERTAIN_KINDS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of high quality, training on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_stats = checkpoint(
        docs.select("doc_id", quality_classifier.document_statistics())
    )
    model = quality_classifier.QualityClassifier.fit(
        doc_stats, training_labels(spark, data_dir)
    )
    scored = doc_stats.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(F.col("statistics")).alias("score"),
    )
    is_high_quality = F.col("score") >= quality_classifier.THRESHOLD
    return scored.withColumn("predicted", is_high_quality.cast("int"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, a flag for short or repetitive text, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > quality_rules.MAX_REPEAT_PERCENT * n_words
    )
    base_failed = (n_words < quality_rules.MIN_WORDS) | is_repetitive
    results = quality_rules.RuleCascade.fit(docs).apply(docs, counts)
    return results.select("doc_id", *counts, base_failed.alias("base_failed"), "kept")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and with which items."""
    overlap = compute_benchmark_overlap(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    items = F.sort_array(F.col("item_ids").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of `base_spans`, plus all `spans` serialised as text."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return findings.select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
