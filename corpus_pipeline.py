"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

    spark-submit --py-files tabletwin.zip --conf spark.checkpoint.dir=SHARED_FOLDER \\
        corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage reads the previous stage's full output and preserves its columns. Null text is treated
as empty, null ids and sources are passed through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.llm.decontamination import drop_contaminated
from tabletwin.llm.mixing import assign_cyclic_weights, mix_corpus
from tabletwin.llm.pii import PiiDetector
from tabletwin.llm.pii_examples import generate_synthetic_examples
from tabletwin.llm.quality_classifier import drop_low_quality
from tabletwin.llm.simhash import drop_near_duplicates
from tabletwin.llm.tables import read_corpus_table, training_labels
from tabletwin.session import start_session
from tabletwin.sources.folders import new_folder_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `data_dir`."""
    return drop_low_quality(docs, training_labels(spark, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the smallest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in `data_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` from the redacted text."""
    redacted_df = PiiDetector.fit(generate_synthetic_examples(spark)).redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match cyclic source weights (1, 2, 3, 1, ...) and add `copy_no`."""
    return mix_corpus(docs, assign_cyclic_weights(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply STAGES to the documents in `data_dir` and return the training mix.

    Each stage's output is written as Parquet to `folder/<stage name>` and read by the next stage.
    `folder` defaults to a new path in the shared folder. Existing output is never overwritten.
    """
    folder = folder or new_folder_path(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, data_dir)
        stage_df.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(start_session("corpus-pipeline"), arguments.data, arguments.output)
