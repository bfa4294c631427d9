"""From raw documents to a training mix: filter, de-duplicate, decontaminate, mask secrets and mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, regardless of their names. See each operator's docstring
for how it handles nulls, empty text, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from paysieve.llm.decontamination import drop_contaminated
from paysieve.llm.frames import read_corpus, read_text_table, unique_column_name
from paysieve.llm.mixing import mix_sources
from paysieve.llm.near_duplicates import drop_near_duplicates
from paysieve.llm.quality_classifier import drop_low_quality
from paysieve.llm.queries import (
    train_quality_classifier,
    train_secret_scanner,
    assign_round_robin_weights,
)
from paysieve.llm.secret_scan import mask_secrets
from paysieve.runtime import create_session, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``docs`` and the labels in ``sf_dir``, then drop low-quality documents."""
    return drop_low_quality(docs, train_quality_classifier(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in ``text`` and update ``n_chars`` for rows whose length changes."""
    original_length_col = unique_column_name(docs, "before")
    masked_df = mask_secrets(
        docs.withColumn(original_length_col, length("text")), train_secret_scanner(docs)
    )
    if "n_chars" in docs.columns:
        changed = length("text") != col(original_length_col)
        masked_df = masked_df.withColumn(
            "n_chars", when(changed, length("text")).otherwise(col("n_chars"))
        )
    return masked_df.drop(original_length_col)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources 5:2:1 into shuffled shards, one row per sample with ``epoch``, ``shard`` and ``position``."""
    return mix_sources(docs, assign_round_robin_weights(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is written as Parquet under ``output_dir`` and read back for the next stage.
    ``output_dir`` defaults to a new directory in ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_df = stage(spark, docs, sf_dir)
        path = f"{output_dir}/{stage_number}-{name}"
        stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(create_session("corpus_pipeline"), arguments.data_dir, arguments.output_dir)
