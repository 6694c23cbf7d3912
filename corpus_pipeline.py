"""Turns a raw document table into packed training sequences, one durable stage after the other."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohort_analytics.llm.common import checkpoint_folder
from cohort_analytics.llm.decontamination import drop_contaminated, overlap_with
from cohort_analytics.llm.packing import CAPACITY, END_OF_DOCUMENT, pack_documents
from cohort_analytics.llm.secret_scan import mask_secrets
from cohort_analytics.llm.simhash import keep_one_of_each
from cohort_analytics.llm.tokens import vocabulary_path
from cohort_analytics.llm.toxicity import drop_toxic, learn_toxicity, learning_fold

#: Shorter benchmark items are everyday phrases.
FEWEST_BENCHMARK_WORDS = 8


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier, taught by the folder's labels, finds toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(learning_fold("doc_id"))
    return drop_toxic(docs, "text", learn_toxicity(docs, labels, "doc_id", "text", "toxic"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return keep_one_of_each(docs, "doc_id", "text")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the folder's benchmark. Items of few words, which any text may hold, don't count."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return drop_contaminated(docs, "text", overlap_with(benchmark, "item_id", "text", shortest=FEWEST_BENCHMARK_WORDS))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces the secrets in texts by a mask. All documents stay."""
    return mask_secrets(docs, "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the documents' tokens in training sequences: a sequence is its rows' ids in the order of their offsets."""
    return pack_documents(docs, "doc_id", "text", vocabulary_path(), END_OF_DOCUMENT, CAPACITY, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents. Each stage's table is written to the shared checkpoint folder."""
    target = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return STAGES[-1][1](spark, docs, folder)
