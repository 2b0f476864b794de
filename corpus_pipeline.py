"""Corpus pipeline: toxicity filtering, near-deduplication, benchmark decontamination, source mixing and sharding.

Each stage reads the full output of the previous stage and writes Parquet to shared storage before the next starts.
All stages preserve every document column. See each operator for how it handles nulls, ties and duplicate rows.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadbook.llm.corpus import read_corpus
from roadbook.llm.decontamination import drop_contaminated
from roadbook.llm.mixing import Mixture, mix_sources
from roadbook.llm.queries import SHARD_LAYOUT, train_toxicity_with_holdout
from roadbook.llm.sharding import assign_shards
from roadbook.llm.simhash import drop_near_duplicates
from roadbook.llm.toxicity import drop_toxic
from roadbook.workspace import glob_paths, new_run_path

# Upsampling would reintroduce duplicates, so downsample the large sources instead, dropping 20% of all tokens.
MIXTURE = Mixture(budget=0.8, max_epochs=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(
        docs, train_toxicity_with_holdout(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance at most 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance token counts across sources, within the limits of `MIXTURE`."""
    return mix_sources(docs, MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and a position within that shard (``slot``)."""
    return assign_shards(docs, SHARD_LAYOUT)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory and return the final stage's output."""
    return run_in_work_dir(spark, sf_dir, new_run_path(spark, "corpus"))


def run_in_work_dir(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run the pipeline in a work directory dedicated to this corpus, skipping stages already completed there.

    Each stage attempt writes to its own directory, so partial output from an interrupted run is never read or deleted.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if success_markers := glob_paths(spark, f"{work_dir}/{name}", "*/_SUCCESS"):
            output_path = success_markers[0].removesuffix("/_SUCCESS")
        else:
            output_path = f"{work_dir}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
