"""Queries that run each operator on its full table in a data directory, using the production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    transform,
)

from roadbook.llm.corpus import read_corpus, text_or_empty
from roadbook.llm.decontamination import find_contamination
from roadbook.llm.identifiers import KINDS
from roadbook.llm.mixing import plan_mixture
from roadbook.llm.neighbours import build_index, nearest_neighbours
from roadbook.llm.sanitisation import sanitise
from roadbook.llm.sharding import (
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    add_shard,
)
from roadbook.llm.simhash import find_near_duplicate_groups
from roadbook.llm.token_counts import default_vocabulary, length_histogram
from roadbook.llm.toxicity import ToxicityModel, train_toxicity
from roadbook.llm.warc import read_records, write_archives
from roadbook.workspace import new_run_path

SHARD_LAYOUT = build_uniform_layout(n_regions=3, racks_per_region=2, shards_per_rack=4)


def sanitised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with PII redacted, along with its identifier counts by kind and all redacted spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("text").alias("sanitised_text"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where(col("vec_id") % 50 == 0), k=5
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back via the index, and return each payload's size and digest."""
    archive_dir = new_run_path(spark, "warc")
    write_archives(
        read_corpus(spark, data_dir, "pages"),
        archive_dir,
        captured_at=datetime.now(UTC),
    )
    return read_records(spark, archive_dir).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document sampling order for a corpus-sized mixture with the sources rebalanced."""
    return plan_mixture(read_corpus(spark, data_dir, "documents"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document lengths in byte-level BPE tokens, with the retention at each context limit."""
    return length_histogram(
        read_corpus(spark, data_dir, "documents"), default_vocabulary()
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 24-shard manifest: each document's stored size, checksum, location, and shard after adding a 25th."""
    text = text_or_empty().cast("binary")
    size = (length(text).cast("bigint") + 8).alias("size")
    checksum = crc32(text).alias("text_crc32")
    entries = read_corpus(spark, data_dir, "documents").select(
        "doc_id", size, checksum, lit("key").alias("law")
    )
    shard_after_expansion = shard_for_key(col("doc_id"), add_shard(SHARD_LAYOUT))
    return assign_shards(entries, SHARD_LAYOUT).withColumn(
        "grown_shard", shard_after_expansion
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    docs = read_corpus(spark, data_dir, "documents")
    score = train_toxicity_with_holdout(
        docs, read_corpus(spark, data_dir, "labels")
    ).score(col("text"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def train_toxicity_with_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier, holding out about 20% of the labels for evaluation."""
    return train_toxicity(docs, labels.where(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
