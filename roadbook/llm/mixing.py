"""Mix sources by temperature sampling within a token budget.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 keeps the natural distribution
and 0 weights all sources equally. Bisection lowers the exponent until the weights reach a target entropy or the
smallest source hits the epoch limit. Each source then fills its quota from blocks of consecutive documents, which are
permuted differently in every epoch.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from roadbook.llm.corpus import identity, pack_documents, text_or_empty
from roadbook.llm.running import choose_bucket_bits, with_exclusive_prefix_sums
from roadbook.operators.lookup import lookup_join
from roadbook.workspace import materialize

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class Mixture:
    """Configuration for source mixing.

    ``budget`` is the output size as a multiple of the corpus token count. ``entropy_gain`` sets the target entropy,
    from 0 (natural distribution) to 1 (uniform weights). ``max_epochs`` caps the passes over any source, even if the
    target is then missed. A block holds a source's documents within a range of ``block_ids`` consecutive ids.
    """

    budget: float = 1.0
    entropy_gain: float = 0.75
    max_epochs: float = 4.0
    block_ids: int = 256
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive, and no more than max_epochs can fill"
            )
        if not 0 <= self.entropy_gain <= 1:
            raise ValueError("entropy_gain must be from 0 to 1")


def plan_mixture(
    docs: DataFrame, mixture: Mixture = Mixture(), tokens: Column | None = None
) -> DataFrame:
    """Return one row for each time a document in ``docs`` (``doc_id``, ``text``, ``source``) is sampled.

    The columns are ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (0-based), the source's ``weight``, ``exponent``
    and ``position``, a contiguous index that interleaves the sources evenly. Each source's token total is within half
    a document of its quota. ``tokens`` is a document's token count, by default its whitespace-separated word count.

    A null source is treated like any other. Null texts and counts mean zero tokens, and sources without tokens are not
    sampled. Rows with the same id, text and source are sampled together, as one document with their tokens summed.
    Null ids share a block, and other columns are ignored.
    """
    output_cols = (
        "identity.doc_id",
        "origin.source",
        "n_tokens",
        "epoch",
        "weight",
        "exponent",
        "position",
    )
    samples = materialize(_sample_documents(docs, mixture, tokens))
    bucket = floor(col("progress") * 2 ** choose_bucket_bits(docs.sparkSession))
    sort_cols = ["progress", "origin", "epoch", "identity"]
    return with_exclusive_prefix_sums(
        samples, [], bucket, sort_cols, position=lit(1)
    ).select(*output_cols)


def mix_sources(
    docs: DataFrame, mixture: Mixture = Mixture(), tokens: Column | None = None
) -> DataFrame:
    """Return each row of ``docs``, with all columns, as many times as `plan_mixture` samples it."""
    join_keys = ["identity", "origin"]
    sampled_docs = lookup_join(
        pack_documents(docs, identity(), _null_safe_source_key()),
        _sample_documents(docs, mixture, tokens).groupBy(*join_keys).count(),
        join_keys,
    )
    return sampled_docs.select("document", explode(sequence(lit(1), "count"))).select(
        "document.*"
    )


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, mixture: Mixture
) -> float:
    """Return the smallest exponent that exceeds neither the target entropy nor the epoch limit.

    ``n_sources[i]`` is the number of sources with ``sizes[i]`` tokens.
    """
    if len(sizes) < 2:
        return 1.0

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -n_sources @ (weights(exponent) * np.log2(weights(exponent)))

    target_entropy = entropy(1) + mixture.entropy_gain * (entropy(0) - entropy(1))
    token_budget = mixture.budget * (n_sources @ sizes)
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        if (
            entropy(mid) > target_entropy
            or (token_budget * weights(mid) / sizes).max() > mixture.max_epochs
        ):
            low = mid
        else:
            high = mid
    return high


def _sample_documents(
    docs: DataFrame, mixture: Mixture, tokens: Column | None
) -> DataFrame:
    """Return one row per sample, with ``progress``: the fraction of the source quota used at the document midpoint."""
    token_count = (
        regexp_count(text_or_empty(), lit(r"\S+"))
        if tokens is None
        else greatest(tokens, lit(0))
    )
    doc_sizes = materialize(
        docs.groupBy(identity(), _null_safe_source_key()).agg(
            F.sum(token_count).alias("n_tokens")
        )
    )
    with_quotas = lookup_join(
        doc_sizes,
        _compute_source_quotas(doc_sizes, mixture),
        ["origin"],
        spread_by=["identity"],
    )

    last_epoch = (ceil(col("quota") / col("size")) - 1).cast("int")
    block = floor(col("identity.doc_id") / mixture.block_ids)
    with_epochs = with_quotas.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    permuted = with_epochs.withColumn(
        "block_rank", xxhash64(lit(mixture.seed), "origin", "epoch", block)
    )
    bucket = shiftright("block_rank", 64 - choose_bucket_bits(docs.sparkSession))
    with_offsets = with_exclusive_prefix_sums(
        permuted,
        ["origin", "epoch"],
        bucket,
        ["block_rank", "identity"],
        ahead=col("n_tokens"),
    )

    tokens_used = col("epoch") * col("size") + col("ahead") + col("n_tokens") / 2
    return with_offsets.where(tokens_used <= col("quota")).withColumn(
        "progress", tokens_used / col("quota")
    )


def _compute_source_quotas(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``size``, ``exponent``, ``weight`` and ``quota`` for each source with a positive token quota."""
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("n_tokens").alias("size"))
        .where("size > 0")
    )
    # Safe to collect: any number of sources totalling T tokens has at most sqrt(2 T) distinct sizes.
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    distinct_sizes, n_sources = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = choose_exponent(distinct_sizes, n_sources, mixture)

    weight = F.pow("size", lit(exponent)) / float(n_sources @ distinct_sizes**exponent)
    quota = F.round(weight * float(mixture.budget * (n_sources @ distinct_sizes))).cast(
        "bigint"
    )
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    ).where("quota > 0")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")
