"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into just ``d // 2 + 1`` segments, at least one segment
differs by at most one bit. Each segment is indexed once per bit, with that bit as a wildcard, so candidate pairs are
found by an equi-join on long keys and then verified. If ``d`` is even, the last segment needs no wildcards: it must
match exactly when every other segment differs by two bits.

Fingerprints are deduplicated before the join. When many distinct fingerprints share a segment, their bucket is not
self-joined but split recursively on the remaining bits until every bucket is small. Splitting loses no matches.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
)
from xxhash import xxh64_intdigest

from roadbook.llm.corpus import nested_literal, identity, pack_documents, text_or_empty
from roadbook.operators.components import connected_components
from roadbook.operators.lookup import lookup_join
from roadbook.workspace import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest ``doc_id`` in
    the connected component, and is null only if all its ids are null. Texts that are null or have no words get
    fingerprint 0 and are matched as usual. Duplicate rows each produce an output row. Other columns are ignored.
    """
    return _with_group_representatives(docs, shingle_words, max_distance).select(
        "identity.doc_id",
        "fingerprint",
        coalesce("keeper", "identity")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by `find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls sorted last. A hash of the text breaks ties between
    different texts with the same id, and duplicate rows are reduced to one copy.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance).where(
        isnotnull("keeper")
    )
    identity_counts = materialize(
        grouped.groupBy(
            "identity", (col("identity") == col("keeper")).alias("stays")
        ).count()
    )
    is_duplicated = col("count") > 1
    packed_docs = pack_documents(docs, identity())
    unique_docs = lookup_join(
        packed_docs,
        identity_counts.where(~col("stays") | is_duplicated).select("identity"),
        ["identity"],
        "anti",
    )
    duplicated_docs = lookup_join(
        packed_docs,
        identity_counts.where(col("stays") & is_duplicated).select("identity"),
        ["identity"],
        "semi",
    )
    return unique_docs.union(duplicated_docs.dropDuplicates(["identity"])).select(
        "document.*"
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the text's SimHash as a ``bigint``: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with too few words forms one shingle.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Return the pairs ``a`` < ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    A few pairs may be duplicated. A bucket is split further when more than ``max_bucket_size`` fingerprints share its
    segment; this threshold does not affect which pairs are found.
    """
    members = fingerprints.select("fingerprint", lit(0).alias("variant"))
    variants_to_split = {
        0: _BucketVariant(equal=0, unequal=0, open_bits=list(range(64)))
    }
    pairs = []
    while variants_to_split:
        level = _SplitLevel(variants_to_split, max_distance)
        segments = level.segments_of(members)
        bucket_sizes = (
            segments.where("divisible = 1")
            .groupBy("segment", _masked_fingerprint().alias("fingerprint"))
            .count()
        )
        oversized_buckets = materialize(
            level.signatures_of(
                bucket_sizes.where(col("count") > max_bucket_size)
            ).drop("fingerprint")
        )
        variants_to_split = {
            row.variant: level.variants[row.variant]
            for row in oversized_buckets.select("variant").distinct().collect()
        }

        signatures = level.signatures_of(segments)
        if variants_to_split:
            join_keys = ["signature", "variant"]
            spread_by = ["fingerprint"]
            members = materialize(
                lookup_join(signatures, oversized_buckets, join_keys, "semi", spread_by)
            )
            signatures = lookup_join(
                signatures, oversized_buckets, join_keys, "anti", spread_by
            )
        pairs.append(level.verified_pairs(signatures))
    return reduce(DataFrame.union, pairs)


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``identity``, ``fingerprint`` and ``keeper`` (the group's smallest identity, or null for a singleton)."""
    fingerprints = materialize(
        docs.select(
            identity(), fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(
        find_hamming_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")

    linked = lookup_join(
        distinct_fingerprints, components, ["fingerprint"], "left"
    ).where(isnotnull("component") | (col("n") > 1))
    linked = linked.withColumn("component", coalesce("component", "fingerprint"))
    representatives = linked.groupBy("component").agg(F.min("first").alias("keeper"))
    representative_lookup = lookup_join(
        linked, representatives, ["component"], spread_by=["fingerprint"]
    ).select("fingerprint", "keeper")
    return lookup_join(
        fingerprints,
        representative_lookup,
        ["fingerprint"],
        "left",
        spread_by=["identity"],
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while (chunk := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")).size:
        n_set = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * n_set.astype(np.int64) - chunk.size
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


class _BucketVariant(NamedTuple):
    """Bitmasks defining a bucket type, whose pairs match on all ``equal`` bits and differ on all ``unequal`` bits."""

    equal: int
    unequal: int
    open_bits: list[int]


class _SplitLevel:
    """One level of bucket splitting: the segments of the parent variants, and the variants of those segments."""

    def __init__(self, variants_to_split: dict[int, _BucketVariant], max_distance: int):
        self.variants: list[_BucketVariant] = []
        self._max_distance = max_distance
        self._segments_by_parent: list[list[dict]] = [
            [] for _ in range(max(variants_to_split) + 1)
        ]
        self._variants_by_segment: list[list[dict]] = []
        for parent_id, parent in variants_to_split.items():
            remaining_distance = max_distance - parent.unequal.bit_count()
            n_segments = min(
                max(remaining_distance // 2 + 1, 2), remaining_distance + 1
            )
            for index, bits in enumerate(np.array_split(parent.open_bits, n_segments)):
                segment = self._add_segment(
                    parent,
                    bits.tolist(),
                    has_wildcards=index <= remaining_distance - n_segments,
                )
                self._segments_by_parent[parent_id].append(segment)

    def _add_segment(
        self, parent: _BucketVariant, bits: list[int], has_wildcards: bool
    ) -> dict:
        segment_mask = parent.equal | _build_bitmask(bits)
        remaining_bits = [bit for bit in parent.open_bits if bit not in bits]
        wildcards = [1 << bit for bit in bits] if has_wildcards else [0]
        segment_variants = []
        for wildcard in wildcards:
            # Pairs with an identical segment match under every wildcard, so only the first variant emits them.
            unequal = parent.unequal | (wildcard if segment_variants else 0)
            segment_variants.append(
                {"variant": len(self.variants), "mask": segment_mask & ~wildcard}
            )
            self.variants.append(
                _BucketVariant(segment_mask & ~wildcard, unequal, remaining_bits)
            )
        self._variants_by_segment.append(segment_variants)
        is_splittable = int(len(remaining_bits) > self._max_distance)
        return {
            "segment": len(self._variants_by_segment) - 1,
            "mask": segment_mask,
            "divisible": is_splittable,
        }

    def segments_of(self, members: DataFrame) -> DataFrame:
        """Explode each bucket member into one row per segment of its variant."""
        return members.select(
            "fingerprint",
            inline(nested_literal(self._segments_by_parent)[col("variant")]),
        )

    def signatures_of(self, segments: DataFrame) -> DataFrame:
        """Explode each segment into one row per variant, with the masked fingerprint as ``signature``."""
        variants = segments.select(
            "fingerprint",
            inline(nested_literal(self._variants_by_segment)[col("segment")]),
        )
        return variants.select(
            _masked_fingerprint().alias("signature"), "variant", "fingerprint"
        )

    def verified_pairs(self, signatures: DataFrame) -> DataFrame:
        """Self-join on signature and variant, keeping pairs that satisfy the distance limit and ``unequal`` mask."""
        left, right = (
            signatures.withColumnRenamed("fingerprint", name) for name in "ab"
        )
        differing_bits = col("a").bitwiseXOR(col("b"))
        unequal = nested_literal([variant.unequal for variant in self.variants])[
            col("variant")
        ]
        is_match = (bit_count(differing_bits) <= self._max_distance) & (
            differing_bits.bitwiseAND(unequal) == unequal
        )
        return (
            left.join(right, ["signature", "variant"])
            .where((col("a") < col("b")) & is_match)
            .select("a", "b")
        )


def _build_bitmask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _masked_fingerprint() -> Column:
    return col("fingerprint").bitwiseAND(col("mask"))
