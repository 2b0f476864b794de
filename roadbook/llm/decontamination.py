"""Detect benchmark contamination in training text by winnowing, using only DataFrame functions.

Winnowing keeps the minimum of every ``w`` consecutive k-gram hashes as a fingerprint (Schleimer, Wilkerson and Aiken,
2003), so any shared passage of ``w + k - 1`` words yields a shared fingerprint. Corpus fingerprints are joined to
benchmark fingerprints, each match is expanded to the word windows that selected it, and these candidates are verified
against the benchmark windows word for word. The result is exact, and only the text around matches is shuffled.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadbook.llm.corpus import ascii_lower, identity, pack_documents, text_or_empty
from roadbook.operators.lookup import lookup_join
from roadbook.workspace import materialize

# List each separator: Java regexes use one lookup table for listed characters but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Benchmark fingerprints are packed into a bitmap of at most 2 ** 21 rows, so they can always be broadcast.
_ROW_BITS = 21
# Longer windows are located by their prefix: above this threshold, the JVM stops compiling the code for `winnow`.
_MAX_GUARANTEE_THRESHOLD = 13


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans`` and ``item_ids`` for each row of ``docs`` (``doc_id``, ``text``).

    A window is ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole item if
    it is shorter. ``spans`` are the maximal ranges covered by matching windows, as word offsets ``start`` and ``end``
    (exclusive). ``item_ids`` are the sorted ids of the matching items. Both arrays are empty for clean documents.

    Null text is treated as empty. Items with a null id produce spans but are not listed, and duplicate items are listed
    once. Duplicate documents and documents with a null id each get their own row. Other columns are ignored.
    """
    n_words = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
    word_counts = docs.select(identity(), n_words.alias("n_words"))
    joined = lookup_join(
        word_counts,
        _find_contaminated_spans(docs, benchmark, window_words),
        ["identity"],
        "left",
    )
    array_cols = (coalesce(name, array()).alias(name) for name in ("spans", "item_ids"))
    return joined.select("identity.doc_id", "n_words", *array_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` in which `find_contamination` finds no span, keeping all columns and duplicates."""
    contaminated = _find_contaminated_spans(docs, benchmark, window_words).select(
        "identity"
    )
    return lookup_join(
        pack_documents(docs, identity()), contaminated, ["identity"], "anti"
    ).select("document.*")


def winnow(texts: DataFrame, guarantee_threshold: int) -> DataFrame:
    """Return one row per ``fingerprint`` of the ``words`` array.

    Every window of ``guarantee_threshold`` words contains a fingerprint. ``first`` and ``last`` are the word offsets
    of the first and last window that selected it. Ties go to the rightmost hash, so a window's fingerprint depends
    only on its own words.
    """
    kgram_words = (guarantee_threshold + 1) // 2
    window_size = guarantee_threshold - kgram_words + 1
    position = col("place")
    fingerprint = col("fingerprint")

    def kgram_hash(offset: int) -> Column:
        word_hashes = (col(f"hash_{offset + j}") for j in range(kgram_words))
        return reduce(
            lambda acc, word_hash: shiftleft(acc, 1).bitwiseXOR(word_hash), word_hashes
        )

    # Spark interprets lambdas, so this one only hashes each word once. The k-gram hashes are built in generated code.
    hashed = texts.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    # Use posexplode_outer: with posexplode, Spark infers a filter that computes the hashes a second time.
    exploded = hashed.select("*", posexplode_outer("hashes").alias("place", "hash_0"))
    nearby_hashes = {
        f"hash_{offset}": get("hashes", position + offset)
        for offset in range(1 - window_size, guarantee_threshold)
        if offset
    }
    kgrams = exploded.withColumns(nearby_hashes).withColumn(
        "fingerprint", kgram_hash(0)
    )

    left_extent = right_extent = lit(window_size - 1)
    for offset in range(window_size - 1, 0, -1):
        left_extent = when(kgram_hash(-offset) >= fingerprint, left_extent).otherwise(
            offset - 1
        )
        right_extent = when(kgram_hash(offset) > fingerprint, right_extent).otherwise(
            offset - 1
        )
    window_ranges = kgrams.withColumns(
        {
            "first": position - left_extent,
            "last": position + right_extent - (window_size - 1),
        }
    )
    is_selected = fingerprint.isNotNull() & (col("first") <= col("last"))
    # Avoid a filter: it would be pushed below the nearby hashes and re-fetch them for every k-gram that uses them.
    return window_ranges.select(
        *texts.columns,
        inline(when(is_selected, array(struct(fingerprint, "first", "last")))),
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``identity``, ``spans`` and ``item_ids`` for each contaminated document."""
    texts = docs.select(identity(), _extract_words())
    items = benchmark.select("item_id", _extract_words())
    items = materialize(
        items.withColumn("length", least(size("words"), lit(window_words)))
    ).where("length > 0")
    lengths = sorted(
        row.length for row in items.select("length").distinct().collect()
    ) or [window_words]

    # Short items need denser fingerprints. Lengths within a factor of two share one scan of the corpus.
    length_groups = groupby(
        lengths, key=lambda n: n if n == window_words else 2 ** (n.bit_length() - 1)
    )
    candidate_dfs = (
        _find_candidate_windows(
            texts, items, min(min_length, _MAX_GUARANTEE_THRESHOLD), list(group)
        )
        for min_length, group in length_groups
    )
    candidates = reduce(DataFrame.union, candidate_dfs)
    benchmark_windows = (
        _explode_windows(items, size("words") - col("length"))
        .select("passage", "item_id")
        .distinct()
    )
    matches = lookup_join(
        candidates, benchmark_windows, ["passage"], spread_by=["identity"]
    )

    by_document = matches.groupBy("identity").agg(
        collect_set(struct("start", "length")).alias("windows"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    covered_positions = transform(
        "windows",
        lambda window: sequence(window.start, window.start + window.length - 1),
    )
    with_positions = by_document.withColumn(
        "hit", sort_array(array_distinct(flatten(covered_positions)))
    )
    starts = F.filter(
        "hit", lambda position, i: ~get("hit", i - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        "hit", lambda position, i: ~get("hit", i + 1).eqNullSafe(position + 1)
    )
    spans = zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )
    return with_positions.select("identity", spans.alias("spans"), "item_ids")


def _find_candidate_windows(
    texts: DataFrame, items: DataFrame, guarantee_threshold: int, lengths: list[int]
) -> DataFrame:
    """Return corpus windows of the given ``lengths`` whose fingerprint matches an item with one of those lengths."""
    bitmap_row = shiftrightunsigned("fingerprint", 6).bitwiseAND(2**_ROW_BITS - 1)
    bit_mask = expr("shiftleft(1L, int(fingerprint & 63))")
    item_fingerprints = winnow(
        items.where(col("length").isin(lengths)), guarantee_threshold
    )
    bitmap = item_fingerprints.groupBy(bitmap_row.alias("row")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_in_bitmap = (bitmap_row == col("row")) & (col("bits").bitwiseAND(bit_mask) != 0)
    matches = winnow(texts, guarantee_threshold).join(
        broadcast(bitmap), is_in_bitmap, "semi"
    )

    max_offset = col("last") - col("first")
    contexts = matches.withColumn(
        "words", F.slice("words", col("first") + 1, max_offset + max(lengths))
    )
    with_lengths = contexts.withColumn("length", explode(lit(lengths))).where(
        col("length") <= size("words")
    )
    windows = _explode_windows(
        with_lengths, least(max_offset, size("words") - col("length"))
    )
    return windows.select(
        "identity", (col("first") + col("offset")).alias("start"), "length", "passage"
    )


def _explode_windows(df: DataFrame, max_offset: Column) -> DataFrame:
    """Return one row per ``offset`` from 0 to ``max_offset``, with the ``length`` words from there as ``passage``."""
    passage = array_join(F.slice("words", col("offset") + 1, col("length")), " ")
    return df.withColumn("offset", explode(sequence(lit(0), max_offset))).withColumn(
        "passage", passage
    )


def _extract_words() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0
    ).alias("words")
