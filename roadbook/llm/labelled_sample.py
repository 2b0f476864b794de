"""Draw a bounded sample of labelled texts and train dictionaries from its word counts.

Each text has a ``draw`` (its hash), a ``fold`` and a ``toxic`` label. Every count is an array with one element per
training split: first the cross-validation splits that each hold out one fold, then the full sample.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    isnotnull,
    octet_length,
    size,
    sort_array,
    split,
    substring,
    when,
    zip_with,
)

from roadbook.llm.dictionaries import (
    MIN_CONTRAST,
    MIN_STEM_BYTES,
    DictionaryPair,
    train_on_stems,
    train_on_words,
    words_of,
)
from roadbook.operators.sizing import hash_sample
from roadbook.workspace import materialize

FOLDS = 4

_STEM_LENGTHS = range(2, 9)


def draw_sample(labelled: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample distinct texts from each class by hash, skipping any that exceed the class's remaining byte budget."""
    sizes = labelled.groupBy("draw").agg(
        F.max("toxic").alias("toxic"), F.max(octet_length("text")).alias("size")
    )
    sizes, selected_rows = materialize(sizes), []
    for label, n_texts in sizes.groupBy("toxic").count().collect():
        remaining_bytes = max_bytes
        candidates = hash_sample(
            sizes.where(col("toxic") == label), ["draw"], 2 * max_rows / n_texts
        )
        for row in candidates.orderBy("draw").limit(max_rows).toArrow().to_pylist():
            if row["size"] <= remaining_bytes:
                remaining_bytes -= row["size"]
                selected_rows.append(row)
    keys = pa.Table.from_pylist(
        selected_rows, pa.schema({"draw": pa.int64(), "toxic": pa.int32()})
    )
    texts = labelled.join(
        broadcast(labelled.sparkSession.createDataFrame(keys)),
        ["draw", "toxic"],
        "semi",
    )
    return texts.dropDuplicates(["draw"])


def train_dictionaries(
    sample: DataFrame,
) -> list[tuple[DictionaryPair, DictionaryPair]]:
    """Train the word and stem dictionary pairs for each training split."""
    word_counts = materialize(_count_words(sample))
    words = (
        word_counts.where(col("toxic")[FOLDS] + col("ordinary")[FOLDS] > 1)
        .drop("toxic")
        .toArrow()
    )
    stems = _count_stems(word_counts).toArrow()
    return [_train_fold(words, stems, held_out) for held_out in range(FOLDS + 1)]


def _count_words(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``ordinary`` texts containing each ``word``, and collect the toxic hashes as ``draws``.

    ``draws`` is null for words that cannot be discriminative in any training split.
    """

    @arrow_udf("string")
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([" ".join(set(words_of(text.as_py()))) for text in texts])

    is_toxic = col("toxic") == 1
    fold = col("fold")
    words = sample.select(
        "toxic",
        "draw",
        "fold",
        explode(split(extract_distinct_words("text"), " ")).alias("word"),
    )
    word_counts = words.groupBy("word").agg(
        _counts_per_training_split(
            lambda held_out: count_if(is_toxic & (fold != held_out))
        ).alias("toxic"),
        _counts_per_training_split(
            lambda held_out: count_if(~is_toxic & (fold != held_out))
        ).alias("ordinary"),
        sort_array(collect_list(when(is_toxic, col("draw")))).alias("draws"),
    )
    is_candidate = size("draws") >= MIN_CONTRAST * array_min("ordinary")
    return word_counts.where(col("word") != "").withColumn(
        "draws", when(is_candidate, col("draws"))
    )


def _count_stems(word_counts: DataFrame) -> DataFrame:
    """Count the distinct ``words`` starting with each ``stem``, and how many are toxic-leaning (``leaning``).

    Counting words instead of texts prevents near-duplicate texts from producing spurious stems. Only the empty stem
    and stems with mostly toxic-leaning words are returned.
    """
    toxic = col("toxic")
    ordinary = col("ordinary")
    total_toxic, total_ordinary = (
        total or 1
        for total in word_counts.agg(
            F.sum(toxic[FOLDS]), F.sum(ordinary[FOLDS])
        ).first()
    )
    min_odds = MIN_CONTRAST * total_toxic / total_ordinary

    stem = explode(
        array_distinct(array(*(substring("word", 1, n) for n in (0, *_STEM_LENGTHS))))
    )
    is_empty = col("stem") == ""
    prefixes = word_counts.withColumn("stem", stem).where(
        is_empty | (octet_length("stem") >= MIN_STEM_BYTES)
    )
    stem_counts = prefixes.groupBy("stem").agg(
        _counts_per_training_split(
            lambda held_out: count_if(toxic[held_out] > min_odds * ordinary[held_out])
        ).alias("leaning"),
        _counts_per_training_split(
            lambda held_out: count_if(toxic[held_out] + ordinary[held_out] > 0)
        ).alias("words"),
    )
    leaning_counts = zip_with(
        "leaning", "words", lambda n, n_words: when(is_empty | (2 * n > n_words + 1), n)
    )
    return stem_counts.withColumn("leaning", leaning_counts).where(
        exists("leaning", isnotnull)
    )


def _train_fold(
    words: pa.Table, stems: pa.Table, held_out: int
) -> tuple[DictionaryPair, DictionaryPair]:
    def get_split_counts(counts: pa.ChunkedArray) -> list[int | None]:
        return pc.list_element(counts, held_out).to_pylist()

    ordinary_counts = dict(
        zip(words["word"].to_pylist(), get_split_counts(words["ordinary"]))
    )
    candidate_cols = words.select(["word", "draws"]).drop_null().to_pydict().values()
    toxic_ids_by_word = {
        word: [text_hash for text_hash in hashes if text_hash % FOLDS != held_out]
        for word, hashes in zip(*candidate_cols)
    }
    stem_rows = zip(
        stems["stem"].to_pylist(),
        get_split_counts(stems["leaning"]),
        get_split_counts(stems["words"]),
    )
    stem_counts = {
        stem: (n_leaning, n_words)
        for stem, n_leaning, n_words in stem_rows
        if n_leaning
    }
    return train_on_words(toxic_ids_by_word, ordinary_counts), train_on_stems(
        stem_counts, ordinary_counts
    )


def _counts_per_training_split(count_fn: Callable[[int], Column]) -> Column:
    return array(*(count_fn(held_out).cast("int") for held_out in range(FOLDS + 1)))
