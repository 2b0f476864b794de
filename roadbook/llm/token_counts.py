"""Exact token statistics for a corpus, computed from its histogram of token counts.

The corpus is tokenized once. Suffix sums over the histogram then give the totals, any quantile, and the token count
after truncation to any context limit. A corpus of T tokens has at most sqrt(2 T) + 1 distinct document lengths.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from math import ceil
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    floor,
    greatest,
    lit,
    when,
    zeroifnull,
)

from roadbook.llm.corpus import text_or_empty
from roadbook.llm.running import with_exclusive_prefix_sums
from roadbook.workspace import materialize

# Byte-level BPE pre-tokenization pattern. Trailing whitespace is matched without backtracking.
_PRETOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# The last character of a whitespace run always starts a pre-token. Only Python treats 0x1C-0x1F as whitespace.
_PRETOKEN_START_PATTERN = re.compile(r"[^\S\x1c-\x1f][\S\x1c-\x1f]")
_CHUNK_CHARACTERS = 100_000
_LENGTHS_PER_BUCKET = 64


def default_vocabulary() -> str:
    """Return the path of the byte-level BPE rank file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def with_token_counts(docs: DataFrame, vocab_path: str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text``. Null and empty texts count as 0.

    ``vocab_path`` is a ``.tiktoken``, ``.json`` (tokenizers) or ``.model`` (SentencePiece) file that only needs to
    exist on the driver. No special tokens are added, and special token strings in the input are encoded as plain text.
    """
    path = Path(vocab_path)
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"the name of a vocabulary must end in one of {', '.join(_LOADERS)}"
        )
    loader = _LOADERS[path.suffix]
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = loader(vocab_broadcast.value)
        for texts in batches:
            yield pa.array([count_tokens(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty()))


def length_histogram(docs: DataFrame, vocab_path: str) -> DataFrame:
    """Return one row per document length ``n_tokens`` with its document count ``n_docs``, including duplicates.

    ``docs_at_least`` and ``tokens_at_least`` are cumulative sums over documents of this length or longer. With this
    length as the context limit, ``truncated_tokens`` is the number of tokens retained and ``share_at_most`` is the
    fraction of documents left untruncated. ``total_docs`` and ``total_tokens`` are the same in every row. Empty input
    produces no rows.
    """
    length = col("n_tokens")
    n_docs = col("n_docs")
    counts = materialize(
        with_token_counts(docs, vocab_path)
        .groupBy(length)
        .agg(count("*").alias("n_docs"))
    )
    totals = counts.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    total_docs, total_tokens = (lit(total).cast("bigint") for total in totals)

    bucket = -floor(length / _LENGTHS_PER_BUCKET)
    cumulative = with_exclusive_prefix_sums(
        counts,
        [],
        bucket,
        [length.desc()],
        longer_docs=n_docs,
        longer_tokens=length * n_docs,
    )
    longer_docs = col("longer_docs")
    longer_tokens = col("longer_tokens")
    return cumulative.select(
        length,
        n_docs,
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + length * n_docs).alias("tokens_at_least"),
        (total_tokens - longer_tokens + length * longer_docs).alias("truncated_tokens"),
        ((total_docs - longer_docs) / total_docs).alias("share_at_most"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> dict[float, int | None]:
    """Return the nearest-rank document length quantile for each probability. Values are None for an empty corpus."""
    total_docs = histogram.agg(F.max("total_docs")).first()[0] or 0
    docs_at_most = col("total_docs") - col("docs_at_least") + col("n_docs")
    quantiles = [
        F.min(
            when(docs_at_most >= ceil(Fraction(str(p)) * total_docs), col("n_tokens"))
        )
        for p in probabilities
    ]
    return dict(zip(probabilities, histogram.agg(array(*quantiles)).first()[0]))


def truncated_token_totals(
    histogram: DataFrame, limits: Sequence[int]
) -> dict[int, int]:
    """Return the total token count after truncating every document to each context limit."""
    # The excess over a limit peaks in the row whose cumulative sums cover exactly the documents exceeding that limit.
    excess_tokens = [
        F.max(col("tokens_at_least") - limit * col("docs_at_least")) for limit in limits
    ]
    totals = [
        zeroifnull(F.max("total_tokens") - greatest(excess, lit(0)))
        for excess in excess_tokens
    ]
    return dict(zip(limits, histogram.agg(array(*totals)).first()[0]))


def _load_tiktoken(content: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(chunk)) for chunk in _split_into_chunks(text)
    )


def _load_tokenizer(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split long text at pre-token boundaries to limit regex stack and memory usage without changing the tokens."""
    start = 0
    while boundary := _PRETOKEN_START_PATTERN.search(text, start + _CHUNK_CHARACTERS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer,
    ".model": _load_sentencepiece,
}
