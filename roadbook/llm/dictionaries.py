"""Train pairs of Zstandard dictionaries that classify text as toxic or ordinary by compressed size.

The built-in zstandard trainer selects frequent segments. Nearly all words in a toxic text are ordinary, so the two
dictionaries would differ only by noise. This module selects segments by class contrast instead: the toxic dictionary
learns the discriminative segments, and the ordinary one learns the similar words that would be false positives.

Segments are either whole words or stems. A stem is weaker evidence, but also matches inflections and compounds that
were never seen in training.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Minimum ratio of toxic to ordinary document frequency for a word to be discriminative.
MIN_CONTRAST = 4
# A shorter stem would fall below the minimum match length, even with its leading space.
MIN_STEM_BYTES = 5

_OTHER_SEPARATORS = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SEPARATORS_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
# Zstandard leaves very short inputs uncompressed and skips matching near the end. Compressible padding avoids both.
_TAIL_PADDING = "\0" * 24
_FILLER = "\1"
# With a space on each side, a word of this size reaches the minimum match length. Shorter words are padded to it.
_MIN_WORD_BYTES = 4
_WORD_PADDING = "\2"
_COMPRESSION_PARAMETERS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 6,
    "search_log": 5,
    "hash_log": 16,
    "chain_log": 16,
}
# Approximate batch size for scoring: large enough to amortise call overhead, small enough to keep memory use low.
_BATCH_BYTES = 2**17

_MIN_TEXTS = 2
_MAX_FALSE_POSITIVE_ROUNDS = 8
# Log-likelihood ratio (natural log): fewer than one in 100,000 stems reach this score by chance.
_MIN_STEM_SIGNIFICANCE = 12


class DictionaryPair(NamedTuple):
    """Ordinary and toxic dictionaries.

    Toxic text also contains ordinary words, so both include the ``shared`` words at the same offset from the end.
    """

    shared: bytes
    telling: bytes

    @property
    def ordinary(self) -> bytes:
        return self.shared + _FILLER.encode() * len(self.telling)

    @property
    def toxic(self) -> bytes:
        return self.shared + self.telling


def make_gain_scorer(
    pairs: Sequence[DictionaryPair], window_words: int
) -> Callable[[Iterable[bytes]], Iterator[np.ndarray]]:
    """Return a function that yields the compression gains of each text, as normalised by `spaced_words`.

    A gain is the number of bytes saved by the toxic dictionary, per pair and window. A window's gains depend only on
    its own words, so duplicate windows within a batch are compressed only once.
    """
    compressors = [
        (_create_compressor(pair.ordinary), _create_compressor(pair.toxic))
        for pair in pairs
    ]
    prefilter = _create_compressor(b"".join(pair.telling for pair in pairs))
    empty_window = f" {_TAIL_PADDING}".encode()
    baseline_savings = len(empty_window) - len(prefilter.compress(empty_window))

    def score_windows(windows: pa.Array) -> np.ndarray:
        contents = windows.to_numpy(zero_copy_only=False)
        # A pair's compressed sizes can only differ for windows that match a discriminative segment.
        has_match = (
            pc.binary_length(windows).to_numpy() - _sizes(prefilter, contents)
            > baseline_savings
        )
        matched = contents[has_match]
        gains = np.zeros((len(pairs), len(windows)), np.int64)
        gains[:, has_match] = [
            _sizes(ordinary, matched) - _sizes(toxic, matched)
            for ordinary, toxic in compressors
        ]
        return gains

    def score_texts(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        for batch in _batch_texts(texts):
            windows, n_windows = _split_into_windows(batch, window_words)
            encoded = windows.dictionary_encode()
            gains = score_windows(encoded.dictionary)[:, encoded.indices.to_numpy()]
            yield from np.split(gains, np.cumsum(n_windows)[:-1], axis=1)

    return score_texts


def spaced_words(text: str) -> bytes:
    """Return the case-folded text as UTF-8, with word separators replaced by spaces."""
    folded = (
        text.lower() if text.isascii() else _OTHER_SEPARATORS.sub(" ", text.casefold())
    )
    return folded.encode().translate(_ASCII_SEPARATORS_TO_SPACE).strip()


def words_of(text: str) -> list[str]:
    """Split a text into case-folded words, dropping separators."""
    return spaced_words(text).decode().split()


def train_on_words(
    toxic_ids_by_word: Mapping[str, Sequence[int]], ordinary_counts: Mapping[str, int]
) -> DictionaryPair:
    """Train a dictionary pair from each word's toxic text ids and ordinary document frequency."""
    discriminative_words = _select_discriminative_words(
        toxic_ids_by_word, ordinary_counts
    )
    segments = [
        f"{word} "
        for word in _pad_words(pa.array(discriminative_words, pa.string())).to_pylist()
    ]
    return _build_with_false_positives(
        segments, set(discriminative_words).__contains__, ordinary_counts
    )


def train_on_stems(
    stem_counts: Mapping[str, tuple[int, int]], ordinary_counts: Mapping[str, int]
) -> DictionaryPair:
    """Train a dictionary pair from the (toxic-leaning, total) counts of distinct words starting with each stem.

    The empty stem matches every word and provides the base rate.
    """
    stems = _select_discriminative_stems(stem_counts)
    return _build_with_false_positives(
        stems, lambda word: word.startswith(stems), ordinary_counts
    )


def _batch_texts(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text)
        batch_bytes += len(text)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _split_into_windows(
    texts: list[bytes], window_words: int
) -> tuple[pa.Array, list[int]]:
    """Return all windows, padded for compression, and the count per text. A text's last window may be shorter."""
    # Replace empty texts with null: an empty string splits into one empty word, whereas null yields none.
    words = pc.ascii_split_whitespace(
        pa.array([text or None for text in texts], pa.string())
    )
    starts = [
        range(begin, end, window_words)
        for begin, end in pairwise(words.offsets.to_pylist())
    ]
    offsets = pa.array([*chain.from_iterable(starts), len(words.values)], pa.int32())
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, _pad_words(words.values)), " "
    )
    return pc.binary_join_element_wise("", joined, _TAIL_PADDING, " ").cast(
        pa.binary()
    ), list(map(len, starts))


def _pad_words(words: pa.Array) -> pa.Array:
    # `ascii_rpad` counts bytes, whereas `utf8_rpad` would count characters.
    return pc.ascii_rpad(words, _MIN_WORD_BYTES, _WORD_PADDING)


def _sizes(compressor: zstandard.ZstdCompressor, windows: np.ndarray) -> np.ndarray:
    """Return the size of each window when compressed independently."""
    frames = (
        compressor.multi_compress_to_buffer(windows.tolist()) if len(windows) else []
    )
    return np.fromiter(map(len, frames), np.int64, len(windows))


def _select_discriminative_words(
    toxic_ids_by_word: Mapping[str, Sequence[int]], ordinary_counts: Mapping[str, int]
) -> list[str]:
    """Greedily cover the toxic texts with words that are rare in ordinary texts, highest contrast first."""
    contrast = {
        word: len(text_ids) / (ordinary_counts[word] + 1)
        for word, text_ids in toxic_ids_by_word.items()
        if len(text_ids) >= max(_MIN_TEXTS, MIN_CONTRAST * ordinary_counts[word])
    }
    # Halve a text's weight for each selected word that covers it, to exclude incidental words from near-duplicates.
    cover_counts, selected = Counter(), []
    for word in sorted(contrast, key=lambda word: (-contrast[word], word)):
        if (
            sum(0.5 ** cover_counts[text_id] for text_id in toxic_ids_by_word[word])
            >= 0.5
        ):
            cover_counts.update(toxic_ids_by_word[word])
            selected.append(word)
    return selected


def _select_discriminative_stems(
    stem_counts: Mapping[str, tuple[int, int]],
) -> tuple[str, ...]:
    """Select stems whose share of toxic-leaning words is significantly above the base rate.

    If one stem is a prefix of another, the higher-scoring one is kept.
    """
    total_leaning, total_words = stem_counts.get("", (0, 0))
    base_rate = (total_leaning + 1) / (total_words + 2)

    def log_likelihood_ratio(n_leaning: int, n_words: int) -> float:
        outcomes = (n_leaning, base_rate), (n_words - n_leaning, 1 - base_rate)
        return sum(
            n * math.log(n / n_words / expected) for n, expected in outcomes if n
        )

    scores = {
        stem: log_likelihood_ratio(n, n_words)
        for stem, (n, n_words) in stem_counts.items()
        if stem and n > base_rate * n_words
    }
    selected: list[str] = []
    for stem in sorted(scores, key=lambda stem: (-scores[stem], -len(stem), stem)):
        if scores[stem] >= _MIN_STEM_SIGNIFICANCE and not any(
            stem.startswith(other) or other.startswith(stem) for other in selected
        ):
            selected.append(stem)
    return tuple(selected)


def _build_with_false_positives(
    segments: Sequence[str],
    is_target_word: Callable[[str], bool],
    ordinary_counts: Mapping[str, int],
) -> DictionaryPair:
    """Build a pair, iteratively adding false positives (non-target words with positive gain) to both dictionaries."""
    common_words = (
        word
        for word, n in ordinary_counts.items()
        if n >= _MIN_TEXTS and not is_target_word(word)
    )
    candidates = sorted(common_words, key=lambda word: (-ordinary_counts[word], word))
    false_positives: list[str] = []
    for round_no in range(_MAX_FALSE_POSITIVE_ROUNDS):
        score_words = make_gain_scorer(
            [_assemble_dictionaries(false_positives, segments)], window_words=1
        )
        (gains,) = next(score_words([" ".join(candidates).encode()]))
        candidates = [word for word, gain in zip(candidates, gains) if gain > 0]
        # Adding one word often fixes many others, so each round adds only the most frequent.
        n_to_add = 16 << round_no
        false_positives, candidates = (
            false_positives + candidates[:n_to_add],
            candidates[n_to_add:],
        )
    return _assemble_dictionaries(false_positives, segments)


def _assemble_dictionaries(
    false_positives: Iterable[str], segments: Sequence[str]
) -> DictionaryPair:
    toxic_content = (
        "".join(f"{_FILLER} {segment}" for segment in reversed(segments)) + _FILLER * 8
    )
    return DictionaryPair(
        " ".join([_FILLER * 8, *false_positives, ""]).encode(), toxic_content.encode()
    )


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMETERS)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
