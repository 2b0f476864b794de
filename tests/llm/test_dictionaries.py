"""Test batched compression gains against a per-window reference implementation. Texts and insults are synthetic."""

import re

import pytest

from roadbook.llm import dictionaries
from roadbook.llm.dictionaries import (
    make_gain_scorer,
    spaced_words,
    train_on_stems,
    train_on_words,
    words_of,
)
from tests.llm.samples import INSULTS, prose, rant

TOXIC_WORDS = (*INSULTS, "ox", "豚")
ORDINARY_WORD_COUNTS = {
    **dict.fromkeys(TOXIC_WORDS, 0),
    "numbers": 5,
    "thunderhead": 3,
    "landlubber": 2,
}
DICTIONARY_PAIRS = (
    train_on_words(
        {word: [2 * n, 2 * n + 1] for n, word in enumerate(TOXIC_WORDS)},
        ORDINARY_WORD_COUNTS,
    ),
    train_on_stems({"": (10, 10_000), "lubber": (9, 9)}, ORDINARY_WORD_COUNTS),
)


def plain_words(text):
    return re.findall(r"[^\W_]+", text.casefold())


def reference_gains(text, window_words):
    words = [word.encode().ljust(4, b"\2") for word in plain_words(text)]
    starts = range(0, len(words), window_words)
    windows = [
        b" ".join([b"", *words[start : start + window_words], b"\0" * 24])
        for start in starts
    ]

    def get_bytes_saved(dictionary, inputs=windows):
        compress = dictionaries._create_compressor(dictionary).compress
        return [len(window) - len(compress(window)) for window in inputs]

    padding_savings, *prefilter_savings = get_bytes_saved(
        b"".join(pair.telling for pair in DICTIONARY_PAIRS),
        [b" " + b"\0" * 24, *windows],
    )
    savings = (
        zip(
            get_bytes_saved(pair.toxic),
            get_bytes_saved(pair.ordinary),
            prefilter_savings,
        )
        for pair in DICTIONARY_PAIRS
    )
    return [
        [
            toxic - ordinary if prefilter > padding_savings else 0
            for toxic, ordinary, prefilter in pair_savings
        ]
        for pair_savings in savings
    ]


@pytest.fixture
def batch_sizes(monkeypatch):
    """Record the number of windows in each compressor call."""
    counts, original_sizes = [], dictionaries._sizes

    def record_batch_size(compressor, windows):
        counts.append(len(windows))
        return original_sizes(compressor, windows)

    monkeypatch.setattr(dictionaries, "_sizes", record_batch_size)
    return counts


@pytest.mark.parametrize("window_words", [1, 6])
def test_gains_are_independent_of_other_texts_in_batch(window_words):
    texts = [
        "",
        " ?!\n",
        "OX",
        "ox",
        " é 豚 ß İ ΑΣ ",
        "lubberly_landlubber",
        "x" * 200_000,
        "",
        rant(0, 40_000),
    ]
    texts += [rant(n % 5, n) for n in range(20)] + [
        "ox".join(map(chr, range(0x250))),
        "",
    ]
    gains = [
        text_gains.tolist()
        for text_gains in make_gain_scorer(DICTIONARY_PAIRS, window_words)(
            map(spaced_words, texts)
        )
    ]
    assert gains == [reference_gains(text, window_words) for text in texts]
    assert all(
        any(any(text_gains[pair_index]) for text_gains in gains)
        for pair_index in (0, 1)
    )
    assert list(map(words_of, texts)) == list(map(plain_words, texts))


@pytest.mark.parametrize("texts", [[], [b""], [b"", b""]])
def test_texts_without_words_have_no_windows(texts):
    assert [
        text_gains.shape for text_gains in make_gain_scorer(DICTIONARY_PAIRS, 6)(texts)
    ] == [(2, 0)] * len(texts)


def test_duplicate_windows_are_compressed_once(batch_sizes):
    list(
        make_gain_scorer(DICTIONARY_PAIRS, 6)(
            [spaced_words(f"{rant(1, 6)}\n" * 50)] * 3
        )
    )
    assert batch_sizes == [1] * 5


def test_texts_are_consumed_lazily_in_batches(batch_sizes):
    texts = (spaced_words(prose(seed, 600)) for seed in range(1000))
    next(make_gain_scorer(DICTIONARY_PAIRS, 6)(texts))
    assert len(list(texts)) > 900
    assert max(batch_sizes) > 1000
