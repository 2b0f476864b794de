"""Toxicity classification based on compression distance.

Each window of a few words is compressed with a toxic and a non-toxic dictionary, once on whole words and once on
stems. Calibration maps each difference in compressed size (the gain) to a log-likelihood ratio, and the ratio with
the larger magnitude is used. A text's evidence score comes from its highest-scoring run of consecutive windows, so
abuse is detected anywhere in a long text. Logistic regression maps the evidence to the final score, which sets the
decision boundary.

Only the dictionaries are trained on a sample. Calibration runs on Spark over all labelled documents, each compressed
with out-of-fold dictionaries.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, size, xxhash64

from roadbook.llm.corpus import text_or_empty
from roadbook.llm.dictionaries import DictionaryPair, make_gain_scorer, spaced_words
from roadbook.llm.labelled_sample import FOLDS, draw_sample, train_dictionaries
from roadbook.operators.lookup import lookup_join
from roadbook.workspace import materialize

# A window's grade is its flat index in a (word gain, stem gain) grid, with each gain clipped to 0-12 bytes.
_GRID_SHAPE = (13, 13)
_RIDGE_PENALTY = 0.05
_NEWTON_STEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, log-likelihood ratios per window grade, and logistic regression coefficients."""

    words: DictionaryPair
    stems: DictionaryPair
    window_words: int
    log_ratios: tuple[float, ...]
    intercept: float
    slope: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Nulls and texts without words score 0."""

        @arrow_udf("double")
        def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            grader = _make_window_grader((self.words, self.stems), self.window_words)
            log_ratios = np.array(self.log_ratios)
            for texts in batches:
                evidence = np.array(
                    [
                        _compute_evidence_score(log_ratios[grades])
                        for grades in grader(texts)
                    ]
                )
                yield pa.array(
                    np.nan_to_num(_sigmoid(self.intercept + self.slope * evidence))
                )

        return score_udf(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 24 * 2**20,
    window_words: int = 6,
) -> ToxicityModel:
    """Train a model on the ``docs`` (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The dictionaries are trained on a deterministic sample of full texts: per class, at most ``sample_rows`` distinct
    texts totalling at most ``sample_bytes``. Other label values and null ids are ignored, and conflicting labels
    resolve to 1. If either class has no examples, the model scores every text 0.
    """
    doc_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labelled = lookup_join(
        docs.select("doc_id", text_or_empty().alias("text")), doc_labels, ["doc_id"]
    )
    labelled = labelled.withColumn("draw", xxhash64("text")).withColumn(
        "fold", pmod("draw", lit(FOLDS))
    )

    *out_of_fold_pairs, (words, stems) = train_dictionaries(
        draw_sample(labelled, sample_rows, sample_bytes)
    )
    return ToxicityModel(
        words,
        stems,
        window_words,
        *_calibrate(labelled, out_of_fold_pairs, window_words),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold. Preserves all columns, duplicates, and null or empty texts."""
    return docs.where(model.score(col("text")) < threshold)


def _make_window_grader(
    pairs: Sequence[DictionaryPair], window_words: int
) -> Callable[[Iterable[pa.Scalar]], Iterator[np.ndarray]]:
    """Build a function that yields an array of window grades for each input text."""
    gain_scorer = make_gain_scorer(pairs, window_words)

    def grade_windows(texts: Iterable[pa.Scalar]) -> Iterator[np.ndarray]:
        for gains in gain_scorer(spaced_words(text.as_py() or "") for text in texts):
            yield np.ravel_multi_index(gains, _GRID_SHAPE, mode="clip").astype(np.int16)

    return grade_windows


def _calibrate(
    labelled: DataFrame, out_of_fold_pairs: list[tuple], window_words: int
) -> tuple[tuple, float, float]:
    """Estimate the log-likelihood ratios and the logistic regression intercept and slope."""

    @arrow_udf("array<smallint>")
    def grade_out_of_fold_udf(folds: pa.Array, texts: pa.Array) -> pa.Array:
        folds = folds.to_numpy()
        graders = (
            _make_window_grader(pairs, window_words) for pairs in out_of_fold_pairs
        )
        grades_by_fold = [
            grader(itertools.compress(texts, folds == fold))
            for fold, grader in enumerate(graders)
        ]
        return pa.array(
            [next(grades_by_fold[fold]) for fold in folds], pa.list_(pa.int16())
        )

    graded = materialize(
        labelled.select("toxic", grade_out_of_fold_udf("fold", "text").alias("grades"))
    )
    window_counts = np.zeros((2, *_GRID_SHAPE))
    for label, grade, count in (
        graded.select("toxic", explode("grades"))
        .groupBy("toxic", "col")
        .count()
        .collect()
    ):
        window_counts[label].flat[grade] = count
    if not window_counts.any(axis=(1, 2)).all():
        return (0.0,) * math.prod(_GRID_SHAPE), -math.inf, 0.0
    # Both gains may come from the same word, so summing their ratios would double count it.
    word_ratios = _estimate_log_ratios(window_counts.sum(axis=2))[:, None]
    stem_ratios = _estimate_log_ratios(window_counts.sum(axis=1))
    log_ratios = np.where(
        abs(word_ratios) >= abs(stem_ratios), word_ratios, stem_ratios
    ).ravel()

    @arrow_udf("double")
    def compute_evidence_udf(grades: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_evidence_score(log_ratios[doc_grades.values.to_numpy()])
                for doc_grades in grades
            ],
            pa.float64(),
        )

    # Evidence is on a log scale, so the rounded values have low cardinality regardless of corpus size.
    rounded = graded.where(size("grades") > 0).select(
        F.round(compute_evidence_udf("grades"), 2).alias("evidence"), "toxic"
    )
    evidence, label, count = np.array(
        sorted(rounded.groupBy("evidence", "toxic").count().collect())
    ).T
    features = np.column_stack([np.ones(len(evidence)), evidence])
    return tuple(log_ratios.tolist()), *_fit_logistic(features, label, count).tolist()


def _estimate_log_ratios(window_counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed log-likelihood ratios, non-decreasing in gain, from window counts by class and gain."""
    likelihoods = (
        window_counts / window_counts.sum(axis=1, keepdims=True)
        + 1 / window_counts.sum(axis=1).min()
    )
    return np.maximum.accumulate(np.log(likelihoods[1] / likelihoods[0]))


def _compute_evidence_score(log_ratios: np.ndarray) -> float:
    """Score the maximum-sum run of windows, penalized by the number of possible start positions.

    The result is non-negative, or NaN if there are no windows.
    """
    if not (n_windows := len(log_ratios)):
        return math.nan
    prefix_sums = np.cumsum(np.append(0.0, log_ratios))
    max_run_sum = (prefix_sums - np.minimum.accumulate(prefix_sums)).max()
    return math.log1p(
        max_run_sum
        + math.log((1 + (n_windows - 1) * math.exp(-max_run_sum)) / n_windows)
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression, weighting rows by ``counts``, using Newton's method with a bounded step size."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _RIDGE_PENALTY * weights
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max() / 2, 1)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
