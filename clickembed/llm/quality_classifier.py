"""Text quality classifier trained without negative examples, using non-negative positive-unlabelled (nnPU) learning.

The corpus is a mixture of positive (high-quality) and negative text, with an unknown positive fraction, the class
prior. The risk on negatives is therefore the risk on the corpus minus the prior times the risk on trusted text. This
estimate is unbiased, and clipping it at zero prevents overfitting (Kiryo et al., 2017). The prior is estimated from
the scores of an initial model that separates trusted text from the corpus (best-bin estimation; Garg et al., 2021).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import to_list_array, to_matrix
from clickembed.llm import risk
from clickembed.llm.columns import (
    iter_corpus_chunks,
    append_arrow_columns,
    map_text_batches,
)
from clickembed.llm.groups import sample_by_hash
from clickembed.llm.linear import sigmoid
from clickembed.llm.risk import Loss, Term
from clickembed.llm.words import (
    NON_ASCII,
    Words,
    hash_ngrams,
    owners,
    mark_run_starts,
    text_bytes,
    iter_text_chunks,
    hash_words,
)
from clickembed.operators.sums import NamedArrays, Batches, accumulate_arrays
from clickembed.sources.staging import Sized, materialise, stage

MAX_EXAMPLES = 20_000

# Byte classes whose relative frequencies are used as features; all other bytes form one extra class.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\<>[]{}",
    "#$%&*+=@^_`~",
)

# Inclusive upper bounds of the word length buckets, in bytes; longer words go in an overflow bucket.
WORD_LENGTH_BOUNDS = (1, 3, 7, 15)
REPEATED_NGRAM_SIZES = (1, 2, 4)
N_FEATURES = (
    len(BYTE_CLASSES) + 1 + len(WORD_LENGTH_BOUNDS) + 1 + len(REPEATED_NGRAM_SIZES) + 3
)

# Letter ids are case-insensitive and start at 1; each non-ASCII byte counts as a letter.
_LETTERS = string.ascii_lowercase.encode() + NON_ASCII
_BYTE_TO_LETTER = np.array(
    [_LETTERS.find(bytes([byte]).lower()) + 1 for byte in range(256)], np.uint16
)
_N_LETTERS = len(_LETTERS) + 1

_L2_PENALTY = 1e-3
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A linear model over :func:`extract_text_features`, with the estimated class prior of its training corpus."""

    spelling: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Append a quality score from 0 to 1 (higher is better) that depends only on the row's full text.

        Null text is treated as empty. Rows are scored independently, and empty input gives empty output. An existing
        ``score_col`` column is replaced. Very long texts are processed in chunks, with the same result.
        """

        def score_batch(texts: pa.Array) -> dict:
            return {
                score_col: sigmoid(
                    (extract_text_features(texts, self.spelling) * self.weights).sum(
                        axis=1
                    )
                    + self.bias
                )
            }

        return append_arrow_columns(
            docs, [text_col], f"{score_col} double", score_batch
        )


def fit_quality_model(
    trusted_df: DataFrame,
    corpus_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model on trusted positive examples and an unlabelled corpus of mixed quality.

    The risk and the prior use every distinct corpus text and at most ``max_examples`` trusted texts, sampled by
    hash. Null texts are treated as empty, and texts are deduplicated. If either input is empty, the returned model
    scores every text 0.5.
    """
    trusted_df = materialise(trusted_df.select(F.col(text_col).alias("text")))
    bigram_surprisal = fit_bigram_surprisal(trusted_df)
    corpus_features = _extract_distinct_features(
        corpus_df.select(F.col(text_col).alias("text")), bigram_surprisal
    )
    trusted_sample = sample_by_hash(
        _extract_distinct_features(trusted_df, bigram_surprisal),
        F.col("key"),
        max_examples,
    ).toArrow()
    if not len(trusted_sample) or not corpus_features.rows:
        return QualityModel(bigram_surprisal, np.zeros(N_FEATURES), 0.0, 0.5)

    columns = [F.col("features")[index] for index in range(N_FEATURES)]
    moments = [
        F.array(*[F.round(moment(column), 4) for column in columns])
        for moment in (F.avg, F.stddev_pop)
    ]
    mean, stddev = np.array(corpus_features.frame.agg(*moments).first())
    scale = np.maximum(stddev, 0.05)

    def to_design_matrix(features: np.ndarray) -> np.ndarray:
        return np.column_stack([(features - mean) / scale, np.ones(len(features))])

    def unscale_params(params: np.ndarray) -> tuple[np.ndarray, float]:
        return params[:-1] / scale, float(
            params[-1] - (params[:-1] * mean / scale).sum()
        )

    positives = to_design_matrix(to_matrix(trusted_sample["features"]))
    unlabelled_loss = partial(risk.corpus_loss, corpus_features, to_design_matrix)
    # The ranker's scores are biased upwards on its training positives, so estimate the prior on the held-out half.
    ranker = _fit_ranker(positives[: (len(positives) + 1) // 2], unlabelled_loss)
    histogram = _score_histogram(corpus_features.frame, *unscale_params(ranker))
    prior, error = estimate_prior(
        sigmoid(positives[len(positives) // 2 :] @ ranker), histogram
    )
    # Shrink the prior: an overestimate lets low-quality text through, while a slight underestimate is harmless.
    risk_terms = partial(
        non_negative_risk, positives, unlabelled_loss, prior * max(1 - error, 0.8)
    )
    return QualityModel(
        bigram_surprisal,
        *unscale_params(
            risk.minimise_clipped(risk_terms, np.outer(risk.STEP_SIZES, ranker))
        ),
        prior,
    )


def fit_bigram_surprisal(trusted_df: DataFrame) -> np.ndarray:
    """Estimate the surprisal, ``-log P(second | first)``, of each letter bigram from the trusted ``text`` column."""

    def count_bigrams(batches: Batches) -> Batches:
        counts = np.zeros(_N_LETTERS**2, np.int64)
        for chunk in iter_corpus_chunks(batches):
            counts += np.bincount(
                _letter_bigram_ids(*text_bytes(chunk)), minlength=len(counts)
            )
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    bigram_totals = (
        map_text_batches(trusted_df, count_bigrams, "pair long, count long")
        .groupBy("pair")
        .sum("count")
        .toArrow()
    )
    counts = (
        np.bincount(*bigram_totals.columns, _N_LETTERS**2).reshape(_N_LETTERS, -1) + 0.5
    )
    return np.log(counts.sum(axis=1, keepdims=True) / counts).astype(np.float32).ravel()


def extract_text_features(texts: pa.Array, bigram_surprisal: np.ndarray) -> np.ndarray:
    """Compute per-text features: byte class, word length and repetition ratios, word count and mean bigram surprisal.

    Ratios are smoothed to damp very short texts, and square-root transformed to give small values more weight.
    """
    totals = {}

    def tokenize_and_accumulate(chunk: pa.Array) -> Words:
        accumulate_arrays(
            totals, _compute_additive_counts(words := Words.of(chunk), bigram_surprisal)
        )
        return words

    hashes, word_offsets = hash_words(
        map(tokenize_and_accumulate, iter_text_chunks(texts))
    )
    n_bytes = totals["by_class"].sum(axis=1)
    n_words = np.diff(word_offsets)
    word_counts = np.column_stack(
        [totals["by_length"], *_count_repeated_ngrams(hashes, n_words)]
    )
    ratios = [
        totals["by_class"] / (n_bytes[:, None] + 40),
        word_counts / (n_words[:, None] + 2),
    ]
    mean_surprisal = totals["surprise"] / (totals["n_pairs"] + 2)
    return np.column_stack(
        [*map(np.sqrt, ratios), np.log1p(n_words) / 10, mean_surprisal / 10]
    )


def estimate_prior(
    positive_scores: np.ndarray, corpus_histogram: np.ndarray
) -> tuple[float, float]:
    """Estimate the class prior and its relative error from scores that rank positives high.

    Only positives score above a high enough threshold, so the fraction of the corpus above it is the prior times the
    fraction of positives above it. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    positive_histogram, _ = np.histogram(positive_scores, len(corpus_histogram), (0, 1))
    n_positives, n_corpus = (
        np.cumsum(counts[::-1]) for counts in (positive_histogram, corpus_histogram)
    )
    valid_bins = (n_positives > 0) & (n_corpus > 0)
    positive_fraction = n_positives[valid_bins] / n_positives[-1]
    ratio = n_corpus[valid_bins] / n_corpus[-1] / positive_fraction
    error = (n_positives[-1] ** -0.5 + n_corpus[-1] ** -0.5) / (2 * positive_fraction)
    best_bin = np.argmin(ratio + 3 * error)
    return float(min(ratio[best_bin], 1)), float(error[best_bin])


def non_negative_risk(
    positives: np.ndarray,
    unlabelled_loss: Callable[[np.ndarray, Loss], Term],
    prior: float,
    points: np.ndarray,
) -> tuple[Term, Term]:
    """Return the two terms of the nnPU risk under the sigmoid loss, before clipping.

    The risk is ``prior * loss(positives, +1) + max(0, loss(corpus, -1) - prior * loss(positives, -1))``. The first
    term includes the L2 penalty. The last feature of each example is the constant 1, for the intercept.
    """
    loss_as_positive, loss_as_negative = (
        risk.mean_loss(sign * positives, points, risk.sigmoid_loss) for sign in (-1, 1)
    )
    negative_risk = unlabelled_loss(points, risk.sigmoid_loss).plus(
        loss_as_negative, -prior
    )
    return (
        risk.l2_penalty_term(points, _L2_PENALTY).plus(loss_as_positive, prior),
        negative_risk,
    )


def _fit_ranker(
    positives: np.ndarray, unlabelled_loss: Callable[[np.ndarray, Loss], Term]
) -> np.ndarray:
    """Fit a logistic regression of trusted versus unlabelled examples, with balanced class weights."""

    def risk_terms(points: np.ndarray) -> tuple[Term, Term]:
        positive_loss = risk.mean_loss(-positives, points, risk.logistic_loss)
        return risk.l2_penalty_term(points, _L2_PENALTY).plus(
            positive_loss
        ), unlabelled_loss(points, risk.logistic_loss)

    return risk.minimise_clipped(risk_terms, np.zeros((1, positives.shape[1])))


def _compute_additive_counts(words: Words, bigram_surprisal: np.ndarray) -> NamedArrays:
    """Compute the per-text counts that can be summed across chunks."""
    n_texts = len(words.counts())
    byte_rows = owners(np.diff(words.text_offsets))

    def count_by_bucket(
        rows: np.ndarray, buckets: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        return np.bincount(
            rows * n_buckets + buckets, minlength=n_texts * n_buckets
        ).reshape(n_texts, n_buckets)

    byte_to_class = np.full(256, len(BYTE_CLASSES))
    for class_id, chars in enumerate(BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    length_buckets = np.searchsorted(WORD_LENGTH_BOUNDS, words.ends - words.starts)
    bigram_ids = _letter_bigram_ids(words.data, words.text_offsets)
    bigram_rows = byte_rows[bigram_ids > 0]
    bigram_ids = bigram_ids[bigram_ids > 0]
    return {
        "by_class": count_by_bucket(
            byte_rows, byte_to_class.take(words.data), len(BYTE_CLASSES) + 1
        ),
        "by_length": count_by_bucket(
            words.owners(), length_buckets, len(WORD_LENGTH_BOUNDS) + 1
        ),
        "surprise": np.bincount(
            bigram_rows, bigram_surprisal.take(bigram_ids), n_texts
        ),
        "n_pairs": np.bincount(bigram_rows, minlength=n_texts),
    }


def _count_repeated_ngrams(
    hashes: np.ndarray, n_words: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield per-text counts of consecutive duplicate words, then of duplicate n-grams for each n-gram size."""
    n_texts = len(n_words)
    row_bits = np.uint64(len(n_words).bit_length())
    rows = np.repeat(np.arange(n_texts, dtype=np.min_scalar_type(n_texts)), n_words)

    def count_duplicates(ngram_size: int) -> np.ndarray:
        end_rows = rows[ngram_size - 1 :]
        in_same_text = end_rows == rows[: len(end_rows)]
        ngram_rows = end_rows[in_same_text]
        ngram_keys = hash_ngrams(hashes, range(ngram_size))[: len(end_rows)][
            in_same_text
        ]
        ngram_keys >>= row_bits
        ngram_keys |= np.left_shift(ngram_rows, 64 - row_bits, dtype=np.uint64)
        ngram_keys.sort()
        return np.bincount(ngram_rows[~mark_run_starts(ngram_keys)], minlength=n_texts)

    yield np.bincount(rows[~mark_run_starts(rows, hashes)], minlength=n_texts)
    yield from map(count_duplicates, REPEATED_NGRAM_SIZES)


def _letter_bigram_ids(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the id of the letter bigram ending at each byte, or 0 if there is none."""
    letters = _BYTE_TO_LETTER.take(data)
    prev_letters = np.append(np.uint16(0), letters)
    prev_letters[text_offsets] = 0
    return (prev_letters[:-1] * _N_LETTERS + letters) * (
        (prev_letters[:-1] > 0) & (letters > 0)
    )


def _extract_distinct_features(
    texts_df: DataFrame, bigram_surprisal: np.ndarray
) -> Sized:
    def featurise_batch(texts: pa.Array) -> dict:
        return {
            "features": to_list_array(
                extract_text_features(texts, bigram_surprisal).astype(np.float32)
            )
        }

    keyed_df = texts_df.fillna("").withColumn("key", F.xxhash64("text"))
    return stage(
        append_arrow_columns(
            keyed_df, ["text"], "features array<float>", featurise_batch
        )
        .drop("text")
        .dropDuplicates(["key"])
    )


def _score_histogram(
    features_df: DataFrame, weights: np.ndarray, bias: float
) -> np.ndarray:
    logit = sum(
        (
            F.col("features")[index] * weight
            for index, weight in enumerate(weights.tolist())
        ),
        F.lit(bias),
    )
    bin_index = F.least(
        F.floor(_SCORE_BINS / (1 + F.exp(-logit))), F.lit(_SCORE_BINS - 1)
    )
    counts = features_df.groupBy(bin_index.alias("bin")).count().toArrow()
    return np.bincount(counts["bin"], counts["count"], _SCORE_BINS)
