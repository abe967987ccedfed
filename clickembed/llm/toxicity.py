"""A toxicity classifier that reads text after :mod:`clickembed.llm.deobfuscation` has restored it.

A *cue* is a word or the opening of a word. Its strength is the smoothed log odds ratio of its mentions in toxic
and in clean examples. A text is scored by its few strongest words, so an insult is not diluted in a long text.
A logistic model turns those strengths into a probability. It is fitted with each example left out of the counts,
so that it learns how far chance cues of unseen texts can be trusted.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import to_list_array, to_matrix
from clickembed.functions.draws import mix64
from clickembed.llm.columns import (
    append_arrow_columns,
    map_text_batches,
    iter_text_slices,
)
from clickembed.llm.deobfuscation import (
    CharacterModel,
    deobfuscate,
    fit_character_model,
)
from clickembed.llm.groups import sample_by_hash
from clickembed.llm.linear import minimise_with_adam, sigmoid
from clickembed.llm.words import (
    NON_ASCII,
    Words,
    byte_set,
    combine_hashes,
    find,
    mark_run_starts,
    build_key_prefilter,
    iter_text_chunks,
)
from clickembed.sources.staging import stage

MAX_EXAMPLES = 20_000

# The lengths in bytes of the word openings that serve as cues.
PREFIX_LENGTHS = (4, 5, 6, 7, 8)
TOP_K_WORDS = 3

# Every cue starts out with this many mentions, toxic and clean in the proportion of the examples.
PRIOR_PSEUDOCOUNT = 10.0

_WORD_BYTES = byte_set(string.ascii_lowercase.encode() + NON_ASCII)
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """``cues`` holds the sorted ``keys``, their ``mentions`` (clean and toxic), and the ``toxic_share``."""

    characters: CharacterModel
    cues: dict
    weights: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Append ``score``, the probability that the whole text is toxic. Nothing but the text is read.

        A null text scores as an empty one does, which has no cue. Rows are scored one by one, without a shuffle,
        and an empty table stays empty. A column of that name is replaced.
        A very long text is restored and searched piece by piece, with the same result.
        """
        shared = docs.sparkSession.sparkContext.broadcast(
            (self.characters.costs, self.cues)
        )
        weights = self.weights

        def describe(texts: pa.Array) -> dict:
            costs, cues = shared.value
            return {
                "score": sigmoid(
                    (
                        _build_feature_matrix(
                            CharacterModel(costs).restore(texts), cues
                        )
                        * weights
                    ).sum(axis=1)
                )
            }

        return append_arrow_columns(docs, [text_col], "score double", describe)


def fit_toxicity_model(
    examples: DataFrame,
    corpus: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    text_col: str = "text",
) -> ToxicityModel:
    """Learn spelling from all of ``corpus``, and toxicity from ``examples``, whose ``label`` is 1 or 0.

    At most ``max_examples`` examples are used, drawn by hash, and all their cues are kept. Examples without a label are
    ignored, repeated ones count once, and a null text is empty. Without any example, every score is 0.5.
    """
    characters = fit_character_model(corpus, text_col)
    labelled = (
        examples.filter(F.isnotnull("label"))
        .select(text_col, F.col("label").cast("int"))
        .distinct()
    )
    labelled = stage(labelled.withColumn("key", F.xxhash64(text_col, "label")))
    drawn_keys = sample_by_hash(
        labelled.narrowed(labelled.frame.select("key")), F.col("key"), max_examples
    )
    labelled = labelled.frame.join(F.broadcast(drawn_keys), "key", "left_semi")
    restored = deobfuscate(labelled, characters, text_col).selectExpr(
        "key", "restored_text AS text", "label"
    )
    restored = stage(restored, n_toxic=F.count_if(F.col("label") == 1))
    cues = _select_informative_features(
        restored.frame, (restored.stats["n_toxic"] + 1) / (restored.rows + 2)
    )
    shared = corpus.sparkSession.sparkContext.broadcast(cues)

    def describe(texts: pa.Array, labels: pa.Array) -> dict:
        return {
            "evidence": to_list_array(
                _build_feature_matrix(texts, shared.value, labels.to_numpy())
            )
        }

    weighed = append_arrow_columns(
        restored.frame, ["text", "label"], "evidence array<double>", describe
    )
    drawn = weighed.drop("text").toArrow().sort_by("key")
    evidence = to_matrix(drawn["evidence"]).reshape(-1, TOP_K_WORDS + 1)
    labels = drawn["label"].to_numpy()

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (sigmoid(evidence @ weights) - labels) @ evidence / max(len(labels), 1)

    return ToxicityModel(
        characters,
        cues,
        minimise_with_adam(gradient, evidence.shape[1], _L2_PENALTY, n_steps=2000),
    )


def _select_informative_features(examples: DataFrame, toxic_share: float) -> dict:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            for words, chosen in _iter_first_occurrences(batch["text"]):
                labels, (of_word, keys) = batch["label"].to_numpy()[
                    words.owners()
                ], _extract_word_features(words, chosen)
                keys, of_cue = np.unique(keys, return_inverse=True)
                counts = np.bincount(
                    2 * of_cue + labels[of_word], minlength=2 * len(keys)
                )
                yield pa.record_batch(
                    {
                        "key": keys.view(np.int64),
                        "clean": counts[0::2],
                        "toxic": counts[1::2],
                    }
                )

    counts = map_text_batches(examples, count, "key long, clean long, toxic long")
    counts = counts.groupBy("key").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    odds_ratio = _odds_ratio(F.col("clean"), F.col("toxic"), toxic_share)
    kept = counts.filter((F.col("toxic") > 1) & (odds_ratio > 2))
    keys, clean, toxic = (column.to_numpy() for column in kept.toArrow().columns)
    keys, order = keys.view(np.uint64), np.argsort(keys.view(np.uint64))
    mentions = np.stack([clean, toxic])[:, order]
    return {
        "keys": keys[order],
        "sieve": build_key_prefilter(keys),
        "mentions": mentions,
        "toxic_share": toxic_share,
    }


def _odds_ratio(clean, toxic, toxic_share: float):
    """Of counts given as arrays or as columns."""
    return (toxic / toxic_share + PRIOR_PSEUDOCOUNT) / (
        clean / (1 - toxic_share) + PRIOR_PSEUDOCOUNT
    )


def _iter_first_occurrences(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of each piece, and which of them repeat no earlier one of their text."""
    seen = np.empty(0, np.uint64)
    for piece in iter_text_chunks(texts, _WORD_BYTES):
        words = Words.of(piece, _WORD_BYTES)
        keys, first = np.unique(
            combine_hashes([words.owners(), words.hashes()]), return_index=True
        )
        places = np.searchsorted(seen, keys)
        new = places == np.searchsorted(seen, keys, "right")
        seen = np.insert(seen, places[new], keys[new])
        yield words, np.sort(first[new])


def _extract_word_features(
    words: Words, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The word and the key of each cue of the chosen words."""
    words = words.only(chosen)
    of_word = [chosen]
    keys = [words.hashes()]
    heads = words.heads()
    for length in PREFIX_LENGTHS:
        long_enough = np.flatnonzero(words.ends - words.starts >= length)
        of_word.append(chosen[long_enough])
        keys.append(mix64(heads[long_enough] << np.uint64(64 - 8 * length)))
    return np.concatenate(of_word), np.concatenate(keys)


def _match_known_features(texts: pa.Array, cues: dict) -> np.ndarray:
    """The distinct, ascending triples of a text, the hash of one of its words, and a known cue of that word."""
    present = np.empty((3, 0), np.int64)
    for piece in iter_text_chunks(texts, _WORD_BYTES):
        words = Words.of(piece, _WORD_BYTES)
        of_word, keys = _extract_word_features(words, np.arange(len(words.starts)))
        found, cue = find(keys, cues["keys"], cues["sieve"])
        # The first keys are the hashes of the words themselves.
        present = np.hstack(
            [
                present,
                [
                    words.owners()[of_word[found]],
                    keys[of_word[found]].view(np.int64),
                    cue,
                ],
            ]
        )
        present = present[:, np.lexsort(present[::-1])]
        present = present[:, mark_run_starts(*present)]
    return present


def _build_feature_matrix(
    texts: pa.Array, cues: dict, counted_as: np.ndarray | None = None
) -> np.ndarray:
    """Per text: the strengths of its strongest distinct words, and the constant 1.

    For examples, ``counted_as`` gives their labels, so that each can be taken out of the counts.
    """
    rows, hashes, cue = _match_known_features(texts, cues)
    opens_word = mark_run_starts(rows, hashes)
    rows = rows[opens_word]
    of_word = np.cumsum(opens_word) - 1

    mentions = cues["mentions"][:, cue]
    if counted_as is not None:
        _, pair, own = np.unique(
            rows[of_word] * len(cues["keys"]) + cue,
            return_inverse=True,
            return_counts=True,
        )
        mentions[counted_as[rows[of_word]], np.arange(len(cue))] -= own[pair]
    strengths = np.zeros(len(rows))
    np.maximum.at(
        strengths,
        of_word,
        np.log(_odds_ratio(*mentions, cues["toxic_share"])) * (mentions[1] > 1),
    )

    ranked = np.flatnonzero(strengths)
    ranked = ranked[np.lexsort([-strengths[ranked], rows[ranked]])]
    rank = np.arange(len(ranked)) - np.searchsorted(rows[ranked], rows[ranked])
    strongest = np.zeros((len(texts), TOP_K_WORDS))
    top = rank < TOP_K_WORDS
    strongest[rows[ranked[top]], rank[top]] = strengths[ranked[top]]
    return np.column_stack([strongest, np.ones(len(texts))])
