"""Test on synthetic texts that chunking preserves results and keeps a task's peak memory close to the input size."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickembed.llm import (
    chat,
    decontamination,
    deobfuscation,
    quality_classifier,
    tokenizing,
    toxicity,
    words,
)
from clickembed.llm.near_duplicates import MinHash
from clickembed.llm.substrings import remove_repeated_passages
from clickembed.llm.words import (
    Words,
    concat_chunks,
    build_key_prefilter,
    text_bytes,
    iter_text_chunks,
    to_string_array,
    iter_overlapping_chunks,
)
from tests.llm.corpora import documents, make_prose, words_of
from tests.llm.test_packing import tokenizer_path
from tests.llm.test_substrings import (
    assert_equals_brute_force,
    make_corpus_with_repeats,
)

TEXTS = st.lists(st.none() | st.text("aabé😀  \n", max_size=60), min_size=1, max_size=5)
OBFUSCATED_TEXTS = [
    "1d10t",
    "s t u p i d",
    "l.o.s.e.r",
    "stuuupid",
    "ka lo",
    "É—é",
    "a b",
    "!!!",
    "\n\n",
    "again again",
]
TASKS = [
    "features",
    "signatures",
    "seeds",
    "restored",
    "evidence",
    "first mentions",
    "tokens",
    "chat",
]


@pytest.fixture(scope="module")
def tasks():
    """Map each task name to the function its operator applies to an array of texts, using synthetic models."""
    rng = np.random.default_rng(0)
    sample = pa.array([make_prose(random.Random(0), 20_000)])
    bigram_surprisal = rng.integers(1, 9, quality_classifier._N_LETTERS**2).astype(
        np.float32
    )
    ngram_counts = np.bincount(
        deobfuscation._ngram_indices(sample),
        minlength=deobfuscation.N_SYMBOLS**deobfuscation.ORDER,
    )
    char_model = deobfuscation.CharacterModel(
        np.where(ngram_counts > 0, 2, 6).astype(np.float32)
    )
    sample_words = Words.of(sample, toxicity._WORD_BYTES)
    keys = np.unique(
        toxicity._extract_word_features(
            sample_words, np.arange(len(sample_words.starts))
        )[1]
    )[::20]
    feature_stats = {
        "keys": keys,
        "sieve": build_key_prefilter(keys),
        "mentions": rng.integers(2, 99, (2, len(keys))),
        "toxic_share": 0.2,
    }
    encode = tokenizing._CachingWordEncoder(
        tokenizing.Tokenizer.from_file(tokenizer_path())
    )
    minhash = MinHash(n_hashes=8)

    def hash_first_occurrences(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                chunk.hashes()[selected]
                for chunk, selected in toxicity._iter_first_occurrences(texts)
            ]
        )

    def format_chat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = np.arange(len(texts)) // 2
        turns = pa.record_batch(
            {
                "conv_id": ids,
                "part": ids,
                "role": ["user"] * len(ids),
                "text": texts.fill_null(""),
            }
        )
        return text_bytes(
            chat._format_batch(turns, chat.ChatTemplate(), ["user"])["text"]
        )

    return {
        "features": lambda texts: quality_classifier.extract_text_features(
            texts, bigram_surprisal
        ),
        "signatures": lambda texts: (
            sets := minhash.shingle_sets(texts),
            minhash.signatures(sets),
        ),
        "seeds": lambda texts: (
            (hashed := decontamination._HashedTexts(texts)).first,
            hashed.seeds("1110100111"),
        ),
        "restored": lambda texts: text_bytes(char_model.restore(texts)),
        "evidence": lambda texts: toxicity._build_feature_matrix(texts, feature_stats),
        "first mentions": hash_first_occurrences,
        "tokens": encode,
        "chat": format_chat,
    }


def patch_chunk_size(monkeypatch, size: int) -> None:
    monkeypatch.setattr(words, "PIECE_BYTES", size)
    monkeypatch.setattr(words, "_GRAMS_AT_ONCE", max(size // 8, 1))
    monkeypatch.setattr(chat, "SLICE_BYTES", size)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 9), st.integers(1, 4))
def test_chunks_round_trip_and_contain_each_window_once(texts, size, width):
    with pytest.MonkeyPatch.context() as monkeypatch:
        patch_chunk_size(monkeypatch, size)
        monkeypatch.setattr(words, "_SAMPLE_BYTES", 3)
        array = pa.array(texts, pa.string())
        assert to_string_array(
            *concat_chunks(map(text_bytes, iter_text_chunks(array)))
        ).to_pylist() == [t or "" for t in texts]
        actual = []
        for chunk, word_offsets in iter_overlapping_chunks(array, width):
            for row, start in zip(*chunk.windows(width)):
                window_text = (
                    chunk.data[chunk.starts[start] : chunk.ends[start + width - 1]]
                    .tobytes()
                    .decode()
                )
                actual.append(
                    (
                        row,
                        word_offsets[row] + start - chunk.first[row],
                        words_of(window_text),
                    )
                )
    tokenized = enumerate(map(words_of, texts))
    assert actual == [
        (row, i, tokens[i : i + width])
        for row, tokens in tokenized
        for i in range(len(tokens) - width + 1)
    ]


@pytest.mark.parametrize("size", [7, 300])
@pytest.mark.parametrize("name", TASKS)
def test_chunked_result_matches_unchunked(tasks, monkeypatch, name, size):
    rng = random.Random(size)
    long_texts = [
        " ".join(
            f"{make_prose(rng, rng.randint(0, 4))} {rng.choice(OBFUSCATED_TEXTS)}"
            for _ in range(n)
        )
        for n in (150, 40)
    ]
    texts = pa.array(
        [
            None,
            "short",
            long_texts[0],
            "",
            "z" * 5000,
            " " * 700,
            long_texts[1] * 2,
            None,
        ]
    )
    expected = tasks[name](texts)
    patch_chunk_size(monkeypatch, size)
    np.testing.assert_equal(tasks[name](texts), expected)


@pytest.mark.parametrize("name", TASKS)
def test_peak_memory_is_a_small_multiple_of_text_size(tasks, monkeypatch, name):
    patch_chunk_size(monkeypatch, 1 << 14)
    texts = pa.array([make_prose(random.Random(1), 10_000) * 30])
    tracemalloc.start()
    try:
        tasks[name](texts)
        assert tracemalloc.get_traced_memory()[1] < 5 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_removes_repeated_passages_across_chunks(spark, monkeypatch):
    rows = make_corpus_with_repeats(random.Random(2))
    expected = sorted(remove_repeated_passages(documents(spark, rows), 35).collect())
    patch_chunk_size(monkeypatch, 100)
    chunked_df = remove_repeated_passages(documents(spark, rows), 35)
    assert_equals_brute_force(chunked_df, rows, 35)
    assert sorted(chunked_df.collect()) == expected
