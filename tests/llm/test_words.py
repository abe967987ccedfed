import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickembed.functions.draws import mix64
from clickembed.llm.words import Words, bounded_slices, find, build_key_prefilter
from tests.llm.corpora import words_of

TEXTS = st.lists(
    st.none() | st.text("aab\0é😀 \n\x0b ", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [
        tokens[start:end] for start, end in zip(words.first, words.first[1:])
    ] == list(map(words_of, texts))
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_slices_cover_every_row_within_the_limit():
    weights = np.array([3, 3, 50, 1, 1, 9, 2])
    chunks = [weights[row_slice] for row_slice in bounded_slices(weights, 10)]
    assert np.array_equal(np.concatenate(chunks), weights) and all(
        chunk[:-1].sum() < 10 for chunk in chunks
    )
    assert not list(bounded_slices(weights[:0], 10))


def test_find_returns_indices_of_matching_hashes():
    hashes = mix64(np.arange(5000, dtype=np.uint64))
    keys = np.sort(hashes[::7])
    hash_indices, key_indices = find(hashes, keys, build_key_prefilter(keys))
    assert hash_indices.tolist() == list(range(0, 5000, 7)) and np.array_equal(
        keys[key_indices], hashes[hash_indices]
    )
    assert not len(find(hashes, keys[:0], build_key_prefilter(keys[:0]))[0])
