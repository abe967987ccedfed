import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickembed.llm import packing, queries, tokenizing
from clickembed.llm.packing import (
    choose_fill_level,
    pack_documents,
    explode_packed_pieces,
)
from clickembed.llm.tokenizing import TokenizerFile
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    make_prose,
)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def test_chosen_fill_level_minimises_sum_of_squares():
    rng = np.random.default_rng(11)
    for _ in range(500):
        counts = np.pad(rng.integers(0, 4, 11), 1)
        length = int(rng.integers(1, 13))
        sum_of_squares = {}
        for level in [0, *np.flatnonzero(counts[: 13 - length])]:
            new_counts = counts.copy()
            new_counts[level] -= 1
            new_counts[level + length] += 1
            sum_of_squares[level] = np.square(new_counts[1:-1]).sum()
        assert choose_fill_level(counts, length) == min(
            sum_of_squares, key=lambda level: (sum_of_squares[level], -level)
        )


@pytest.mark.parametrize(
    ("name", "by_word", "gap"),
    [("word_bpe_49k.json", True, 0), ("byte_bpe_50k.json", False, 100)],
)
def test_every_token_is_packed_exactly_once(spark, name, by_word, gap):
    rng = random.Random(12)
    path = tokenizer_path(name)
    rows = [
        *make_edge_case_rows(rng),
        *[(doc_id, make_prose(rng, rng.randint(1, 70))) for doc_id in range(300)],
    ]
    packed = pack_documents(
        documents(spark, rows), TokenizerFile(path, by_word), 1, 100, gap, pad_id=7
    ).collect()

    token_counts = Counter()
    for sequence in packed:
        ids, offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            piece_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            token_counts.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            )
            offset += piece.length
        assert offset == sequence.n_tokens <= 100
        assert ids[offset:] == [7] * (
            0 if offset in (1, 2, 4, 8, 16, 32, 64) else 100 - offset
        )
    encoded = zip(rows, token_ids(path, [text for _, text in rows]))
    assert token_counts == Counter(
        (row[0], len(ids), *token) for row, ids in encoded for token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in packed}) == len(packed)
    if gap == 0:
        assert sum(sequence.n_tokens < 100 for sequence in packed) <= 3
    else:
        assert all(
            piece.start % 100 == 0 for sequence in packed for piece in sequence.pieces
        )


def test_splits_documents_when_open_sequence_limit_is_reached(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_SEQUENCES", 20)
    rng, open_sequences, closed = random.Random(14), packing._OpenSequences(100), []
    lengths = [
        rng.choice([rng.randint(51, 100), rng.randint(1, 100)]) for _ in range(2000)
    ]
    for doc_id, length in enumerate(lengths):
        closed += open_sequences.place(
            packing._Piece(doc_id, 0, length, np.arange(length, dtype="<u4").tobytes())
        )
        assert open_sequences.counts.sum() == open_sequences.n_open <= 20
    assert all(sum(piece.length() for piece in sequence) == 100 for sequence in closed)
    pieces = sorted(
        piece for sequence in closed + open_sequences.close_all(0) for piece in sequence
    )
    assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == [
        n for k in lengths for n in range(k)
    ]


def test_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_IDS", 3000)
    rng = random.Random(13)
    fragments = [*"aZΣİß'7.,!~ \n\t\x0b\x1c  ́\0😀", "'s", "the", "<|endoftext|>"]
    encode = tokenizing._CachingWordEncoder(Tokenizer.from_file(tokenizer_path()))
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)]
    actual = []
    for batch_start in range(0, len(texts), 50):
        ids, offsets = encode(pa.array(texts[batch_start : batch_start + 50]))
        actual += [
            [*ids[start:end].tolist(), 1] for start, end in zip(offsets, offsets[1:])
        ]
    assert actual == token_ids(tokenizer_path(), texts)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="keeps white space"):
        TokenizerFile(tokenizer_path("byte_bpe_50k.json"), by_word=True).ship(spark)


def test_empty_input_returns_no_sequences(spark):
    assert (
        explode_packed_pieces(
            pack_documents(documents(spark, []), TokenizerFile(tokenizer_path()), 1)
        ).collect()
        == []
    )


def test_report_has_correct_checksums_and_low_padding(spark, data_dir):
    docs = queries.read(spark, data_dir, "documents").collect()
    ids_by_doc = dict(
        zip(
            [row.doc_id for row in docs],
            token_ids(tokenizer_path(), [row.text for row in docs]),
        )
    )
    report = queries.packing(spark, data_dir)
    pieces = report.collect()
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids) and piece.doc_tokens == len(
            ids_by_doc[piece.doc_id]
        )
    n_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(piece.length for piece in pieces)
        == n_tokens
        > 0.98 * 2048 * len({p.sequence_id for p in pieces})
    )
    assert "Exchange" not in get_executed_plan(report)
