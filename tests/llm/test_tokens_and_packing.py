import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import packing, tokens

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_tokenizer
def test_word_by_word_ids_equal_those_of_the_whole_text():
    encoder = tokens.Encoder(tokens.read_tokenizer())
    rng = random.Random(5)
    parts = ["it's", " ", "  ", "\n", "\t", "é", "漢字", "12", "a1b", "...", " ", "\u0085", "\x1c", "we'll", "'", "x", ", ", ".\n", "End", "ß", "'s", "\r\n", "_", "$5"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(3000)]
    texts += [None, "", " ", "a " * 200_000, "b" * 600_000 + " c", " x"]
    for size in (1, 7, 4000):
        for k in range(0, len(texts) if size > 1 else 500, size):
            ids, bounds = encoder.encode(pa.array(texts[k:k + size], type=pa.string()), 2)
            for text, a, b in zip(texts[k:k + size], bounds, bounds[1:]):
                whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
                assert ids[a:b].tolist() == whole + [2], repr(text)[:80]


@pytest.mark.parametrize("counts", [np.arange(65)[::-1] * 3, np.arange(65) % 7 * 5, np.eye(65, dtype=int)[40] * 9])
def test_plan_places_every_piece_once_and_without_gaps(counts):
    size, histogram = 64, np.concatenate([[0], counts[1:]])
    plan = packing.make_plan(histogram, size)
    filled: dict[int, list] = {}
    for length in range(1, size + 1):
        ranks = np.arange(histogram[length])
        for sequence, offset in zip(*plan.place(np.full(len(ranks), length), ranks)):
            filled.setdefault(int(sequence), []).append((int(offset), length))
    assert len(filled) == plan.sequences
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size


def test_documents_of_mixed_lengths_leave_hardly_any_space():
    size, histogram = 64, np.arange(65)[::-1] * 3
    histogram[0], histogram[64] = 0, 500
    bound = -(-int((histogram * np.arange(size + 1)).sum()) // size)
    assert bound <= packing.make_plan(histogram, size).sequences <= bound * 1.01


def test_patterns_fill_the_sequence_exactly():
    patterns = packing.length_patterns(np.array([2, 3, 5, 10]), 10)
    assert {tuple(sorted(p)) for p in patterns.tolist()} == {(0, 0, 10), (0, 5, 5), (2, 3, 5)}


@needs_tokenizer
def test_packing_covers_odd_documents(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, None), (3, ""), (4, "word " * 300), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id AS length", "text AS piece")
    packed = packing.pack_documents(docs, 64, tokens.read_tokenizer()).collect()
    by_document = Counter((r.doc_id, r.piece) for r in packed)
    assert by_document[(1, 0)] == 2 and by_document[(2, 0)] == by_document[(3, 0)] == by_document[(None, 0)] == 1
    long = sorted((r for r in packed if r.doc_id == 4), key=lambda r: r.piece)
    assert all(r.length == 64 for r in long[1:]) and long[0].length <= 64
    assert [r.start for r in long] == np.cumsum([0, *[r.length for r in long[:-1]]]).tolist()
    assert packing.pack_documents(docs.limit(0), 64, tokens.read_tokenizer()).count() == 0
