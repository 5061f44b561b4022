import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from churnwise.llm.packing import ByteBpe, read_vocabulary
from churnwise.llm.pattern_packing import filling_patterns, fit_repeats, pack_densely, pack_patterns


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_patterns_fill_a_sequence_exactly():
    lengths = [1, 2, 3, 5, 8, 9, 10]
    brute = {(a, b, 10 - a - b) for a in [0, *lengths] for b in lengths if a <= b <= 10 - a - b and 10 - a - b in lengths}
    assert {tuple(p) for p in filling_patterns(np.array(lengths), 10).tolist()} == brute


def test_least_squares_recovers_a_histogram_made_of_patterns():
    patterns = filling_patterns(np.array([2, 3, 5, 7, 8]), 10)
    counts = np.zeros(11)
    for pattern, n in (((0, 2, 8), 40), ((0, 3, 7), 25), ((2, 3, 5), 10)):
        for length in pattern:
            counts[length] += n * (length > 0)
    used = np.zeros(11)
    for pattern, n in zip(patterns, fit_repeats(patterns, counts, tolerance=1e-9)):
        assert n >= 0
        for length in pattern:
            used[length] += n * (length > 0)
    assert used == pytest.approx(counts, abs=0.1)


@pytest.mark.parametrize("size", [1, 50, 5000])
def test_plans_use_every_piece_once_and_few_sequences(size):
    rng = random.Random(size)
    histogram = Counter(min(256, int(rng.lognormvariate(4, 1)) + 1) for _ in range(size))
    used, sequences = Counter(), 0
    for pattern, count in pack_patterns(histogram, 256):
        assert sum(pattern) <= 256
        sequences += count
        for length in pattern:
            used[length] += count
    assert used == histogram
    assert sequences <= 1.01 * sum(n * c for n, c in histogram.items()) / 256 + 1
    assert pack_patterns({}, 256) == []


def test_pieces_round_trip(documents, folder):
    docs = documents([(i, "word " * n) for i, n in enumerate([0, 1, 5, 2046, 2047, 2048, 6000, 700, 700, 30])])
    rows = pack_densely(docs, folder).toPandas()
    bpe = ByteBpe(*read_vocabulary(folder, "byte_bpe_50k"))
    for row in docs.collect():
        ids = np.append(bpe.ids(row.text), 0).astype("<u4")
        pieces = rows[rows.doc_id == row.doc_id].sort_values("piece")
        assert pieces.piece.tolist() == list(range(len(pieces)))
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() == len(ids)
        assert (pieces.length[1:] == 2048).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 2048


def test_odd_rows(odd_documents, no_documents, folder):
    rows = pack_densely(odd_documents, folder).toPandas()
    assert len(rows[rows.start == 0]) == odd_documents.count()
    assert rows[rows.doc_id == 1].doc_tokens.tolist() == [1]
    assert pack_densely(no_documents, folder).count() == 0
