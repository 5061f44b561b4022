import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm.packing import ByteBpe, pack, pattern_slots, read_vocabulary, shortest_pack_first


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_patterns_use_every_piece_once():
    histogram = {1024: 3, 700: 5, 300: 9, 24: 40, 1: 7}
    patterns = shortest_pack_first(histogram, 1024)
    used = Counter()
    for pattern, count in patterns:
        assert sum(pattern) <= 1024
        for length in pattern:
            used[length] += count
    assert used == histogram
    slots = pattern_slots(patterns)
    assert {n: sum(end - first for length, first, end, *_ in slots if length == n) for n in histogram} == histogram


def test_both_vocabulary_forms_give_the_same_ids(folder):
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe = ByteBpe(*read_vocabulary(folder, "byte_bpe_50k"))
    texts = ["", "a  b\n\n c", "don't we'll\t\r\n x", "été ñandú 12345 ½ ١٢", "日本語 text　wide", "🙂🙂 !?", "x" * 5000, " " * 5000 + "a", "an <|endoftext|> inside", "\x1c\x85 odd"]
    for text in texts:
        assert bpe.ids(text).tolist() == full.encode(text, add_special_tokens=False).ids, text[:20]


def test_pieces_round_trip(documents, folder):
    docs = documents([(i, "word " * n) for i, n in enumerate([0, 1, 5, 1023, 1024, 2500, 700, 700, 30])])
    rows = pack(docs, folder).toPandas()
    bpe = ByteBpe(*read_vocabulary(folder, "byte_bpe_50k"))
    for row in docs.collect():
        ids = np.append(bpe.ids(row.text), 0).astype("<u4")
        place = 0
        for piece in rows[rows.doc_id == row.doc_id].sort_values("start").itertuples():
            assert piece.start == place and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[place : place + piece.length].tobytes())
            place += piece.length
        assert place == len(ids)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 1024


def test_odd_rows(odd_documents, no_documents, folder):
    rows = pack(odd_documents, folder).toPandas()
    first = rows[rows.start == 0]
    assert len(first) == odd_documents.count()
    assert first[first.doc_id == 1].doc_tokens.tolist() == [1]
    assert pack(no_documents, folder).count() == 0
