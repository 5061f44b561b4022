"""Alignments against whole-text encodings whose tokens are compared byte by byte."""

import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnwise.llm.token_alignment import align_tokens, byte_symbols, with_link_counts

TEXTS = [
    "The house, and the   garden.\nOn we  go",
    "été ñandú 日本語 text　wide 🙂🙂👩‍👩‍👧 ½ ﬁ",
    " leading and trailing \n ",
    "tabs\t\tand\r\nreturns \x1c\x85 odd\x00 zero",
    "an <|endoftext|> inside, <s> too </s>",
    "a symbol ▁ that is lost",
    "x" * 3000 + " " * 50 + "!?" * 40,
    "the house the house",
    "", None, " ", "\n", "🙂",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def _brute(text, a, b, symbols):
    """(A ids, B ids) of each group, from whole-text encodings and decoded bytes."""
    if not text:
        return []
    raw = (" " + text).encode()
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts_a = [bytes(symbols[c] for c in a.id_to_token(i)) for i in a_ids]
    parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if b"".join(parts_a) != raw or b"".join(parts_b) != raw:
        return []
    groups, i, j = [], 0, 0
    while i < len(parts_a):
        left, right, la, lb = [a_ids[i]], [b_ids[j]], len(parts_a[i]), len(parts_b[j])
        while la != lb:
            if la < lb:
                i += 1
                left.append(a_ids[i])
                la += len(parts_a[i])
            else:
                j += 1
                right.append(b_ids[j])
                lb += len(parts_b[j])
        groups.append((left, right))
        i, j = i + 1, j + 1
    return groups


def test_alignment_equals_brute_force(documents, folder):
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    groups = {i: _brute(t, a, b, byte_symbols()) for i, t in enumerate(TEXTS)}
    links = {i: [(x, y) for left, right in g for x in left for y in right] for i, g in groups.items()}
    count = Counter(pair for found in links.values() for pair in set(found))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    aligned = align_tokens(documents(list(enumerate(TEXTS))), folder)
    rows = {r.doc_id: r for r in with_link_counts(aligned).collect()}
    assert len(rows) == len(TEXTS)
    for i, g in groups.items():
        r = rows[i]
        assert r.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g), TEXTS[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(links[i]))
        assert r.count_sum == sum(count[p] for p in links[i])
        assert r.n_best == sum(count[p] == highest[p[0]] for p in links[i])
    assert groups[1] and groups[3] and not groups[5]


def test_odd_rows(odd_documents, no_documents, folder):
    rows = with_link_counts(align_tokens(odd_documents, folder)).collect()
    assert len(rows) == odd_documents.count()
    assert {r.n_links for r in rows if r.doc_id in (1, 2)} == {0}
    assert len({r.count_sum for r in rows if r.doc_id == 4}) == 1
    assert with_link_counts(align_tokens(no_documents, folder)).count() == 0
