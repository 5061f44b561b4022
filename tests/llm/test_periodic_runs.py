"""Runs and common extensions against direct searches, on random words that repeat often."""

import random

import numpy as np
import pytest

from churnwise.llm.periodic_runs import CommonExtensions, collapse_periodic_runs, find_runs


def _brute(words, least_periods=3, least_words=24):
    """All runs by trying every period and place."""
    found = {}
    for q in range(1, len(words) // least_periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if i > start and length >= max(least_words, least_periods * q):
                found.setdefault((start, length), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def _texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        while len(words) < rng.choice([0, 5, 40, 200, 600]):
            part = [rng.randrange(1, rng.choice([2, 3, 50])+1) for _ in range(rng.randrange(1, 40))]
            words += part * rng.choice([1, 1, 2, 3, 9, 30]) + part[: rng.randrange(len(part))]
        yield np.array(words, dtype=np.int64)


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_brute_force(seed):
    texts = list(_texts(seed, 40))
    for words, runs in zip(texts, find_runs(texts)):
        assert [tuple(r) for r in runs.tolist()] == _brute(words.tolist())


def test_common_extensions_equal_direct_comparison():
    texts = list(_texts(9, 12))
    words = np.concatenate([[0], *(np.append(t, 0) for t in texts)])
    owner = np.repeat(np.arange(len(texts) + 1), [len(t) + 1 for t in texts] + [1])
    extend, rng = CommonExtensions(words, owner), random.Random(2)
    for k, text in enumerate(texts):
        base = 1 + sum(len(t) + 1 for t in texts[:k])
        pairs = [rng.sample(range(len(text)), 2) for _ in range(200 if len(text) > 1 else 0)]
        if not pairs:
            continue
        left, right = np.array(pairs).T
        for i, j, n in zip(left, right, extend(left + base, right + base)):
            m = 0
            while max(i, j) + m < len(text) and text[i + m] == text[j + m]:
                m += 1
            assert n == m


def test_repeated_phrases_collapse_to_one(documents):
    phrase = "buy two get one free today"
    rows = documents([(1, f"Offer: {phrase * 0}" + f"{phrase} " * 12 + "end"), (2, "plain\ttext  stays")])
    found = {r.doc_id: r for r in collapse_periodic_runs(rows).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 72, 6)]
    assert found[1].text == f"Offer: {phrase} end"
    assert found[2].runs == [] and found[2].text == "plain text stays"


def test_odd_rows(odd_documents, no_documents):
    rows = collapse_periodic_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[1].n_words, by_id[1].runs, by_id[1].text) == (0, [], "")
    assert [tuple(r) for r in by_id[5].runs] == [(0, 30_000, 1)] and by_id[5].text == "a"
    assert collapse_periodic_runs(no_documents).count() == 0
