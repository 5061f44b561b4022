import hashlib
import random
from collections import Counter

import pytest

from churnwise.llm import repeated_spans
from churnwise.llm.repeated_spans import repetition_report


def brute_force(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    rows = []
    for t in texts:
        covered = [False] * len(t)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                covered[i : i + length] = [True] * length
        runs = sum(c and not p for c, p in zip(covered, [False, *covered]))
        kept = bytes(b for b, c in zip(t, covered) if not c)
        rows.append((len(t), sum(covered), runs, hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("length", [60, 100])
def test_equal_to_brute_force(documents, length):
    rng = random.Random(length)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(40, 260))) for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choice("abcd ") for _ in range(rng.randint(5, 150))) for _ in range(5)]
        text = "".join(parts)
        if rng.random() < 0.5:  # an edit inside a copy
            text = text[:90] + "X" + text[91:]
        texts.append(text)
    texts += ["ab" * 150, "a" * 300, texts[0], texts[0][: length - 1], texts[1][:length]]
    rows = {r.doc_id: r for r in repetition_report(documents(list(enumerate(texts))), length).collect()}
    expected = brute_force([t.encode() for t in texts], length)
    assert [(rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, rows[i].kept_sha256) for i in range(len(texts))] == expected


def test_odd_rows(odd_documents, no_documents):
    rows = repetition_report(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r.doc_id: r.n_removed for r in rows} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 60_000, None: 0}
    assert repetition_report(no_documents).count() == 0


def test_rows_reach_python_in_small_batches(spark, documents, monkeypatch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, sizes, stored = spark.conf.get(setting), [], repeated_spans.stored

    def noted(df):
        sizes.append(int(spark.conf.get(setting)))
        return stored(df)

    monkeypatch.setattr(repeated_spans, "stored", noted)
    rows = repetition_report(documents([(1, "ab" * 50), (2, "ab" * 50)]), 60)
    assert sizes and max(sizes) <= 1000
    assert spark.conf.get(setting) == before
    assert {r.n_removed for r in rows.collect()} == {100}
