import numpy as np
import pytest

from churnwise.llm.components import components
from churnwise.llm.simhash import SEGMENTS, error_patterns, fingerprint, golay_keys, near_duplicate_groups, near_duplicate_links


def test_fingerprints_within_two_bits_share_a_key():
    rng = np.random.default_rng(3)
    errors = error_patterns()
    for _ in range(300):
        a = rng.integers(-(2**63), 2**63 - 1)
        flips = rng.choice(64, 2, replace=False)
        b = np.int64(a) ^ np.int64(np.uint64(sum(1 << int(i) for i in flips)).astype(np.int64))
        rows, keys = golay_keys(np.array([a, b], dtype=np.int64), errors)
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_each_segment_gives_at_most_six_codewords():
    rows, _ = golay_keys(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 500), error_patterns())
    assert np.bincount(rows).max() <= 6 * len(SEGMENTS)


@pytest.mark.parametrize("distance", [1, 2])
def test_groups_equal_brute_force(spark, distance):
    rng = np.random.default_rng(distance)
    prints = set()
    for start in rng.integers(-(2**63), 2**63 - 1, 20).tolist():
        for _ in range(15):
            prints.add(start)
            bit = int(rng.integers(64))
            start ^= (1 << bit) if bit < 63 else -(1 << 63)
    prints = sorted(prints)
    table = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fp long, node long")
    found = {r.node: r.component for r in components(near_duplicate_links(table, distance)).collect()}
    unsigned = np.array(prints, dtype=np.int64).view(np.uint64)
    labels = np.arange(len(prints))
    for _ in prints:
        for i in range(len(prints)):
            near = np.bitwise_count(unsigned ^ unsigned[i]) <= distance
            labels[near] = labels[near].min()
    assert [found.get(i, i) for i in range(len(prints))] == labels.tolist()


def test_fingerprint_ignores_ascii_case_and_spacing():
    assert fingerprint("One two\tTHREE  four", 3) == fingerprint("one two three four", 3)
    assert fingerprint("É a b", 3) != fingerprint("é a b", 3)
    assert fingerprint(" \n", 3) == 0


def test_odd_rows(odd_documents, no_documents):
    rows = {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicate_groups(odd_documents).collect()}
    assert {(1, "0" * 16, 1), (2, "0" * 16, 1), (3, "0" * 16, 1)} <= rows
    assert {c for i, _, c in rows if i == 4} == {4}
    assert {c for i, _, c in rows if i is None} == {None}
    assert near_duplicate_groups(no_documents).count() == 0
