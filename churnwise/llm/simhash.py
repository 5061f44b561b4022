"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Two 64-bit fingerprints within two bits agree wholly on at least one of three segments, and
differ by at most two bits on the others. The perfect binary Golay code decodes each 23-bit
word to the one codeword within three bits. Of all words one bit away from a segment, the
codewords are at most six, and segments within two bits share at least one of them. An
exact segment together with such a codeword index is a join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import document_texts, durable, ship_code
from churnwise.llm.components import components

HASH_SEED = 42
SHINGLES_AT_ONCE = 100_000

# (first bit, width) of the segments, and which other segment's codeword completes the key.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
PARTNER = (1, 0, 0)

GOLAY_POLYNOMIAL = 0b110001110101
GOLAY_BITS, GOLAY_CHECK_BITS = 23, 11


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number.

    A-Z are lower-cased; ASCII white space separates words. A text with fewer words than a
    shingle is one shingle; without words the fingerprint is zero. A bit is set if more
    than half of the shingle hashes, repeats included, have it.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(first), SHINGLES_AT_ONCE):
        spans = zip(first[i : i + SHINGLES_AT_ONCE], last[i : i + SHINGLES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<i8")[0])


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word, as a polynomial over GF(2), by the Golay polynomial."""
    rest = words.copy()
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECK_BITS - 1, -1):
        rest ^= np.where((rest >> bit) & 1, GOLAY_POLYNOMIAL << (bit - GOLAY_CHECK_BITS), 0)
    return rest


def error_patterns() -> np.ndarray:
    """By remainder: the one error of at most three bits that leaves it."""
    flips = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(GOLAY_BITS), n)]
    errors = np.array(flips, dtype=np.int64)
    table = np.empty(1 << GOLAY_CHECK_BITS, dtype=np.int64)
    table[_remainders(errors)] = errors
    return table


def codeword_indices(segments: np.ndarray, width: int, errors: np.ndarray) -> np.ndarray:
    """A row per segment: the indices of the codewords nearest to it and to each one-bit change."""
    changes = np.array([0, *(1 << b for b in range(width))], dtype=np.int64)
    words = segments[:, None] ^ changes[None, :]
    return (words ^ errors[_remainders(words)]) >> GOLAY_CHECK_BITS


def golay_keys(fingerprints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row number, key) pairs; fingerprints within two bits of each other share a key."""
    bits = fingerprints.astype(np.int64)
    parts = [(bits >> first) & ((1 << width) - 1) for first, width in SEGMENTS]
    rows, keys = [], []
    for exact, partner in enumerate(PARTNER):
        near = np.sort(codeword_indices(parts[partner], SEGMENTS[partner][1], errors), axis=1)
        new = np.ones(near.shape, dtype=bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append((np.int64(exact) << 40) | (parts[exact][row] << 12) | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _meeting_points(fp: Column, max_distance: int) -> Column:
    """Values that two fingerprints share exactly if they differ by at most `max_distance` bits.

    For two bits: the fingerprint and all its one-bit changes; one of them lies midway. For
    one bit: the fingerprint without bit i, for each i.
    """
    one_bit = [F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)]
    if max_distance == 2:
        return F.array(*(F.struct(F.lit(0).alias("bit"), p.alias("value")) for p in (fp, *(fp.bitwiseXOR(b) for b in one_bit))))
    return F.array(*(F.struct(F.lit(i).alias("bit"), fp.bitwiseAND(F.bitwise_not(b)).alias("value")) for i, b in enumerate(one_bit)))


def near_duplicate_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """(a, b): links between the nodes of near fingerprints, enough to connect all of them.

    `fingerprints` has distinct (fp long, node long). Golay keys find the fingerprints that
    may have a near one. Those are verified by their meeting points: at most 65 differ from
    a point by one bit, so groups stay small, and no bucket is ever expanded into pairs.
    """
    ship_code(__name__)

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        errors = error_patterns()
        for batch in batches:
            row, key = golay_keys(batch["fp"].to_numpy(), errors)
            yield pd.DataFrame({"key": key, "fp": batch["fp"].to_numpy()[row], "node": batch["node"].to_numpy()[row]})

    keys = durable(fingerprints.mapInPandas(keyed, "key long, fp long, node long"))
    shared = durable(keys.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high").select("key"))
    candidates = keys.join(shared, "key").select("fp", "node").distinct()
    met = candidates.select("node", F.explode(_meeting_points(F.col("fp"), max_distance)).alias("at"))
    groups = met.groupBy("at").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    return groups.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).where("a <> b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each row.

    Fingerprints within `max_distance` (0 to 2) bits are linked; the component is the
    smallest doc_id that links reach, the row's own included. A null text counts as empty;
    all texts without words share fingerprint zero. Repeated rows stay. Rows without a
    doc_id link nothing and have a null component.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    ship_code(__name__)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    prints = durable(document_texts(docs).select("doc_id", simhash("text").alias("fp")))
    nodes = durable(prints.where(F.col("doc_id").isNotNull()).groupBy("fp").agg(F.min("doc_id").alias("node")))
    if max_distance == 0:
        groups = nodes.select("fp", F.col("node").alias("component_id"))
    else:
        linked = components(near_duplicate_links(nodes, max_distance))
        groups = durable(nodes.join(linked, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id")))
    hex_digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return prints.join(groups, "fp", "left").select(
        "doc_id",
        hex_digits.alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
