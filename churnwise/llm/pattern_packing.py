"""Packing tokenised documents into as few fixed-length sequences as possible.

The packing is planned on the histogram of document lengths alone. All patterns of two or three
lengths that fill a sequence exactly are enumerated, and non-negative least squares says how
often to repeat each so that together they use up the histogram. The repeats are rounded to
whole sequences; what they leave over is packed by best fit, longest first. Documents then join
the plan by their rank among those of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from churnwise.llm.common import document_texts, durable, ship_code
from churnwise.llm.packing import END_OF_DOCUMENT, ByteBpe, pattern_slots, read_vocabulary, with_rank

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, doc_tokens long"
Patterns = list[tuple[tuple[int, ...], int]]


def whole_documents(docs: DataFrame, tokenizer_dir: str, vocabulary: str, sequence_tokens: int) -> DataFrame:
    """Documents as pieces: (doc_id, piece, start, length, ids_crc32, doc_tokens).

    A document's ids are those of its whole text and a closing 0; a null text is empty. Only a
    document longer than a sequence is cut: all its pieces but the first fill a sequence.
    """
    ship_code(__name__, ByteBpe.__module__)
    files = read_vocabulary(tokenizer_dir, vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(*files)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(bpe.ids(text), np.array([END_OF_DOCUMENT], dtype="<u4"))
                first = (len(ids) - 1) % sequence_tokens + 1
                starts = [0, *range(first, len(ids), sequence_tokens)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), len(ids)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})

    return document_texts(docs).mapInPandas(cut, PIECES_SCHEMA)


def filling_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill a sequence exactly with two or three of the lengths, smallest first.

    One row per pattern; a pattern of two starts with length 0.
    """
    known = np.zeros(capacity + 1, dtype=bool)
    known[lengths[lengths < capacity]] = True
    known[0] = True
    first, second = np.meshgrid(np.flatnonzero(known), np.flatnonzero(known), indexing="ij")
    third = capacity - first - second
    fits = (first <= second) & (second <= third) & (second > 0)
    fits[fits] = known[third[fits]]
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, sweeps: int = 60, tolerance: float = 1e-4) -> np.ndarray:
    """Repeats x >= 0 of the patterns for which the lengths used come closest to `counts`.

    Non-negative least squares by exact steps along single patterns. Each sweep takes those
    with the largest gain that share no length, so their steps do not disturb one another.
    """
    repeats = np.zeros(len(patterns))
    if not len(patterns):
        return repeats
    left = counts.astype(np.float64)
    left[0] = 0.0
    used = np.where(patterns > 0, 1.0, 0.0)
    # Squared length of a pattern's column: equal lengths in it add up before squaring.
    equal = ((patterns[:, :1] == patterns[:, 1:2]) & (patterns[:, :1] > 0)).ravel() * 2.0 + (patterns[:, 1] == patterns[:, 2]) * 2.0
    equal += ((patterns[:, 0] == patterns[:, 2]) & (patterns[:, 0] > 0)) * 2.0
    squares = used.sum(axis=1) + equal
    order = np.arange(len(patterns)) / (1e6 * len(patterns))  # settles ties
    goal = tolerance * float(left.sum())
    for _ in range(sweeps):
        slope = left[patterns].sum(axis=1)
        step = np.maximum(slope / squares, -repeats)
        gain = step * (2 * slope - step * squares)
        ranked = np.where(gain > 1e-9, gain * (1 + order), 0.0)
        best = np.zeros(len(left))
        for column in patterns.T:
            np.maximum.at(best, column, ranked)
        best[0] = 0.0
        chosen = np.flatnonzero((ranked > 0) & (ranked >= best[patterns].max(axis=1)))
        if not len(chosen) or gain[chosen].sum() < goal:
            break
        repeats[chosen] += step[chosen]
        for column in patterns[chosen].T:
            np.subtract.at(left, column, step[chosen])
        left[0] = 0.0
    return repeats


def best_fit(histogram: dict[int, int], capacity: int) -> Patterns:
    """Patterns for the pieces, longest first, each put where it leaves the least room."""
    packs: dict[int, Patterns] = defaultdict(list)
    rooms: list[int] = []  # those in `packs`, in order

    def put(room: int, pattern: tuple[int, ...], count: int) -> None:
        if count:
            if not packs[room]:
                insort(rooms, room)
            packs[room].append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, pattern, count = capacity, (), left
            else:
                room = rooms[at]
                pattern, count = packs[room].pop()
                if not packs[room]:
                    del rooms[at]
            copies = min(room // length, left)
            used = min(count, left // copies)
            put(room - copies * length, pattern + (length,) * copies, used)
            if pattern:
                put(room, pattern, count - used)
            left -= used * copies
    return [found for room in sorted(packs) for found in packs[room]]


def pack_patterns(histogram: dict[int, int], capacity: int) -> Patterns:
    """Packing patterns and how often each is used, for so many pieces of each length.

    The work depends on the capacity, not on the number of pieces.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        counts[length] = count
    patterns = filling_patterns(np.flatnonzero(counts), capacity)
    repeats = np.rint(fit_repeats(patterns, counts)).astype(np.int64)
    plan: Patterns = []
    for at in np.argsort(-repeats, kind="stable"):
        if not repeats[at]:
            break
        pattern = tuple(int(n) for n in patterns[at] if n)
        # Rounding up may ask for more pieces than there are.
        count = int(min(repeats[at], *(counts[n] // pattern.count(n) for n in pattern)))
        if count:
            plan.append((pattern, count))
            for n in pattern:
                counts[n] -= count
    return plan + best_fit({int(n): int(counts[n]) for n in np.flatnonzero(counts)}, capacity)


def pack_densely(docs: DataFrame, tokenizer_dir: str, vocabulary: str = "byte_bpe_50k", sequence_tokens: int = 2048) -> DataFrame:
    """Every piece with its place: the columns of `whole_documents`, sequence_id and offset.

    Repeated rows and rows without a doc_id are packed like any other. In a sequence, offsets
    run from 0 without gaps.
    """
    pieces = durable(whole_documents(docs, tokenizer_dir, vocabulary, sequence_tokens))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length
    # The plan has a bounded number of rows for a sequence length, so every task can hold it.
    slots = np.array(sorted(pattern_slots(pack_patterns(histogram, sequence_tokens))), dtype=np.int64).reshape(-1, 5)
    ranks = 1 << 48
    starts = slots[:, 0] * ranks + slots[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = slots[np.searchsorted(starts, batch["length"] * ranks + batch["rank"], side="right") - 1]
            sequence = slot[:, 3] + batch["rank"] - slot[:, 1]
            yield batch.drop(columns="rank").assign(doc_id=batch["doc_id"].astype("Int64"), sequence_id=sequence, offset=slot[:, 4])

    ranked = with_rank(pieces).select(*pieces.columns, "rank")
    return ranked.mapInPandas(place, f"{PIECES_SCHEMA}, sequence_id long, offset long")
