"""Removal of long byte strings that occur more than once in a corpus.

Suffixes are compared by polynomial hashes of their prefixes, so any two stretches of bytes
are compared in constant time, whatever their length. Instead of sorting every suffix, each
window of the wanted length is filed under an anchor: the 32 bytes in it with the smallest
hash. Equal windows have equal anchors, and one anchor serves about 185 windows. For all
anchors at once, the common extension around equal ones is narrowed down: windows whose
whole surroundings are equal are settled together, and only where surroundings differ are
they split into smaller ranges, down to single windows. A second, independent hash of the
bytes themselves confirms every match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import batches_of, durable, ship_code, stored

ANCHOR_BYTES = 32
# Where surroundings differ, windows are split into ranges of so many, then into single ones.
NARROW = 24
# Longer texts are read in parts of so many windows.
PART = 1 << 20
# Texts and ranges go to Python in batches of so many, to spare an executor's memory.
BATCH = 1000
POSITION_MASK = np.uint64((1 << 21) - 1)
FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64

DOCUMENT = ["doc", "text_hash"]
RANGE_SCHEMA = "doc long, text_hash long, anchor long, first long, last long, key long, whole long"


class PrefixHashes:
    """Polynomial hashes modulo 2^64 of prefixes, and from them of any stretch, of byte strings."""

    def __init__(self, longest: int) -> None:
        self.letters = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers = self._powers(FACTOR, longest + 1)
        self.inverse = self._powers(pow(FACTOR, -1, 1 << 64), longest + 1)

    @staticmethod
    def _powers(factor: int, count: int) -> np.ndarray:
        steps = np.full(count, factor, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        found = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.letters[data] * self.powers[: len(data)], out=found[1:])
        return found

    def stretch(self, prefixes: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice, shift: np.ndarray | slice) -> np.ndarray:
        """Well-mixed hashes of the stretches from `start` to `end`; `shift` has their starts."""
        found = (prefixes[end] - prefixes[start]) * self.inverse[shift]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        return found


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each `reach` values in a row, from running minima of blocks."""
    padded = np.full(-(-len(values) // reach) * reach, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, reach)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - reach + 1
    return np.minimum(back[:count], onward[reach - 1 : reach - 1 + count])


def anchored_ranges(data: bytes, length: int, hashes: PrefixHashes) -> list[np.ndarray]:
    """The text's windows of `length` bytes as ranges that share an anchor.

    Returns the columns anchor, first, last, key (the anchor's hash) and whole (a hash of all
    bytes in the range and of the anchor's place in it).
    """
    found = []
    for begin in range(0, len(data) - length + 1, PART):
        part = np.frombuffer(data, dtype=np.uint8)[begin : begin + PART + length - 1]
        count = len(part) - ANCHOR_BYTES + 1
        grams = hashes.stretch(hashes.prefixes(part), slice(count), slice(ANCHOR_BYTES, None), slice(count))
        ordered = (grams & ~POSITION_MASK) | np.arange(count, dtype=np.uint64)  # of equal ones, the first
        anchor = (smallest_in_reach(ordered, length - ANCHOR_BYTES + 1) & POSITION_MASK).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.append(first[1:], len(anchor)) - 1
        anchor = anchor[first]
        places = zip((first + begin).tolist(), (last + begin).tolist(), (anchor - first).tolist())
        whole = [xxhash.xxh3_64_intdigest(data[a : b + length], left) for a, b, left in places]
        found.append((anchor + begin, first + begin, last + begin, grams[anchor].view(np.int64), np.array(whole, dtype=np.uint64).view(np.int64)))
    return [np.concatenate(column) for column in zip(*found)]


def narrower_ranges(context: bytes, anchor: int, first: int, last: int, width: int, length: int, hashes: PrefixHashes) -> list[tuple]:
    """A range's windows split by distance from the anchor into ranges of at most `width`.

    `context` has the bytes of the range from `first` on. `key` is the hash of the bytes that
    all windows at such distances share, `whole` that of all bytes in the new range.
    """
    step = np.arange((anchor - last) // width, (anchor - first) // width + 1)
    begins = np.maximum(anchor - step * width - width + 1, first)
    ends = np.minimum(anchor - step * width, last)
    core = anchor - step * width - first
    prefixes = hashes.prefixes(np.frombuffer(context, dtype=np.uint8))
    keys = hashes.stretch(prefixes, core, core - width + 1 + length, core) ^ step.astype(np.uint64)
    return [
        (anchor, a, b, key, np.uint64(xxhash.xxh3_64_intdigest(context[a - first : b - first + length], anchor - a)).astype(np.int64))
        for a, b, key in zip(begins.tolist(), ends.tolist(), keys.view(np.int64).tolist())
    ]


def _settled_and_open(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges that occur again as a whole, and those that may partly do.

    Equal ranges are counted before anything is joined, and one of them stands for all when
    they are compared with others of their key. So no group of copies is gathered in a task.
    """
    met = durable(ranges.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    ranges = stored(ranges.join(met, "key"))
    one = F.min(F.struct(*DOCUMENT, "anchor", "first", "last")).alias("one")
    same = durable(ranges.groupBy("key", "whole").agg(F.count("*").alias("n"), one))
    again = durable(same.where("n > 1").select("key", "whole"))
    settled = ranges.join(again, ["key", "whole"]).select(*DOCUMENT, "first", "last")
    varied = durable(same.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    return settled, same.join(varied, "key").select("one.*")


def _by_document(ranges: DataFrame, *columns: str) -> DataFrame:
    return ranges.groupBy(*DOCUMENT).agg(F.collect_list(F.struct(*columns)).alias("ranges"))


def _bytes_of(data: Column, offset: Column | int, first: Column, last: Column, length: int) -> Column:
    """The bytes of the windows from `first` to `last`, in data that starts at `offset`."""
    return F.substring(data, (first - offset + 1).cast("int"), (last - first + length).cast("int"))


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """(doc, text_hash, first, last): windows of `length` bytes that also start elsewhere.

    `texts` has doc, text_hash and data (binary). Matches never cross documents.
    """
    ship_code(__name__)

    columns = ["doc", "text_hash", "anchor", "first", "last", "key", "whole"]

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["data"].map(len)
            long_enough = batch[sizes >= length]
            hashes = PrefixHashes(min(max(sizes, default=0), PART + length))
            found = [anchored_ranges(bytes(data), length, hashes) for data in long_enough["data"]]
            if found:
                counts = [len(f[0]) for f in found]
                owners = [long_enough[c].to_numpy().repeat(counts) for c in DOCUMENT]
                yield pd.DataFrame(dict(zip(columns, owners + [np.concatenate(c) for c in zip(*found)])))

    def narrowed(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            hashes = PrefixHashes(2 * length)
            for batch in batches:
                rows = [
                    (r.doc, r.text_hash, *piece)
                    for r in batch.itertuples(index=False)
                    for piece in narrower_ranges(bytes(r.context), r.anchor, r.first, r.last, width, length, hashes)
                ]
                yield pd.DataFrame(rows, columns=columns)

        return split

    settled, unsettled = _settled_and_open(stored(texts.mapInPandas(anchored, RANGE_SCHEMA)))

    # The bytes around the ranges that are still open; from here on the texts are not needed.
    wanted = _by_document(unsettled, "anchor", "first", "last").hint("shuffle_hash")
    context = F.transform(
        "ranges", lambda r: F.struct(r["anchor"], r["first"], r["last"], _bytes_of(F.col("data"), 0, r["first"], r["last"], length))
    )
    contexts = stored(texts.join(wanted, DOCUMENT).select(*DOCUMENT, F.inline(context).alias("anchor", "first", "last", "context")))
    partly, unsettled = _settled_and_open(stored(contexts.mapInPandas(narrowed(NARROW), RANGE_SCHEMA)))

    around = contexts.withColumnsRenamed({"first": "begin", "last": "end"})
    inner = around.join(unsettled, [*DOCUMENT, "anchor"]).where("first BETWEEN begin AND end")
    cut = inner.select(*DOCUMENT, "anchor", "first", "last", _bytes_of(F.col("context"), F.col("begin"), F.col("first"), F.col("last"), length).alias("context"))
    singly, _ = _settled_and_open(stored(cut.mapInPandas(narrowed(1), RANGE_SCHEMA)))
    return settled.unionByName(partly).unionByName(singly)


def without_ranges(data: bytes, ranges: Iterable[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """The bytes outside all windows of the (first, last) ranges, and how many separate runs were removed."""
    kept, runs, end = [], 0, 0
    for first, last in sorted(ranges):
        if first > end or runs == 0:
            kept.append(data[end:first])
            runs += 1
        end = max(end, last + length)
    kept.append(data[end:])
    return b"".join(kept), runs


def repetition_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of each row.

    Every byte covered by a string of `length` bytes that also starts anywhere else, in the
    same document or another, is removed; all occurrences go. A null text is empty. Repeated
    rows count as documents of their own, so their texts are repetitions of each other.
    """
    ship_code(__name__)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    texts = docs.select("doc_id", doc.alias("doc"), F.xxhash64(data).alias("text_hash"), data.alias("data"))

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def remove(datas: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for data, first, last in zip(datas, firsts, lasts):
            ranges = [] if first is None else zip(first.tolist(), last.tolist())
            kept, runs = without_ranges(bytes(data), ranges, length)
            rows.append((len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256"])

    with batches_of(docs.sparkSession, BATCH):
        removed = _by_document(repeated_ranges(texts.drop("doc_id"), length), "first", "last")
        joined = texts.join(removed.hint("shuffle_hash"), DOCUMENT, "left")
        report = remove("data", "ranges.first", "ranges.last").alias("r")
        return stored(joined.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), report).select("doc_id", "n_bytes", "r.*"))
