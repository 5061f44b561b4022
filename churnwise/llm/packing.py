"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. The packing is planned on the
histogram of piece lengths alone: lengths are placed longest first, each into the shortest
packs that still have room (shortest-pack-first). The plan is a short list of patterns with
counts; documents join it by their rank among the pieces of their length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm.common import document_texts, durable, ship_code

PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
END_OF_DOCUMENT = 0
# The ranks' encoder takes time with the square of an unbroken run's length.
LONGEST_RUN = 1000
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Token ids of a byte-level BPE vocabulary, kept as `<name>.json` and as ranks in `<name>.tiktoken`.

    Both forms give the same ids. The ranks are faster on ordinary text; the JSON form
    takes texts with very long unbroken runs and those with special tokens.
    """

    def __init__(self, json_text: str, ranks_text: bytes) -> None:
        self.full = Tokenizer.from_str(json_text)
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_text.splitlines())}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def ids(self, text: str) -> np.ndarray:
        words = text.split()
        spaces = len(text) - sum(map(len, words)) - len(words)
        if spaces > LONGEST_RUN or max(map(len, words), default=0) > LONGEST_RUN or self.special.search(text):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self.fast.encode_to_numpy(text).astype("<u4", copy=False)


def read_vocabulary(folder: str, name: str) -> tuple[str, bytes]:
    """Both forms of a vocabulary as text: a megabyte or two, whatever the corpus."""
    with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as full, open(os.path.join(folder, f"{name}.tiktoken"), "rb") as ranks:
        return full.read(), ranks.read()


def document_pieces(docs: DataFrame, tokenizer_dir: str, vocabulary: str, sequence_tokens: int) -> DataFrame:
    """Pieces of at most `sequence_tokens` ids: (doc_id, start, length, ids_crc32, doc_tokens).

    A document's ids are those of its whole text and a closing 0. A null text is empty, so
    it has that one id.
    """
    ship_code(__name__)
    files = read_vocabulary(tokenizer_dir, vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(*files)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(bpe.ids(text), np.array([END_OF_DOCUMENT], dtype="<u4"))
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})

    return document_texts(docs).mapInPandas(cut, PIECES_SCHEMA)


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns and how often each is used, for so many pieces of each length.

    Works on counts: the number of steps depends on the capacity, not on the pieces.
    """
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by tokens filled
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            filled = min((f for f in packs if packs[f] and f + length <= capacity), default=None)
            if filled is None:
                packs[length].append(((length,), left))
                break
            pattern, count = packs[filled].pop()
            used = min(left, count)
            if count > used:
                packs[filled].append((pattern, count - used))
            packs[filled + length].append((pattern + (length,), used))
            left -= used
    return [found for filled in sorted(packs) for found in packs[filled]]


def pattern_slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first_rank, end_rank, first_sequence, offset): where pieces go by length and rank."""
    taken: dict[int, int] = defaultdict(int)
    slots, sequence = [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], taken[length] + count, sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return slots


def with_rank(pieces: DataFrame) -> DataFrame:
    """`pieces` with each row's rank from 0 among those of equal length.

    Rows are numbered within hashed parts of a length, then shifted by the rows in earlier
    parts, so that a very common length is spread over many tasks.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = split.groupBy("length", "part").agg(F.count("*").alias("n"))
    shifts = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    numbered = split.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(shifts, ["length", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def pack(docs: DataFrame, tokenizer_dir: str, vocabulary: str = "byte_bpe_50k", sequence_tokens: int = 1024) -> DataFrame:
    """Every piece with its place: the columns of `document_pieces`, sequence_id and offset.

    Each id of each row is in exactly one piece, repeated rows and rows without a doc_id
    included. In a sequence, offsets run from 0 without gaps.
    """
    spark = docs.sparkSession
    pieces = durable(document_pieces(docs, tokenizer_dir, vocabulary, sequence_tokens))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length
    slots = spark.createDataFrame(
        pattern_slots(shortest_pack_first(histogram, sequence_tokens)),
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    # The slots are bounded by the sequence length, so they can be broadcast.
    in_slot = F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1)
    placed = with_rank(pieces).alias("p").join(F.broadcast(slots.alias("s")), (F.col("p.length") == F.col("s.length")) & in_slot)
    return placed.select("p.doc_id", "start", "p.length", "ids_crc32", "doc_tokens", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
