"""Which tokens of one tokenizer stand for which tokens of another, document by document.

Both tokenizers cut the same text. Where a token of each ends at the same byte, the text can
be cut, and the tokens between two such cuts form a group. Tokens of a group are linked. How
many documents link two ids shows how reliable the link is.

The tokenizers' own spans give the cuts between characters. They cannot show cuts inside a
character that several tokens share; the bytes that the tokens stand for do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnwise.llm.common import document_texts, ship_code, stored

ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
# Neither tokenizer has a token across a space that follows a printed character, so texts are
# aligned in the units between such places and each different unit is tokenised once.
UNIT_START = re.compile(r"(?<=\S)(?= +\S)")
UNITS_KEPT = 250_000
TEXTS_AT_ONCE = 512
TEXT_BITS = 54  # for a linked pair, with the text's number above it
# Documents whose links are looked up together.
CHUNK_ROWS = 4096


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, other bytes for the characters from
    U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenTable:
    """What the ids of a vocabulary stand for: bytes, their number, and the id as text."""

    def __init__(self, entries: list[bytes]) -> None:
        self.bytes = np.array([*entries, None], dtype=object)[:-1]
        self.sizes = np.array([len(e) for e in entries], dtype=np.int64)
        self.names = np.array([str(i) for i in range(len(entries))], dtype=object)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class TokenAligner:
    """Aligns texts as cut by a byte-level BPE vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, byte_level_json: str, piece_model: bytes) -> None:
        self.a = Tokenizer.from_str(byte_level_json)
        self.a.encode_special_tokens = True  # in a text, special tokens are ordinary characters
        self.b = SentencePieceProcessor(model_proto=piece_model)
        symbols = byte_symbols()
        entries = [b""] * self.a.get_vocab_size(with_added_tokens=True)
        for token, number in self.a.get_vocab(with_added_tokens=True).items():
            entries[number] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        self.of_a = TokenTable(entries)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.of_b = TokenTable([bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces])
        self._forget()

    def _forget(self) -> None:
        """Start without known units. Unit i has groups[i] as text, a row of counts and a range of links."""
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Columns: A's tokens, B's tokens, groups, links, and whether the tokens give back the unit.
        self.counts = np.zeros((0, 5), dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)

    def _ends(self, text: str, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of A's tokens, then B's, for a text that starts with a space.

        None if the tokens do not give back the text.
        """
        a = self.a.encode(text, add_special_tokens=False)
        a_ids = np.array(a.ids, dtype=np.int64)
        if len(raw) == len(text):
            # Each character is one byte, so a token's span is as long as its bytes.
            b_ids = np.array(self.b.encode(text[1:]), dtype=np.int64)
        else:
            b = np.array([(p.id, p.end) for p in self.b.encode(text[1:], return_type="proto").pieces], dtype=np.int64).reshape(-1, 2)
            b_ids = b[:, 0]
        if b"".join(self.of_a.bytes[a_ids].tolist()) != raw or b"".join(self.of_b.bytes[b_ids].tolist()) != raw:
            return None
        a_bytes, b_bytes = np.cumsum(self.of_a.sizes[a_ids]), np.cumsum(self.of_b.sizes[b_ids])
        if len(raw) == len(text):
            return a_ids, a_bytes, b_ids, b_bytes
        spans = np.array(a.offsets, dtype=np.int64).reshape(-1, 2)
        code = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        a_ends = np.append(0, np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)))[spans[:, 1]]
        b_ends = b[:, 1] + 1  # B's spans leave out the space in front
        # Spans cannot tell apart the tokens of one character, but their bytes can.
        a_inside, b_inside = np.append(spans[1:, 0] < spans[:-1, 1], False), self.of_b.sizes[b_ids] == 1
        a_ends[a_inside], b_ends[b_inside] = a_bytes[a_inside], b_bytes[b_inside]
        return a_ids, a_ends, b_ids, b_ends

    def _learn(self, units: list[str]) -> None:
        """Align units that are not known yet, many in one text."""
        text = "".join(units)
        raw = text.encode()
        found = self._ends(text, raw)
        if found is None:
            if len(units) > 1:
                self._learn(units[: len(units) // 2])
                self._learn(units[len(units) // 2 :])
            else:
                self._add(units, [""], np.zeros((1, 5), dtype=np.int64), self.links[:0])
            return
        a_ids, a_ends, b_ids, b_ends = found
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        n_a, n_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        sizes = [len(u) for u in units] if len(raw) == len(text) else [len(u.encode()) for u in units]
        last = np.searchsorted(cuts, np.cumsum(sizes)) + 1  # groups up to each unit's end

        # Each token of A is linked with all of B's tokens in its group.
        partners = n_b[a_group]
        links = (np.repeat(a_ids, partners) << 32) + b_ids[_spread((np.cumsum(n_b) - n_b)[a_group], partners)]
        totals = np.stack([n_a, n_b, np.ones_like(n_a), n_a * n_b], axis=1).cumsum(axis=0)[last - 1]
        counts = np.diff(totals, axis=0, prepend=0)

        # The groups as text: A's ids, then B's, each followed by its separator.
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        closes = np.append(side[1:] != side[:-1], True)
        words = np.empty((len(order), 2), dtype=object)
        words[:, 0] = np.concatenate([self.of_a.names[a_ids], self.of_b.names[b_ids]])[order]
        words[:, 1] = np.array([",", "|", ";"], dtype=object)[closes * (1 + side % 2)]
        flat, ends = words.ravel().tolist(), (2 * (totals[:, 0] + totals[:, 1])).tolist()
        groups = ["".join(flat[start : end - 1]) for start, end in zip([0, *ends], ends)]
        self._add(units, groups, np.column_stack([counts, np.ones(len(units), dtype=np.int64)]), links)

    def _add(self, units: list[str], groups: list[str], counts: np.ndarray, links: np.ndarray) -> None:
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units))))
        self.groups += groups
        self.counts = np.concatenate([self.counts, counts])
        self.links = np.concatenate([self.links, links])

    def align(self, texts: list[str]) -> pd.DataFrame:
        """n_a, n_b, n_groups, n_links, groups, pairs and times of each text, as `align_tokens` has them."""
        if len(self.known) > UNITS_KEPT:
            self._forget()
        split = [UNIT_START.split(" " + text) if text else [] for text in texts]
        new = list({unit: None for units in split for unit in units if unit not in self.known})
        # A unit that ends in white space would run into the next one.
        for unit in new:
            if unit[-1].isspace():
                self._learn([unit])
        for one_byte in (True, False):
            plain = [unit for unit in new if unit.isascii() == one_byte and not unit[-1].isspace()]
            for start in range(0, len(plain), 10_000):
                self._learn(plain[start : start + 10_000])

        sizes = np.array([len(units) for units in split])
        unit = np.fromiter((self.known[u] for units in split for u in units), dtype=np.int64, count=sizes.sum())
        text = np.repeat(np.arange(len(texts)), sizes)
        lost = np.bincount(text[self.counts[unit, 4] == 0], minlength=len(texts)) > 0
        unit, text = unit[~lost[text]], text[~lost[text]]
        totals = np.zeros((len(texts), 4), dtype=np.int64)
        np.add.at(totals, text, self.counts[unit, :4])
        out = pd.DataFrame(totals, columns=["n_a", "n_b", "n_groups", "n_links"])
        ends, places = np.cumsum(np.bincount(text, minlength=len(texts))).tolist(), unit.tolist()
        out["groups"] = [";".join([self.groups[i] for i in places[start:end]]) for start, end in zip([0, *ends], ends)]

        n_links = self.counts[unit, 3]
        links = self.links[_spread((np.cumsum(self.counts[:, 3]) - self.counts[:, 3])[unit], n_links)]
        keys, times = np.unique((np.repeat(text, n_links) << TEXT_BITS) + links, return_counts=True)
        edges = np.searchsorted(keys, np.arange(1, len(texts)) << TEXT_BITS)
        out["pairs"] = np.split(keys & ((1 << TEXT_BITS) - 1), edges)
        out["times"] = np.split(times, edges)
        return out


def align_tokens(docs: DataFrame, tokenizer_dir: str, byte_level: str = "byte_bpe_50k", pieces: str = "piece_bpe_32k") -> DataFrame:
    """One row per document with its aligned tokens.

    - n_a, n_b: tokens of either tokenizer; n_groups; n_links: linked pairs of tokens.
    - groups: the ids as `a1,a2|b1;a3|b2,b3`, in order.
    - pairs, times: different linked pairs of ids, each as A's id * 2^32 + B's, and how often.

    Tokenizer A reads a space and the text, as B puts one in front by itself. Null and empty
    texts, and those that one of the tokenizers cannot give back, have zeros and empty lists.
    """
    ship_code(__name__)
    with open(os.path.join(tokenizer_dir, f"{byte_level}.json"), encoding="utf-8") as a, open(os.path.join(tokenizer_dir, f"{pieces}.model"), "rb") as b:
        files = a.read(), b.read()

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = TokenAligner(*files)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start : start + TEXTS_AT_ONCE]
                aligned = aligner.align(part["text"].tolist())
                aligned.insert(0, "doc_id", part["doc_id"].astype("Int64").to_numpy())
                yield aligned

    return document_texts(docs).mapInPandas(work, ALIGNED_SCHEMA)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """`aligned` without pairs and times, but with n_best and count_sum.

    A pair's count is the number of documents that link it. count_sum adds the counts of all
    the document's links; n_best is the number of links whose count is the highest that their
    first id has with any other (ties included).

    Counts are looked up once per chunk of documents, not per document, so that pairs found
    in nearly every document cause no large groups.
    """
    rows = stored(aligned.withColumn("chunk", F.floor(F.monotonically_increasing_id() / CHUNK_ROWS)))
    pair_rows = rows.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count("*").alias("n"))
    in_chunks = stored(pair_rows)
    counts = in_chunks.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    looked_up = in_chunks.select("chunk", "pair").join(judged, "pair")
    kept = [f for f in rows.schema if f.name not in ("pairs", "times", "chunk")]

    def total(docs: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        counted = counted.sort_values("pair")
        pairs, count, best = (counted[c].to_numpy() for c in ("pair", "count", "best"))
        n_best, count_sum = [], []
        for ids, times in zip(docs["pairs"], docs["times"]):
            place = np.searchsorted(pairs, ids)
            n_best.append(int(times[best[place].astype(bool)].sum()) if len(ids) else 0)
            count_sum.append(int((count[place] * times).sum()) if len(ids) else 0)
        return docs[[f.name for f in kept]].assign(n_best=n_best, count_sum=count_sum)

    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return rows.groupBy("chunk").cogroup(looked_up.groupBy("chunk")).applyInPandas(total, schema)
