"""Secrets in texts, with false positives removed by a random forest.

Broad patterns propose candidates, also several in one unbroken run of characters. A forest trained on labelled findings then tells secrets
from look-alikes by the candidate's length, its character transitions, how much of it is
dictionary words, the path of its document and the words beside it.
"""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import durable, ship_code

RUN = re.compile(r"\S+")
# An unbroken run of at least eight characters with a digit or an assignment, or of twenty.
CANDIDATE = re.compile(r"(?=\S*[0-9=]|\S{20})\S{8,}")
# Words that announce a secret, and how many runs after one may be what stands between them.
KEY_WORD = re.compile(r"passw(?:or)?d|passphrase|passcode|pwd|secret|token|credential|api[_-]?key", re.I)
RUNS_AFTER_KEY_WORD = 2
# The values in a run: what is quoted, the password in an address, or what stands between
# quotes, commas, braces and assignments. Equals signs at the end of a value are padding.
VALUE = re.compile(
    r"""(?<=["'`])[^\s"'`,=:]+=*(?=["'`])|(?<=:)[^\s"'`,;&{}<>=:/@]+(?=@)|[^\s"'`,;&{}<>=:]+(?:=+(?![^\s"'`,;&{}<>]))?"""
)
EDGES = "\"'`.,;:!?()[]{}<>*&$%#|~"
NEIGHBOURS_BEFORE, NEIGHBOURS_AFTER, LOOK_AROUND = 3, 1, 80
NEIGHBOUR_BUCKETS, PATH_BUCKETS = 64, 16

CANDIDATE_SCHEMA = "doc_id long, start long, length long, features array<double>"


def read_dictionary(path: str) -> list[str]:
    """Whole words of four letters and more from a vocabulary file with word ends."""
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    return sorted(t.removesuffix("</w>") for t in tokens if t.endswith("</w>") and len(t) >= 8 and t[:-4].isalpha())


class Features:
    """Turns a candidate and its surroundings into numbers."""

    def __init__(self, words: list[str]) -> None:
        self.words = frozenset(words)
        self.longest = max(map(len, words), default=0)
        pairs = Counter(p for w in words for p in zip(w, w[1:]))
        firsts = Counter(a for w in words for a in w[:-1])
        self.likelihood = {p: math.log(n / firsts[p[0]]) for p, n in pairs.items()}
        self.unseen = min(self.likelihood.values(), default=0.0) - 1

    def dictionary_share(self, value: str) -> float:
        """Share of the characters in dictionary words, longest words first from the left."""
        low, at, covered = value.lower(), 0, 0
        while at < len(low):
            size = next((n for n in range(min(self.longest, len(low) - at), 3, -1) if low[at : at + n] in self.words), 0)
            covered += size
            at += size or 1
        return covered / max(len(low), 1)

    def of(self, value: str, before: list[str], after: list[str], path: str) -> list[float]:
        low, size = value.lower(), max(len(value), 1)
        steps = [self.likelihood.get(p, self.unseen) for p in zip(low, low[1:])]
        kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o" for c in value]
        numbers = [
            float(len(value)),
            sum(steps) / max(len(steps), 1),
            sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
            self.dictionary_share(value),
            len(set(value)) / size,
            *(kinds.count(k) / size for k in "dulo"),
        ]
        beside = [0.0] * NEIGHBOUR_BUCKETS
        for word in before[-NEIGHBOURS_BEFORE:] + after[:NEIGHBOURS_AFTER]:
            beside[zlib.crc32(word.strip(EDGES).lower().encode()) % NEIGHBOUR_BUCKETS] = 1.0
        parts = [0.0] * PATH_BUCKETS
        for part in re.split(r"[/\\.:_-]+", path.lower()):
            parts[zlib.crc32(part.encode()) % PATH_BUCKETS] = 1.0
        return numbers + beside + parts


def candidates_in(text: str, path: str, features: Features) -> list[tuple[int, int, list[float]]]:
    """(start, length, features) of each value in the runs that may hold secrets."""
    found = []
    announced = 0
    for match in RUN.finditer(text):
        run, start = match.group(), match.start()
        key_word = KEY_WORD.search(run)
        if announced or key_word or CANDIDATE.match(run):
            before = text[max(0, start - LOOK_AROUND) : start].split()[-NEIGHBOURS_BEFORE:]
            after = text[match.end() : match.end() + LOOK_AROUND].split()
            for part in VALUE.finditer(run):
                value = part.group().strip(EDGES)
                if len(value) >= 6:
                    at = start + part.start() + len(part.group()) - len(part.group().lstrip(EDGES))
                    found.append((at, len(value), features.of(value, before, after, path)))
                before = [*before, part.group()][-NEIGHBOURS_BEFORE:]
        # A value ends the reach of a key word; a sign or short word between them does not.
        announced = RUNS_AFTER_KEY_WORD if key_word else max(announced - 1, 0) if len(run) < 6 else 0
    return found


def candidates(docs: DataFrame, words: list[str], path_column: str | None = None) -> DataFrame:
    """(doc_id, start, length, features) of every candidate in the whole texts of `docs`."""
    ship_code(__name__)
    path = F.coalesce(F.col(path_column).cast("string"), F.lit("")) if path_column else F.lit("")

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features(words)
        for batch in batches:
            rows = [
                (doc_id, *found)
                for doc_id, text, where in zip(batch["doc_id"], batch["text"], batch["path"])
                for found in candidates_in(text, where, features)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "features"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), "text", path.alias("path")).where(F.col("text").isNotNull())
    return texts.mapInPandas(propose, CANDIDATE_SCHEMA)


def fit(findings: DataFrame, words: list[str], path_column: str | None = None, trees: int = 60, depth: int = 8) -> RandomForestClassificationModel | None:
    """Train on labelled findings: texts in which characters `start` to `start + length` were found.

    `findings` has doc_id, text, start, length and is_secret (0 or 1), a row per finding.
    Findings that the candidate pattern does not propose are of no use and left out. Without
    findings of both labels there is no model.
    """
    proposed = candidates(findings, words, path_column)
    known = findings.select("doc_id", F.col("start").cast("long"), F.col("length").cast("long"), F.col("is_secret").cast("double").alias("label"))
    rows = proposed.join(known.where("label IS NOT NULL"), ["doc_id", "start", "length"]).select("label", array_to_vector("features").alias("features"))
    rows = durable(rows)
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(rows)


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel | None, words: list[str], path_column: str | None = None, min_score: float = 0.5) -> DataFrame:
    """(doc_id, start, length, score): where secrets stand in the texts; never the secrets themselves.

    Positions count characters from 0. Null and empty texts have none. Repeated rows repeat
    their findings, and rows without a doc_id are reported with a null one. Without a model
    nothing is reported.
    """
    if model is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, start long, length long, score double")
    scored = model.transform(candidates(docs, words, path_column).withColumn("features", array_to_vector("features")))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "start", "length", score.alias("score")).where(F.col("score") >= min_score)


def default_dictionary(tokenizer_dir: str) -> list[str]:
    """Words of the word-level vocabulary in a folder of public tokenizers."""
    return read_dictionary(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
