"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language in order. A text's own list is
compared with each profile by how far its n-grams are out of place; the nearest wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.common import ship_code

UNDETERMINED = "und"
PROFILE_SIZE = 300
LETTER_BITS = 21  # a Unicode code point
PARTS = 64
# So many letters of a text are counted at once, to bound memory.
LETTERS_AT_ONCE = 2_000_000


class GramCounter:
    """Counts letter n-grams. Each task makes one, with its table of letters by code point."""

    def __init__(self) -> None:
        every = range(sys.maxunicode + 1)
        self.letters = np.fromiter((chr(c).isalpha() for c in every), dtype=bool, count=len(every))

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's distinct 1- to 3-grams, as numbers in order, and their counts.

        Letters are lower-cased. Anything else counts as a word edge: an edge can begin or
        end a gram, and grams never reach over one.
        """
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
        points *= self.letters[points]
        points = np.concatenate([[0], points[(points != 0) | np.append(points[1:] != 0, False)], [0]])
        parts = [self._count_part(points[i : i + LETTERS_AT_ONCE + 2]) for i in range(0, len(points) - 2, LETTERS_AT_ONCE)]
        if len(parts) == 1:
            return parts[0]
        grams, place = np.unique(np.concatenate([g for g, _ in parts] or [np.empty(0, np.int64)]), return_inverse=True)
        return grams, np.bincount(place, np.concatenate([n for _, n in parts] or [np.empty(0)]), len(grams)).astype(np.int64)

    @staticmethod
    def _count_part(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the grams around each letter but the first and last point."""
        inside = points[1:-1] != 0
        pairs = (points[:-1] << LETTER_BITS) | points[1:]
        triples = (points[:-2] << 2 * LETTER_BITS) | pairs[1:]
        found = np.sort(np.concatenate([points[1:-1][inside], pairs[:-1][inside], triples[inside]]))
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.empty(0, np.int64)
        return found[first], np.diff(first, append=len(found))


def most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The grams of a profile, most frequent first, ties in order of the gram."""
    if len(grams) > PROFILE_SIZE:
        least = np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:PROFILE_SIZE]


class Profiles:
    """Language profiles, ready to be compared with texts."""

    def __init__(self, ranked: dict[str, list[int]]) -> None:
        self.languages = np.array(sorted(ranked))
        self.grams = np.unique(np.concatenate([np.array(g, dtype=np.int64) for g in ranked.values()] or [np.empty(0, np.int64)]))
        # A row per language: the place of each gram, or one past the end if it has none.
        self.places = np.full((len(ranked), len(self.grams) + 1), PROFILE_SIZE, dtype=np.int64)
        for row, name in zip(self.places, self.languages):
            row[np.searchsorted(self.grams, ranked[name])] = np.arange(len(ranked[name]))

        self.counter = GramCounter()

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language nearest to the text, and 1 less the distance as a share of the largest possible."""
        ranked = most_frequent(*self.counter.count(text or ""))
        if not len(ranked) or not len(self.languages):
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, ranked)
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == ranked
        places = self.places[:, np.where(known, at, len(self.grams))]
        away = np.where(places < PROFILE_SIZE, np.abs(places - np.arange(len(ranked))), PROFILE_SIZE).sum(axis=1)
        best = int(np.argmin(away))
        return str(self.languages[best]), 1 - float(away[best]) / (PROFILE_SIZE * len(ranked))


def learn_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """Most frequent n-grams of each language in (text, lang), over all rows.

    Tasks count their own texts first, so that what is shuffled depends on the number of
    different n-grams. Null texts and null languages take no part.
    """
    ship_code(__name__)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = GramCounter()
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = zip(*map(counter.count, texts))
                total = pd.Series(np.concatenate(counts)).groupby(np.concatenate(grams)).sum()
                yield pd.DataFrame({"lang": lang, "gram": total.index, "n": total.to_numpy()})

    known = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # The best of each part of a language's n-grams, then the best of those: few enough for a list.
    within = Window.partitionBy("lang", F.pmod("gram", F.lit(PARTS))).orderBy(F.desc("n"), "gram")
    best = counts.withColumn("place", F.row_number().over(within)).where(F.col("place") <= PROFILE_SIZE)
    listed = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("less"), "gram"))), 1, PROFILE_SIZE)
    return {r["lang"]: r["grams"] for r in best.groupBy("lang").agg(listed["gram"].alias("grams")).collect()}


def with_language(docs: DataFrame, profiles: dict[str, list[int]], column: str = "language") -> DataFrame:
    """`docs` with a struct (lang, score) of each whole text.

    The language is `und`, with score 0, for a null text or one without letters. Equally near
    languages: the first by name.
    """
    ship_code(__name__)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Profiles(profiles)
        for texts in batches:
            yield pd.DataFrame([known.nearest(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn(column, identify(F.col("text")))
