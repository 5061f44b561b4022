"""Finding stretches of text that repeat with a fixed period, and collapsing them to one period.

A run is a stretch of words in which words one period apart are equal. A run of at least three
periods covers three places in a row of the grid 0, q, 2q, ... of its period q. So for each q
the grid places that could lie in a run are tried, about n log n in all, and each is extended
both ways to the whole run.

Extensions come from an index of common extensions. It sorts only the suffixes at places of a
difference cover: for any two places, a few words further on both are in the cover. Comparing
those few words and one range-minimum query on the sorted suffixes give the common extension.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import document_texts, ship_code

RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A perfect difference set: every difference modulo 13 occurs between two of its members.
MODULUS, COVER = 13, np.array([0, 1, 3, 9])
WORDS_AT_ONCE = 200_000
GRID_AT_ONCE = 2_000_000


class CommonExtensions:
    """How many words from two places on are equal, for many pairs of places at once.

    `words` holds positive numbers, and a 0 before, between and after documents; `owner` is each
    place's document. Both places of a pair have to be in the same document.
    """

    def __init__(self, words: np.ndarray, owner: np.ndarray) -> None:
        self.size = -(-len(words) // MODULUS) * MODULUS
        self.words = np.concatenate([words, np.zeros(self.size + 2 * MODULUS - len(words), dtype=np.int64)])
        in_cover = np.arange(MODULUS)[:, None] + np.arange(MODULUS)
        in_cover = np.isin(in_cover % MODULUS, COVER)
        # Words until places with these two remainders are both in the cover.
        self.gap = (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)
        self.slot = np.searchsorted(COVER, np.arange(MODULUS))
        self._sort_samples(owner)

    def _samples(self, places: np.ndarray) -> np.ndarray:
        """Numbers of the samples at these places, which are in the cover."""
        return places // MODULUS * len(COVER) + self.slot[places % MODULUS]

    def _sort_samples(self, owner: np.ndarray) -> None:
        places = (np.arange(0, self.size, MODULUS)[:, None] + COVER).ravel()
        owner = np.concatenate([owner, np.full(self.size - len(owner), owner[-1] if len(owner) else 0)])
        keys = [self.words[places + i] for i in reversed(range(MODULUS))] + [owner[places]]
        order = np.lexsort(keys)
        new = np.zeros(len(places), dtype=bool)
        for key in keys:
            new[1:] |= np.diff(key[order]) != 0
        ranks = np.empty(len(places), dtype=np.int64)
        ranks[order] = np.cumsum(new)
        # Ranks by 13 words, then by twice as many in each round, until all suffixes differ.
        levels, shift = [ranks], len(COVER)
        while len(order) and ranks[order[-1]] < len(places) - 1:
            after = np.concatenate([ranks[shift:], np.arange(-min(shift, len(ranks)), 0)])
            order = np.lexsort((after, ranks))
            new = np.append(False, (np.diff(ranks[order]) != 0) | (np.diff(after[order]) != 0))
            ranks = np.empty(len(places), dtype=np.int64)
            ranks[order] = np.cumsum(new)
            levels.append(ranks)
            shift *= 2
        self.rank = ranks
        # Common words of neighbours in sorted order, in falling powers of two of 13 words.
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), dtype=np.int64)
        for level in reversed(range(len(levels))):
            ranked = np.append(levels[level], [-1])
            same = ranked[np.minimum(left, len(places))] == ranked[np.minimum(right, len(places))]
            skip = same * (len(COVER) << level)
            left, right, common = left + skip, right + skip, common + same * (MODULUS << level)
        common += self._compare(places[order[:-1]] + common, places[order[1:]] + common, MODULUS)
        self.minima = [common]
        while 2 << len(self.minima) <= len(common) + 1:
            last, width = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-width], last[width:]))

    def _compare(self, left: np.ndarray, right: np.ndarray, limit: int | np.ndarray) -> np.ndarray:
        """Equal words from both places on, up to `limit`, which is at most 13."""
        equal = np.zeros(len(left), dtype=np.int64)
        last = len(self.words) - 1
        for i in range(MODULUS):
            equal += (equal == i) & (i < limit) & (self.words[np.minimum(left + i, last)] == self.words[np.minimum(right + i, last)])
        return equal

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        gap = self.gap[left % MODULUS, right % MODULUS]
        equal = self._compare(left, right, gap)
        on = np.flatnonzero(equal == gap)
        ranks = self.rank[self._samples(left[on] + gap[on])], self.rank[self._samples(right[on] + gap[on])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        for i, minima in enumerate(self.minima):
            at = np.flatnonzero(level == i)
            equal[on[at]] += np.minimum(minima[low[at]], minima[high[at] - (1 << i)])
        return equal


def grid_candidates(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, least_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) pairs from which a run may extend: equal words at the grid and between."""
    most = np.maximum(sizes // least_periods, 0)
    doc = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(doc)) - np.repeat(np.cumsum(most) - most, most) + 1
    # The last grid place tried has as many more after it as a run has to cover.
    tries = (sizes[doc] - 1) // period - least_periods + 2
    ends = np.cumsum(tries)
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.array([], dtype=np.int64),) * 2]
    first = 0
    while first < len(doc):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - tries[first] + GRID_AT_ONCE, side="right")))
        part = slice(first, last)
        q = np.repeat(period[part], tries[part])
        step = q.copy()
        begin = starts[doc[part]]
        stop = begin + (tries[part] - 1) * period[part]
        step[np.cumsum(tries[part]) - tries[part]] = begin - np.append(0, stop[:-1])
        place = np.cumsum(step)
        for share in (0.0, 0.5, 0.25, 0.75, 0.9):
            ahead = place + (q * share).astype(np.int64)
            same = np.flatnonzero(words[ahead] == words[ahead + q])
            place, q = place[same], q[same]
        found.append((place, q))
        first = last
    return np.concatenate([p for p, _ in found]), np.concatenate([q for _, q in found])


def find_runs(documents: list[np.ndarray], least_periods: int = 3, least_words: int = 24) -> list[np.ndarray]:
    """Each document's runs as rows (start, length, period), by start and then period.

    Documents are arrays of positive word numbers. A run has its smallest period, covers at
    least `least_periods` periods and `least_words` words, and cannot be extended.
    """

    def laid_out(chosen: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = [np.zeros(1, dtype=np.int64)]
        for i in chosen:
            parts += [documents[i], np.zeros(1, dtype=np.int64)]
        sizes = np.array([len(documents[i]) for i in chosen], dtype=np.int64)
        return np.concatenate(parts), 1 + np.cumsum(sizes + 1) - sizes - 1, sizes

    runs = [np.zeros((0, 3), dtype=np.int64) for _ in documents]
    words, starts, sizes = laid_out(list(range(len(documents))))
    place, _ = grid_candidates(words, starts, sizes, least_periods)
    likely = np.unique(np.searchsorted(starts, place, side="right") - 1).tolist()
    if not likely:
        return runs
    # Only documents with candidates are indexed.
    words, starts, sizes = laid_out(likely)
    place, q = grid_candidates(words, starts, sizes, least_periods)
    owner = np.repeat(np.arange(len(likely) + 1), np.append(sizes + 1, 1))
    ahead = CommonExtensions(words, owner)(place, place + q)
    size = len(words)
    behind = CommonExtensions(words[::-1], owner[-1] - owner[::-1])(size - place, size - place - q)
    start, length = place - behind, behind + q + ahead
    long = np.flatnonzero((length >= least_periods * q) & (length >= least_words))
    # A run found with several periods keeps the smallest.
    found = np.unique(np.stack([start[long], length[long], q[long]], axis=1), axis=0)
    found = found[np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))] if len(found) else found
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    of = np.searchsorted(starts, found[:, 0], side="right") - 1
    for i, at in enumerate(likely):
        mine = found[of == i]
        runs[at] = mine - [starts[i], 0, 0]
    return runs


def collapse(words: list[str], runs: np.ndarray) -> list[str]:
    """The words without those that a run repeats after its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def collapse_periodic_runs(docs: DataFrame, least_periods: int = 3, least_words: int = 24) -> DataFrame:
    """(doc_id, n_words, runs, text): periodic runs of words, and the text with each cut to one period.

    Words are separated by ASCII white space and numbered from 0; the text that is left has one
    space between them. A null or empty text has no words and no runs.
    """
    ship_code(__name__)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, held, texts = 0, 0, []
            for last, text in enumerate(batch["text"], start=1):
                texts.append(WORD.findall(text))
                held += len(texts[-1])
                if held < WORDS_AT_ONCE and last < len(batch):
                    continue
                numbers = pd.factorize(np.array([w for words in texts for w in words], dtype=object))[0].astype(np.int64) + 1
                runs = find_runs(np.split(numbers, np.cumsum([len(words) for words in texts])[:-1]), least_periods, least_words)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first:last].astype("Int64").to_numpy(),
                    "n_words": [len(words) for words in texts],
                    "runs": [[{"start": s, "length": n, "period": p} for s, n, p in r.tolist()] for r in runs],
                    "text": [" ".join(collapse(words, r) if len(r) else words) for words, r in zip(texts, runs)],
                })
                first, held, texts = last, 0, []

    return document_texts(docs).mapInPandas(work, RUNS_SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the most repetitive one, and digests.

    start, length, period and exponent_milli (thousandths of length / period, rounded down)
    are those of the run with the most periods, the first of equals; null without runs.
    runs_sha256 covers every run as a line `start,length,period`, collapsed_sha256 the text
    that is left.
    """
    # Whole numbers compare length / period exactly.
    more = "r.length * coalesce(best.period, 1) > coalesce(best.length, 0) * r.period"
    best = F.expr(f"aggregate(runs, cast(null as struct<start:bigint,length:bigint,period:bigint>), (best, r) -> if({more}, r, best))")
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    return collapse_periodic_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
