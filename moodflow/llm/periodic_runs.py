"""Stretches of text that repeat a few words over and over, and texts without the repeats.

A run is a stretch of words with a smallest period: words a period apart are the
same, and no neighbouring word continues that.  To find all runs of a text, every
period is tried at a grid of places so wide that no run slips through.  Where the
words a period apart agree, the stretch is extended to both sides.

How far two places of a text agree is looked up, not compared word by word.  Only
the suffixes at a difference cover are sorted: in any 31 words it has 6 places, and
from any two places some equal step of at most 30 words leads to places of the
cover.  The few words up to there are compared, and from there the answer is the
least common beginning between the two in sorted order, from a table of minima.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodflow.llm.words import AS_WRITTEN, find_words, hash_words, slices

# The differences of these places are all remainders modulo SPAN.
SPAN = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
_IN_COVER = np.isin(np.arange(SPAN), COVER)

# From places with remainders a and b, the least equal step to two places of the cover.
STEP = np.array(
    [[min(d for d in range(SPAN) if _IN_COVER[(a + d) % SPAN] and _IN_COVER[(b + d) % SPAN]) for b in range(SPAN)] for a in range(SPAN)]
)

LEAST_LENGTH = 24
LEAST_PERIODS = 3

# Places tried in one go.
TRIED = 1 << 20

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Extensions:
    """How many words agree from two places of one text on, for many pairs of places at once.

    ``words`` holds the texts' words one text after another, each closed by a mark
    that occurs nowhere else; ``text`` numbers the text of each.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.words = np.r_[words, np.zeros(2 * SPAN, np.uint64)]
        places = (np.arange(len(words) // SPAN + 1)[:, None] * SPAN + COVER).ravel()
        blocks = np.zeros(len(places), np.uint64)
        for k in range(SPAN):
            blocks = blocks * np.uint64(0x9E3779B97F4A7C15) + self.words[places + k]
        self._sort(blocks, text[np.minimum(places, len(text) - 1)])

    def _sort(self, blocks: np.ndarray, text: np.ndarray) -> None:
        """Rank the cover's suffixes within each text by doubling, and find how many blocks neighbours share."""
        n = len(blocks)
        order = np.lexsort((blocks, text))
        new = np.r_[True, (blocks[order][1:] != blocks[order][:-1]) | (text[order][1:] != text[order][:-1])]
        rank = np.zeros(n, np.int64)
        rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
        tied = np.sort(order[~(new & np.r_[new[1:], True])])
        levels = []
        while len(tied):
            levels.append(rank.astype(np.int32))
            after = tied + (len(COVER) << (len(levels) - 1))
            following = np.where(after < n, rank[np.minimum(after, n - 1)], -after)  # past the end no two are equal
            order = np.lexsort((following, rank[tied]))
            before, following = rank[tied][order], following[order]
            old = np.r_[True, before[1:] != before[:-1]]
            new = old | np.r_[True, following[1:] != following[:-1]]
            at = np.arange(len(tied))
            rank[tied[order]] = before + np.maximum.accumulate(at * new) - np.maximum.accumulate(at * old)
            tied = np.sort(tied[order][~(new & np.r_[new[1:], True])])
        self.rank = rank
        by_rank = np.empty(n, np.int64)
        by_rank[rank] = np.arange(n)
        left, right = by_rank[:-1], by_rank[1:]
        shared = np.zeros(max(n - 1, 0), np.int64)
        for k in reversed(range(len(levels))):
            skip = shared * len(COVER)
            a, b = left + skip, right + skip
            inside = np.maximum(a, b) < n
            shared[inside] += (levels[k][a[inside]] == levels[k][b[inside]]).astype(np.int64) << k
        # minima[k][i] is the least of shared[i:i + 2**k]; no pair lies further apart than a text's suffixes.
        self.minima = [shared.astype(np.int32)]
        widest = np.bincount(text).max(initial=0)
        while 2 << (len(self.minima) - 1) <= min(widest, len(shared)):
            half = 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, ``most`` at the utmost."""
        equal = np.zeros(len(a), np.int64)
        on = np.arange(len(a))
        for k in range(SPAN):
            on = on[(most[on] > k)]
            on = on[self.words[a[on] + k] == self.words[b[on] + k]]
            if not len(on):
                break
            equal[on] = k + 1
        return equal

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from each of ``a`` and of ``b`` on; the two places of a pair differ and lie in one text."""
        steps = STEP[a % SPAN, b % SPAN]
        equal = self._compared(a, b, steps)
        on = np.flatnonzero(equal == steps)
        place = np.searchsorted(COVER, np.arange(SPAN))
        ranks = [self.rank[x // SPAN * len(COVER) + place[x % SPAN]] for x in ((a + steps)[on], (b + steps)[on])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        width = np.frexp((high - low).astype(np.float64))[1] - 1
        shared = np.zeros(len(on), np.int64)
        for k in np.unique(width):
            m = width == k
            shared[m] = np.minimum(self.minima[k][low[m]], self.minima[k][high[m] - (1 << k)])
        equal[on] += shared * SPAN
        equal[on] += self._compared((a + equal)[on], (b + equal)[on], np.full(len(on), SPAN))
        return equal


def grid(begin: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) pairs to try in texts of ``n`` words that begin at ``begin``.

    In a run the first word of every such pair has a choice of at least
    ``length - period`` places, so the grid of a period is that wide.
    """
    upto = np.cumsum(n // LEAST_PERIODS)
    for a in range(0, int(upto[-1]) if len(upto) else 0, TRIED):
        pair = np.arange(a, min(a + TRIED, upto[-1]))
        text = np.searchsorted(upto, pair, "right")
        period = pair - (upto - n // LEAST_PERIODS)[text] + 1
        width = np.maximum(LEAST_LENGTH, LEAST_PERIODS * period) - period
        ends = np.cumsum((n[text] - period + width - 1) // width)
        for b in range(0, int(ends[-1]), TRIED):
            at = np.arange(b, min(b + TRIED, ends[-1]))
            which = np.searchsorted(ends, at, "right")
            number = at - np.where(which > 0, ends[which - 1], 0)
            yield begin[text[which]] + number * width[which], period[which]


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs, ordered by start and period; text r has the words first[r] to first[r + 1]."""
    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n + 1)
    # A mark after each text; odd multiples of a large number, which are as unlikely as any hash.
    marked = np.insert(words, first[1:], (np.arange(len(n), dtype=np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
    begin = first[:-1] + np.arange(len(n))
    found = [np.zeros((3, 0), np.int64)]
    long = n >= LEAST_LENGTH
    onward = backward = None
    for place, period in grid(begin[long], n[long]):
        same = marked[place] == marked[place + period]
        place, period = place[same], period[same]
        if not len(place):
            continue
        if onward is None:
            onward = Extensions(marked, text)
            # Backwards, each text is closed by the mark of the text before it.
            backward = Extensions(np.r_[marked[:-1][::-1], marked[-1:]], np.repeat(np.arange(len(n)), n[::-1] + 1))
        last = len(marked) - 2
        end = place + period + onward(place, place + period)
        start = place + 1 - backward(last - place - period, last - place)
        whole = end - start >= np.maximum(LEAST_LENGTH, LEAST_PERIODS * period)
        found.append(np.array([start, end, period])[:, whole])
    start, end, period = np.concatenate(found, axis=1)
    # Multiples of a run's period give the same stretch, and so does every place of the grid in it.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    least = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    return start - text[start], end - text[start], period


def _collapse(column: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Each text's number of words, its runs, and its words without the repeats, joined by single spaces."""
    words = find_words(column, letters=AS_WRITTEN)
    first = words.first
    start, end, period = find_runs(hash_words(words), first)
    in_runs = np.searchsorted(start, first).astype(np.int32)
    text = np.searchsorted(first, start, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - first[text], end - start, period)], ["start", "length", "period"])

    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    stays = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    size = words.end[stays] - words.start[stays]
    owner = np.searchsorted(first, stays, "right") - 1
    spaced = np.r_[owner[1:] == owner[:-1], False][: len(stays)]
    # A word's bytes and the white space after it are kept; the latter becomes a space.
    change = np.zeros(len(words.text) + 2, np.int8)
    change[words.start[stays]] += 1
    np.add.at(change, words.end[stays] + spaced, -1)
    letters = words.text.copy()
    letters[words.end[stays[spaced]]] = ord(" ")
    letters = letters[np.cumsum(change, dtype=np.int8)[: len(letters)] > 0]
    offsets = np.r_[0, np.cumsum(np.bincount(owner, size + spaced, len(column)))].astype(np.int64)
    collapsed = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(in_runs, runs), collapsed


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of each row of ``docs`` (doc_id, text).

    Words are split at ASCII white space and numbered from 0.  ``runs`` lists the
    stretches of at least 24 words and three periods, by start and period.
    ``collapsed`` leaves out the words that a run holds after its first period.
    Null texts count as empty and have no runs; other columns are not returned.
    Each text is handled whole, in memory in proportion to the longest one.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n_words, runs, collapsed = _collapse(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), n_words, runs, collapsed.cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"]
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(collapse, RUNS)
