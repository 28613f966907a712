"""An n-gram language model of a corpus, and the probability that it gives to texts.

Words and all runs of two and three words are counted exactly over the whole
corpus, however rare they are.  The runs are dealt out by a hash of their context
(the words before the last one), so a part of the model holds all that ever
followed a context.  Texts are taken in chunks: a chunk asks each part once for
the distinct runs that it has there, and the answers meet the chunk's texts again.

A run's probability mixes its own discounted frequency with that of the run
without its first word, down to the single word; what the discount frees is the
weight of the shorter run.

Each part is a trie in compact, memory-mapped levels: its contexts as Elias-Fano
numbers, ascending pointers to where each context's successors begin, the
successors, and their probabilities and the contexts' weights in a byte each.  A
run is looked up among the successors of its context alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from tempfile import TemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm import elias_fano
from moodflow.llm.packed import PACKET, deal, summed
from moodflow.llm.stored import shards, stored
from moodflow.llm.words import byte_view, find_words, hash_words, mix, slices

# Taken off the count of each run.
DISCOUNT = 0.5

# Words counted in a task before they are dealt out, and bytes of a chunk of texts.
HELD = 4 << 20
CHUNK = 6 << 20

END = mix(np.array([1], np.uint64))[0]

# A context is known by so many more bits of its hash than it takes to number all tokens.  A word that follows it is
# known by 24 bits; 0 stands for the single word that is its own context.
SPARE_BITS = 16
WORD_BITS = 24

# Probabilities are stored as steps of their logarithm, so many for a factor of ten: at most 5 % off down to 10^-10.
STEPS = 25

# A chunk's texts travel on their own; where no text is to be scored there is no chunk to answer.
MESSAGE = "part long, chunk long, contexts binary, sizes binary, words binary, times binary, texts binary"
NAMES = [field.split()[0] for field in MESSAGE.split(", ")]


# From a column of texts to the hashes of their tokens, and where each text begins.
Tokens = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class Totals(NamedTuple):
    """Tokens, distinct tokens, and the discount of a single word's count."""

    tokens: int
    distinct: int
    discount: float

    @property
    def context_bits(self) -> int:
        return min(max(self.tokens.bit_length() + SPARE_BITS, 40), 62)


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text begins."""
    words = find_words(column)
    hashes = np.insert(hash_words(words), words.first[1:], END)
    return hashes, words.first + np.arange(len(words.first))


def count_words(batches: Iterator[pa.RecordBatch], parts: int, tokens: Tokens = token_hashes) -> Iterator[pa.RecordBatch]:
    """How often each token occurs, dealt over ``parts``."""
    held: list[np.ndarray] = []
    for batch in batches:
        for rows in slices(batch, "text"):
            held.append(tokens(rows.column("text"))[0])
            if sum(map(len, held)) > HELD:
                yield _counted(held, parts)
                held = []
    if held:
        yield _counted(held, parts)


def _counted(held: list[np.ndarray], parts: int) -> pa.RecordBatch:
    keys = np.sort(np.concatenate(held))
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return deal(keys[starts], np.diff(np.r_[starts, len(keys)]).astype(np.int32), parts)


def word_probability(counts: np.ndarray, totals: Totals) -> np.ndarray:
    """A word's probability by its count; all words that never occurred share one part."""
    if not totals.tokens:
        return np.ones(len(counts))
    free = totals.discount * totals.distinct / totals.tokens
    return np.maximum(counts - totals.discount, 0) / totals.tokens + free / (totals.distinct + 1)


def base_log(counts: np.ndarray, totals: Totals) -> np.ndarray:
    """Logarithm of a word's frequency with half a count added to every word and to the unknown one."""
    return np.log10((counts + 0.5) / (totals.tokens + 0.5 * (totals.distinct + 1)))


class Runs(NamedTuple):
    """The distinct runs of some texts by context and last word, and where each token's runs stand among them."""

    contexts: np.ndarray  # distinct and ascending
    sizes: np.ndarray  # the runs of each context
    words: np.ndarray
    at: list[np.ndarray]  # for one, two and three words
    tokens: list[np.ndarray]  # the tokens that end such a run


def by_context(contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of runs by context and word, and which of them begin a new context and a new run in it."""
    order = np.argsort(contexts)
    ordered = contexts[order]
    other = np.r_[True, ordered[1:] != ordered[:-1]][: len(order)]
    # Numbered contexts leave room for the word, and two sorts of one number are faster than one of two.
    keys = (np.cumsum(other).astype(np.uint64) << np.uint64(32)) + words[order].astype(np.uint64)
    inner = np.argsort(keys)
    keys = keys[inner]
    return order[inner], other, np.r_[True, keys[1:] != keys[:-1]][: len(order)]


def squeezed(data: bytes) -> bytes:
    """The data as they go through a shuffle; what is no hash takes half the room."""
    return zstandard.ZstdCompressor(level=1).compress(data)


def unsqueezed(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def find_runs(hashes: np.ndarray, first: np.ndarray, bits: int, word_bits: int = WORD_BITS) -> Runs:
    """Runs of one, two and three words within each text; a single word is its own context.

    Contexts are known by ``bits`` bits, and the words that follow them by ``word_bits``, 32 at most.
    """
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    tokens = [np.flatnonzero(place >= n) for n in range(3)]
    one, two = mix(hashes + np.uint64(2)), mix(hashes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(3))
    contexts = np.concatenate([hashes, one[tokens[1] - 1], mix(two[tokens[2] - 2] + hashes[tokens[2] - 1])]) >> np.uint64(64 - bits)
    last = np.maximum(hashes >> np.uint64(64 - word_bits), 1).astype(np.uint32)
    words = np.concatenate([np.zeros(len(hashes), np.uint32), last[tokens[1]], last[tokens[2]]])
    order, other, new = by_context(contexts, words)
    c, w = contexts[order], words[order]
    at = np.empty(len(c), np.int64)
    at[order] = np.cumsum(new) - 1
    sizes = np.diff(np.r_[np.flatnonzero(other[new]), new.sum()])
    return Runs(c[other].astype(np.int64), sizes, w[new], np.split(at, np.cumsum([len(t) for t in tokens])[:-1]), tokens)


def to_planes(numbers: np.ndarray, size: int) -> bytes:
    """The ``size`` low bytes of each number, those of the same weight side by side, which compress well."""
    return squeezed(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes())


def from_planes(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(unsqueezed(data), np.uint8).reshape(size, -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :size] = planes.T
    return numbers.reshape(-1).view("<i8")


def ascending_bytes(numbers: np.ndarray) -> bytes:
    """Ascending numbers, of which there is at least one, as Elias-Fano bytes."""
    packed = elias_fano.pack(numbers - numbers[0])
    head = np.array([numbers[0], len(numbers), packed.width[0], len(packed.high)], np.int64)
    return head.tobytes() + packed.high.tobytes() + packed.low.tobytes()


def from_ascending_bytes(data: bytes) -> np.ndarray:
    start, n, width, words = np.frombuffer(data, np.int64, 4)
    high = np.frombuffer(data, np.uint64, words, 32)
    low = np.frombuffer(data, np.uint8, -1, 32 + 8 * words)
    ones = np.r_[0, np.cumsum(np.bitwise_count(high).astype(np.int64))]
    return start + elias_fano.get(elias_fano.EliasFano(low, high, ones, np.array([width])), np.arange(n))


def messages(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], NAMES)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for rows in slices(batch, "text"):
            held.append(rows)
            size += len(byte_view(rows.column("text"))[0])
            if size >= CHUNK:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def joined(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays([c.cast(pa.large_string()) for c in column.chunks])


def send_runs(
    batches: Iterator[pa.RecordBatch], parts: int, bits: int, word_bits: int = WORD_BITS, tokens: Tokens = token_hashes
) -> Iterator[pa.RecordBatch]:
    """Each chunk's distinct runs, with their counts in training texts, for the parts that hold their contexts."""
    for rows in _chunks(batches):
        hashes, first = tokens(joined(rows.column("text")))
        runs = find_runs(hashes, first, bits, word_bits)
        trains = np.repeat(rows.column("trains").to_numpy(), np.diff(first))
        times = sum(np.bincount(at[trains[ends]], minlength=len(runs.words)) for at, ends in zip(runs.at, runs.tokens))
        chunk = rows.column("_row")[0].as_py() if pc.any(rows.column("asked")).as_py() else None
        part = (runs.contexts >> (bits - 32)) * parts >> 32
        present, starts = np.unique(part, return_index=True)
        begin = np.r_[0, np.cumsum(runs.sizes)]
        for own, a, b in zip(present.tolist(), starts, np.r_[starts[1:], len(part)]):
            words, counts = runs.words[begin[a] : begin[b]], times[begin[a] : begin[b]]
            yield messages([(own, chunk, ascending_bytes(runs.contexts[a:b]), to_planes(runs.sizes[a:b], 4), to_planes(words, word_bits // 8), to_planes(counts, 4), None)])


def send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each chunk that has some to score."""
    for rows in _chunks(batches):
        if pc.any(rows.column("asked")).as_py():
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, rows.schema) as stream:
                stream.write_table(rows)
            yield messages([(-1, rows.column("_row")[0].as_py(), None, None, None, None, squeezed(out.getvalue().to_pybytes()))])


def read_texts(rows: pa.Table) -> pa.Table:
    """The texts of a chunk, which stand in the first of its messages by part."""
    return pa.ipc.open_stream(unsqueezed(rows.column("texts")[0].as_py())).read_all()


def to_steps(p: np.ndarray) -> np.ndarray:
    """Probabilities in a byte each; 0 stands for none."""
    steps = np.round(-np.log10(np.maximum(p, 1e-300)) * STEPS)
    return np.where(p > 0, 1 + np.minimum(steps, 254), 0).astype(np.uint8)


def from_steps(steps: np.ndarray) -> np.ndarray:
    return np.where(steps > 0, 10 ** ((1 - steps.astype(np.float64)) / STEPS), 0)


def mapped(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """The arrays from a memory-mapped file, which has no name and vanishes with the task."""
    with TemporaryFile() as file:
        places = []
        for x in arrays:
            places.append(file.tell())
            file.write(x.tobytes() + bytes(-x.nbytes % 8))
        file.write(bytes(8))
        file.flush()
        whole = np.memmap(file, np.uint8, "r")
    return [whole[at : at + x.nbytes].view(x.dtype) for at, x in zip(places, arrays)]


class Trie:
    """All counted runs of some contexts; ``contexts`` has that of each run, in any order and with repeats."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, times: np.ndarray) -> None:
        order, other, new = by_context(contexts, words)
        starts = np.flatnonzero(new)
        times = np.add.reduceat(times[order], starts) if len(order) else times
        contexts, words = contexts[order[starts]], words[order[starts]]
        begin = np.r_[np.flatnonzero(other[starts]), len(starts)]
        sizes = np.diff(begin)
        totals = np.add.reduceat(times, begin[:-1]) if len(starts) else times
        own = np.maximum(times - DISCOUNT, 0) / np.repeat(totals, sizes)
        single = words == 0
        levels = [*elias_fano.pack(contexts[begin[:-1]]), *elias_fano.pack(begin), words.astype(np.uint32)]
        levels = mapped([*levels, to_steps(own), to_steps(DISCOUNT * sizes / totals), times[single], np.cumsum(single).astype(np.int32)])
        self.n = len(sizes)
        self.contexts, self.pointers = elias_fano.EliasFano(*levels[:4]), elias_fano.EliasFano(*levels[4:8])
        self.words, self.own, self.rest = levels[8:11]
        self.counts, self.count_at = levels[11:]

    def __call__(self, contexts: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Steps of each run's own probability and of its context's weight for shorter runs, and the counts of single words."""
        own, rest, counts = np.zeros(len(words), np.uint8), np.zeros(len(contexts), np.uint8), np.zeros(int((words == 0).sum()), np.int64)
        if self.n:
            at = elias_fano.find(self.contexts, contexts)
            known = np.flatnonzero(at >= 0)
            rest[known] = self.rest[at[known]]
            start, stop = np.zeros((2, len(contexts)), np.int64)
            start[known], stop[known] = elias_fano.get(self.pointers, at[known]), elias_fano.get(self.pointers, at[known] + 1)
            run = self._successor(np.repeat(start, sizes), np.repeat(stop, sizes), words)
            own[run >= 0] = self.own[run[run >= 0]]
            single = run[words == 0]
            counts[single >= 0] = self.counts[self.count_at[single[single >= 0]] - 1]
        return own, rest, counts

    def _successor(self, start: np.ndarray, stop: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Where each word stands among the successors from ``start`` to ``stop``, or -1."""
        found = np.full(len(words), -1)
        on = np.flatnonzero(start < stop)
        start, stop, words = start[on], stop[on], words[on]
        while len(on):
            middle = (start + stop) >> 1
            there = self.words[middle].astype(np.int64)
            found[on[there == words]] = middle[there == words]
            start, stop = np.where(there < words, middle + 1, start), np.where(there < words, stop, middle)
            left = (there != words) & (start < stop)
            on, start, stop, words = on[left], start[left], stop[left], words[left]
        return found


def received(rows: pa.Table, word_bits: int = WORD_BITS) -> list[list[np.ndarray]]:
    """Contexts, their sizes, words and counts of the runs that each chunk sent to a part."""
    readers = {
        "contexts": from_ascending_bytes,
        "sizes": lambda x: from_planes(x, 4),
        "words": lambda x: from_planes(x, word_bits // 8),
        "times": lambda x: from_planes(x, 4),
    }
    return [[read(x) for x in rows.column(c).to_pylist()] for c, read in readers.items()]


def _answer(rows: pa.Table) -> pa.Table:
    """The questions of a part with their answers."""
    contexts, sizes, words, times = received(rows)
    seen = [t > 0 for t in times]
    trie = Trie(
        np.concatenate([np.repeat(c, n)[k] for c, n, k in zip(contexts, sizes, seen)]),
        np.concatenate([w[k] for w, k in zip(words, seen)]), np.concatenate([t[k] for t, k in zip(times, seen)]),
    )
    part = rows.column("part")[0].as_py()
    answers = []
    for chunk, c, n, w in zip(rows.column("chunk").to_pylist(), contexts, sizes, words):
        if chunk is not None:
            own, rest, counts = trie(c, n, w)
            answers.append((part, chunk, squeezed(rest.tobytes()), None, squeezed(own.tobytes()), to_planes(counts, 6), None))
    return pa.Table.from_batches([messages(answers)])


def token_logs(runs: Runs, own: np.ndarray, rest: np.ndarray, counts: np.ndarray, totals: Totals) -> np.ndarray:
    """Each token's logarithm, given the probabilities of all distinct runs and contexts and the counts of single words."""
    p = word_probability(counts, totals)
    for at, tokens in zip(runs.at[1:], runs.tokens[1:]):
        p[tokens] = np.where(rest[at] > 0, own[at] + rest[at] * p[tokens], p[tokens])
    return np.log10(np.clip(p, 1e-60, 1))


def _score(rows: pa.Table, bits: int, totals: Totals) -> pa.Table:
    """The scores of a chunk's texts from the answers of all parts."""
    rows = rows.sort_by("part")
    texts = read_texts(rows)
    hashes, first = token_hashes(joined(texts.column("text")))
    runs = find_runs(hashes, first, bits)
    rest, own = (
        from_steps(np.frombuffer(b"".join(map(unsqueezed, rows.column(c).to_pylist()[1:])), np.uint8)) for c in ("contexts", "words")
    )
    counts = np.zeros(len(runs.words), np.int64)
    counts[runs.words == 0] = np.concatenate([from_planes(x, 6) for x in rows.column("times").to_pylist()[1:]])
    counts = counts[runs.at[0]]
    n, row = texts.num_rows, np.repeat(np.arange(texts.num_rows), np.diff(first))
    return pa.table({
        "doc_id": texts.column("doc_id"),
        "n_tokens": np.diff(first).astype(np.int64),
        "n_known": np.bincount(row, counts > 0, n).astype(np.int64),
        "base_score": np.bincount(row, base_log(counts, totals), n),
        "score": np.bincount(row, token_logs(runs, own, np.repeat(rest, runs.sizes), counts, totals), n),
    }).filter(texts.column("asked"))


def score_texts(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Score all ``docs`` (doc_id, text) by a model of the ``training`` texts, or of those ``docs`` for which it holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (by word frequencies alone) and score, as
    sums of decimal logarithms.  Null and empty texts are an end alone.
    Repeated rows are scored each.  Without any training text nothing tells words
    apart, and all scores are 0.  Texts are read twice in the same chunks, so
    both tables should be stored ones.
    """
    parts = shards(docs)
    own = isinstance(training, Column)
    trains = F.coalesce(training, F.lit(False)) if own else F.lit(False)
    text = F.col("text").cast("string").alias("text")
    row = F.monotonically_increasing_id().alias("_row")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, trains.alias("trains"), F.lit(True).alias("asked"), row)
    if not own:
        texts = texts.union(training.select(F.lit(None).cast("long"), text, F.lit(True), F.lit(False), -1 - row))
    counts = stored(
        texts.where("trains").select("text").mapInArrow(lambda b: count_words(b, parts), PACKET).groupBy("part").applyInArrow(summed, "key long, n long"),
        "word_counts",
    )
    seen = counts.agg(F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    once, twice = seen[2], seen[3]
    totals = Totals(seen[0] or 0, seen[1], once / (once + 2 * twice) if once and twice else 0.5)
    bits = totals.context_bits
    answers = texts.mapInArrow(lambda b: send_runs(b, parts, bits), MESSAGE).groupBy("part").applyInArrow(_answer, MESSAGE)
    return (
        answers.union(texts.mapInArrow(send_texts, MESSAGE))
        .groupBy("chunk").applyInArrow(
            lambda rows: _score(rows, bits, totals), "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        .withColumn("train_tokens", F.lit(totals.tokens).cast("long"))
        .select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    )
