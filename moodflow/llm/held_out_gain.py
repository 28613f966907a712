"""How much context helps to predict held-out texts, to spot sources whose kind of text the rest of the corpus lacks.

Words are predicted by their own frequency and by the two words before them.  A
context counts for more the more often it was seen, and for less the more different
words follow it; the rest goes to the context that is one word shorter.

Runs of words travel as packed hashes, dealt out by their context: a part holds all
that ever followed a context, so it knows the context's totals.  Held-out texts are
taken in chunks, and a chunk asks each part once for the runs that it has there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import WHITESPACE_CHARS
from moodflow.llm.ngram_model import (
    MESSAGE,
    by_context,
    count_words,
    find_runs,
    from_planes,
    joined,
    messages,
    read_texts,
    received,
    send_runs,
    send_texts,
    to_planes,
)
from moodflow.llm.packed import PACKET, summed
from moodflow.llm.stored import shards, stored
from moodflow.llm.words import AS_WRITTEN, find_words, hash_words

# Bits of the hashes by which contexts and the words that follow them are known: enough that counts are exact but for
# one lookup in many millions.
CONTEXT_BITS = 60
WORD_BITS = 32


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words as they are written, and where each text begins."""
    words = find_words(column, letters=AS_WRITTEN)
    return hash_words(words), words.first


def _answer(rows: pa.Table) -> pa.Table:
    """For each chunk's runs their counts; for their contexts, how often any word followed and how many different ones."""
    contexts, sizes, words, times = received(rows, WORD_BITS)
    seen = [t > 0 for t in times]
    c = np.concatenate([np.repeat(c, n)[k] for c, n, k in zip(contexts, sizes, seen)])
    w, n = (np.concatenate([x[k] for x, k in zip(xs, seen)]) for xs in (words, times))
    order, other, new = by_context(c, w)
    starts = np.flatnonzero(new)
    begin = np.flatnonzero(other[starts])
    c, w = c[order[starts]], w[order[starts]]
    n = np.add.reduceat(n[order], starts) if len(starts) else n
    follow = np.r_[np.add.reduceat(n, begin) if len(begin) else n, 0]
    different = np.r_[np.diff(np.r_[begin, len(n)]), 0]
    runs = (np.cumsum(other[starts]) - 1 << WORD_BITS) + w
    c = c[begin]
    answers = []
    for chunk, asked, size, word in zip(rows.column("chunk").to_pylist(), contexts, sizes, words):
        if chunk is not None:
            at = np.searchsorted(c, asked)
            at[np.append(c, -1)[at] != asked] = len(c)  # never seen: the last place, without counts
            run = (np.repeat(at, size) << WORD_BITS) + word
            place = np.searchsorted(runs, run)
            count = np.where(np.append(runs, -1)[place] == run, np.append(n, 0)[place], 0)
            answers.append((rows.column("part")[0].as_py(), chunk, to_planes(follow[at], 6), to_planes(different[at], 4), None, to_planes(count, 6), None))
    return pa.Table.from_batches([messages(answers)])


def _gains(rows: pa.Table, n_words: int, n_distinct: int) -> pa.Table:
    """Each text's words and the sum of their gains, from the answers of all parts."""
    rows = rows.sort_by("part")
    texts = read_texts(rows)
    hashes, first = _words(joined(texts.column("text")))
    runs = find_runs(hashes, first, CONTEXT_BITS, WORD_BITS)
    follow, different, count = (
        np.concatenate([np.zeros(0, np.int64), *(from_planes(x, size) for x in rows.column(c).to_pylist()[1:])])
        for c, size in (("contexts", 6), ("sizes", 4), ("times", 6))
    )
    follow, different = np.repeat(follow, runs.sizes), np.repeat(different, runs.sizes)
    alone = (count[runs.at[0]] + 0.5) / (n_words + 0.5 * (n_distinct + 1))
    p = alone.copy()
    for at, words in zip(runs.at[1:], runs.tokens[1:]):
        known = follow[at] > 0
        at, words = at[known], words[known]
        p[words] = (count[at] + different[at] * p[words]) / (follow[at] + different[at])
    text = np.repeat(np.arange(texts.num_rows), np.diff(first))
    gain = np.bincount(text, np.log10(p) - np.log10(alone), texts.num_rows)
    return pa.table({"group": texts.column("group"), "n": np.diff(first).astype(np.int64), "gain": gain})


def context_gain(docs: DataFrame, held_out: Column, group: str) -> DataFrame:
    """Per ``group`` of held-out ``docs`` (text): n_docs and n_words with words, and gain, the mean of log10 P(w | context) - log10 P(w).

    Null texts have no words.  Texts are read several times in the same chunks, so
    ``docs`` should be a stored table.
    """
    parts = shards(docs)
    held = F.coalesce(held_out, F.lit(False))
    text = F.translate("text", WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS)).alias("text")
    row = F.monotonically_increasing_id().alias("_row")
    texts = docs.select(text, F.col(group).alias("group"), (~held).alias("trains"), held.alias("asked"), row)
    training, asked = texts.where("trains"), texts.where("asked")
    counts = stored(
        training.select("text").mapInArrow(lambda b: count_words(b, parts, _words), PACKET).groupBy("part").applyInArrow(summed, "key long, n long"),
        "word_counts",
    )
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    answers = (
        training.union(asked).mapInArrow(lambda b: send_runs(b, parts, CONTEXT_BITS, WORD_BITS, _words), MESSAGE)
        .groupBy("part").applyInArrow(_answer, MESSAGE)
    )
    kind = docs.schema[group].dataType.simpleString()
    gains = answers.union(asked.mapInArrow(send_texts, MESSAGE)).groupBy("chunk").applyInArrow(
        lambda rows: _gains(rows, n_words, n_distinct), f"group {kind}, n long, gain double"
    )
    return gains.where("n > 0").groupBy(F.col("group").alias(group)).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("n_words"), (F.sum("gain") / F.sum("n")).alias("gain")
    )
