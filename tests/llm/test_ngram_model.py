"""The n-gram model against plain counts, and its number arrays against numpy."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodflow.llm import elias_fano
from moodflow.llm.ngram_model import DISCOUNT, STEPS, Totals, Trie, find_runs, from_steps, score_texts, token_logs


@pytest.mark.parametrize("top", [1, 7, 1000, 10**12])
def test_numbers_are_found_where_they_stand(top):
    values = np.sort(np.random.default_rng(top).integers(0, top, 500))
    numbers = elias_fano.pack(values)
    assert (elias_fano.get(numbers, np.arange(500)) == values).all()
    asked = np.r_[values, np.random.default_rng(1).integers(0, 2 * top, 500)]
    at = elias_fano.find(numbers, asked)
    assert ((at >= 0) == np.isin(asked, values)).all()
    assert (values[at[at >= 0]] == asked[at >= 0]).all()


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + ["\n"]


def test_scores_follow_the_counts(spark):
    # Made-up texts with a strong habit: "a b c" always goes on with d.
    texts = ["a b c d a b c d", "A b c d", "x a b c d e", None, "", "rare é words"] * 4
    train = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    asked = [(0, "a b c d"), (1, "d c b a"), (2, "never seen"), (3, None), (None, "a"), (0, "a b c d")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in asked], "doc_id long, text string, word int")
    got = score_texts(docs, train).collect()
    counts = Counter(w for t in texts for w in tokens(t))
    total = sum(counts.values())
    expected = sorted(
        (str(i), len(tokens(t)), sum(w in counts for w in tokens(t)), total,
         round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens(t)), 6))
        for i, t in asked
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    score = {r.doc_id: r.score for r in got}
    assert score[0] > score[1] + 1 and all(s < 0 for s in score.values())


def test_next_words_add_up_to_one():
    rng = np.random.default_rng(3)
    ids = rng.choice(6, 5000, p=[0.3, 0.3, 0.2, 0.1, 0.06, 0.04])
    ids[1:][ids[:-1] == 2] = 3  # a habit
    counts = np.bincount(ids, minlength=6)
    totals = Totals(5000, 6, 0.5)
    hashes = np.random.default_rng(4).integers(0, 1 << 63, 7).astype(np.uint64)
    trained = find_runs(hashes[ids], np.array([0, 5000]), 60)
    times = sum(np.bincount(at, minlength=len(trained.words)) for at in trained.at)
    trie = Trie(np.repeat(trained.contexts, trained.sizes), trained.words, times)
    assert sorted(trie.counts) == sorted(counts)
    for context in ([], [1], [2], [0, 1], [1, 2], [5, 4]):
        asked = np.array([[*context, w] for w in range(7)])  # the last word never occurred
        runs = find_runs(hashes[asked.reshape(-1)], np.arange(len(asked) + 1) * asked.shape[1], 60)
        own, rest, found = trie(runs.contexts, runs.sizes, runs.words)
        every = np.zeros(len(runs.words), np.int64)
        every[runs.words == 0] = found
        logs = token_logs(runs, from_steps(own), np.repeat(from_steps(rest), runs.sizes), every[runs.at[0]], totals)
        total = (10 ** logs.reshape(asked.shape)[:, -1]).sum()
        assert abs(total - 1) < (1e-9 if not context else 10 ** (len(context) / 2 / STEPS) - 1)


def test_scores_equal_a_model_of_plain_counts_up_to_rounding(spark):
    # Texts made up for the test, of few words, so that many runs repeat.
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{int(x)}" for x in rng.geometric(0.08, rng.integers(0, 120))) for _ in range(300)] + ["w1 " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).persist()
    train = [tokens(t) for i, t in enumerate(texts) if i % 3]
    runs = [Counter(tuple(t[i : i + n]) for t in train for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    contexts = [Counter(), *[Counter() for _ in range(2)]]
    followers = [Counter(), *[Counter() for _ in range(2)]]
    for n in (1, 2):
        for run, times in runs[n].items():
            contexts[n][run[:-1]] += times
            followers[n][run[:-1]] += 1
    total, distinct = sum(runs[0].values()), len(runs[0])
    once, twice = (sum(x == n for x in runs[0].values()) for n in (1, 2))
    off = once / (once + 2 * twice) if once and twice else 0.5

    def log(t, i):
        p = max(runs[0][t[i],] - off, 0) / total + off * distinct / total / (distinct + 1)
        for n in (1, 2):
            run = tuple(t[max(i - n, 0) : i + 1])
            if i >= n and contexts[n][run[:-1]]:
                p = (max(runs[n][run] - DISCOUNT, 0) + DISCOUNT * followers[n][run[:-1]] * p) / contexts[n][run[:-1]]
        return math.log10(p)

    for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        t = tokens(texts[r.doc_id])
        assert abs(r.score - sum(log(t, i) for i in range(len(t)))) <= r.n_tokens / STEPS
        assert abs(r.score - sum(log(t, i) for i in range(len(t)))) <= 0.02 * r.n_tokens + 0.1


def test_a_rare_run_counts_in_a_large_corpus(spark):
    # Made-up texts: "w1 w2 w3" stands twice among 600,000 other words.
    filler = " ".join(f"w{i * i % 997}" for i in range(60_000))
    train = spark.createDataFrame([(filler,)] * 10 + [("w1 w2 w3",)] * 2, "text string")
    docs = spark.createDataFrame([(1, "w1 w2 w3"), (2, "w3 w2 w1")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, train).collect()}
    assert score[1] > score[2] + 2
    own = score_texts(docs, F.col("doc_id") == 1).collect()
    assert sorted(map(tuple, own)) == sorted(map(tuple, score_texts(docs, docs.where("doc_id = 1")).collect()))


def test_no_rows_and_no_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert score_texts(docs.limit(0), docs).collect() == []
    got = score_texts(docs, docs.limit(0)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score, r.score) for r in got] == [(0, 0, 0, 0)] * 2
