"""Packed pieces put together again give every document's token ids."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from moodflow.llm import packing
from moodflow.llm.packing import fill, lane_sources, pack

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Texts invented for the test, with unusual white space, scripts and lengths.
TEXTS = [
    None, "", " ", "a  b\n\n c", "né été  x", "　 a b <|endoftext|> c", "名前 は b", "it's  we'll \r\n z", "\x00 \x1c b",
    "word " * 5000, "sp ace" * 300, "one", "one",
]


def test_pieces_give_back_all_ids_in_full_sequences(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", i) for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lane int").repartition(3)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, TOKENIZER).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        found[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _, _ in rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        got = [x for _, ids, _ in sorted(found[doc_id]) for x in ids]
        assert got == expected and all(n == len(expected) for _, _, n in found[doc_id])
    for pieces in sequences.values():
        length = 0
        for offset, size in sorted(pieces):
            assert offset == length
            length += size
        assert length <= 1024 and length & (length - 1) == 0


def test_sequences_keep_the_target_mixture():
    rng = np.random.default_rng(1)
    source = rng.integers(0, 3, 3000)
    tokens = rng.integers(50, 3000, 3000)
    share = np.array([0.6, 0.3, 0.1])
    pieces = fill(source, tokens, share, np.zeros(3))
    early = pieces[pieces[:, 3] < 1000]
    got = np.bincount(source[early[:, 0]], early[:, 2]) / early[:, 2].sum()
    assert np.abs(got - share).max() < 0.005
    assert pieces[:, 2].sum() == tokens.sum()


def test_a_lane_starts_with_what_all_lanes_before_owe(spark, monkeypatch):
    monkeypatch.setattr(packing, "LANE_BLOCK", 3)
    rng = np.random.default_rng(2)
    held = {(lane, s): int(rng.integers(1, 1000)) for lane in range(20) for s in "abc" if s != "c" or lane in (4, 17)}
    rows = spark.createDataFrame([(*k, v) for k, v in held.items()], "lane long, source string, bytes long")
    total = sum(held.values())
    found = {(r.lane, r.source): r for r in lane_sources(rows).collect()}
    assert found.keys() == held.keys()
    for (lane, source), r in found.items():
        share = sum(v for (_, s), v in held.items() if s == source) / total
        before = sum(v for (n, _), v in held.items() if n < lane)
        given = sum(v for (n, s), v in held.items() if n < lane and s == source)
        assert abs(r.share - share) < 1e-9 and abs(r.owed - (share * before - given) / packing.BYTES_PER_TOKEN) < 1e-6


def test_repeats_of_a_document_go_to_many_lanes(spark, monkeypatch):
    monkeypatch.setattr(packing, "LANE_BYTES", 10_000)
    docs = spark.createDataFrame([(1, "word " * 200, "s")] * 160, "doc_id long, text string, source string")
    pieces = pack(docs, TOKENIZER).collect()
    lanes = {r.sequence_id >> 32 for r in pieces}
    assert len(lanes) > 10 and sum(r.length for r in pieces) == 160 * pieces[0].doc_tokens


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pack(docs, TOKENIZER).collect() == []
