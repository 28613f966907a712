"""Memory for a large batch of texts is bounded by slices of it, not by the batch."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from moodflow.llm.packing import _pack_lane
from moodflow.llm.toxicity import ToxicityModel, _score

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts(count: int) -> pa.Array:
    """Texts of 4 KB made up for the test, in words of five letters."""
    letters = np.random.default_rng(3).integers(ord("a"), ord("z") + 1, (count, 4096), np.uint8)
    letters[:, ::6] = ord(" ")
    return pa.array([x.tobytes().decode() for x in letters])


def most_held(work) -> float:
    """MB of Python and numpy objects that ``work`` holds at the most."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_scores_of_a_large_batch_take_little_memory():
    batch = pa.RecordBatch.from_arrays([texts(4000)], ["text"])
    model = ToxicityModel(np.arange(1, 100, dtype=np.uint64), np.ones(99), -1.0)
    assert most_held(lambda: list(_score(iter([batch]), model))) < 30


def test_a_lane_is_packed_in_little_memory():
    docs = {"doc_id": np.arange(1000), "text": texts(1000), "source": ["a"] * 1000, "share": pa.nulls(1000, pa.float64())}
    source = {"doc_id": pa.nulls(1, pa.int64()), "text": pa.nulls(1, pa.string()), "source": ["a"], "share": [1.0]}
    rows = pa.concat_tables([pa.table(docs), pa.table(source)])
    rows = rows.append_column("owed", pa.array(np.zeros(1001))).append_column("lane", pa.array(np.zeros(1001, np.int64)))
    _pack_lane(rows.slice(990), TOKENIZER)  # loads the tokenizer
    assert most_held(lambda: _pack_lane(rows, TOKENIZER)) < 60
