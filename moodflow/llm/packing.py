"""Packing documents into training sequences whose tokens keep a target mixture of sources.

Documents are dealt into lanes that tasks pack on their own.  A lane has a queue
of documents for each source.  Every sequence adds to each source's deficit the
tokens that its target share entitles it to; the source with the largest deficit
gives the next piece, and pays for it.  Deficits pass from sequence to sequence
and, by the lanes' sizes, from lane to lane: a lane starts with what the lanes
before it owe.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.stored import stored
from moodflow.llm.tokens import encode
from moodflow.llm.words import slices

LENGTH = 1024
END_OF_TEXT = 0

# A piece has at least so many tokens, unless its document or the sequence ends.
LEAST_PIECE = 256

# Bytes of text in a lane, about; a longer document makes its lane longer.
LANE_BYTES = 4 << 20

# Bytes of text whose token ids are found in one go.
ENCODED_BYTES = 1 << 19

# Lanes whose sizes are summed together where one sum over all lanes is needed.
LANE_BLOCK = 1000

# For turning a lane's bytes into tokens where deficits pass between lanes.
BYTES_PER_TOKEN = 3

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, source string"


def fill(source: np.ndarray, tokens: np.ndarray, share: np.ndarray, owed: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Cut documents into pieces for sequences: rows of (document, start, tokens, sequence, offset).

    ``source`` and ``tokens`` describe the documents, ``share`` and ``owed`` the
    sources.  Every token gets a place.  All sequences are full, except that the
    last tokens fill sequences with powers of two, so none needs padding.
    """
    queues = [list(np.flatnonzero(source == s)[::-1]) for s in range(len(share))]
    taken = np.zeros(len(tokens), np.int64)
    deficit = owed.astype(np.float64).copy()
    left = int(tokens.sum())
    waiting = np.array([bool(q) for q in queues])
    pieces, sequence = [], 0
    while left:
        size = min(length, 1 << (left.bit_length() - 1))
        deficit += share * size
        offset = 0
        while offset < size:
            s = int(np.where(waiting, deficit, -np.inf).argmax())
            doc = queues[s][-1]
            n = int(min(tokens[doc] - taken[doc], size - offset, max(LEAST_PIECE, deficit[s])))
            pieces.append((doc, taken[doc], n, sequence, offset))
            taken[doc] += n
            offset += n
            deficit[s] -= n
            if taken[doc] == tokens[doc]:
                queues[s].pop()
                waiting[s] = bool(queues[s])
        left -= size
        sequence += 1
    return np.array(pieces, np.int64).reshape(-1, 5)


def _pack_lane(rows: pa.Table, path: str) -> pa.Table:
    """Pack the documents of a lane; rows with a share describe its sources."""
    described = rows.column("share").is_valid()
    docs, sources = rows.filter(pc.invert(described)), rows.filter(described)
    code = {name: i for i, name in enumerate(sources.column("source").to_pylist())}
    ids, counts = [], []
    for batch in docs.combine_chunks().to_batches():
        for part in slices(batch, "text", ENCODED_BYTES):
            found, offsets = encode(part.column("text"), path)
            counts.append(np.diff(offsets) + 1)
            ids.append(np.insert(found, offsets[1:], END_OF_TEXT))
    tokens = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    begin = np.cumsum(tokens) - tokens
    every = np.concatenate(ids).astype("<u4") if ids else np.zeros(0, "<u4")
    source = np.array([code[x] for x in docs.column("source").to_pylist()], np.int64)
    lane = rows.column("lane")[0].as_py()
    doc, start, size, sequence, offset = fill(
        source, tokens, sources.column("share").to_numpy(), sources.column("owed").to_numpy()
    ).T
    first = begin[doc] + start
    return pa.table(
        {
            "doc_id": docs.column("doc_id").combine_chunks().take(pa.array(doc)),
            "start": start,
            "length": size,
            "ids": pa.array([every[a:b].tobytes() for a, b in zip(first, first + size)], pa.binary()),
            "doc_tokens": tokens[doc],
            "sequence_id": (lane << 32) + sequence,
            "offset": offset,
            "source": docs.column("source").combine_chunks().take(pa.array(doc)),
        }
    )


def lane_sources(held: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """(lane, source, share, owed) of ``held`` (lane, source, bytes): what each lane needs to know of its sources.

    ``owed`` is what all lanes before, with or without the source, were to give to it and did not.
    """
    if weights is None:
        total = held.agg(F.sum("bytes")).first()[0] or 1
        share = F.sum("bytes").over(Window.partitionBy("source")) / F.lit(float(total))
    else:
        whole = sum(weights.values())
        share = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for k, v in weights.items() for x in (k, v / whole)]), F.col("source")), F.lit(0.0))
    earlier = (Window.unboundedPreceding, -1)
    lanes = held.groupBy("lane").agg(F.sum("bytes").alias("bytes")).withColumn("block", F.floor(F.col("lane") / LANE_BLOCK))
    blocks = lanes.groupBy("block").agg(F.sum("bytes").alias("bytes")).select(
        "block", F.coalesce(F.sum("bytes").over(Window.orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias("block_before")
    )
    inside = F.coalesce(F.sum("bytes").over(Window.partitionBy("block").orderBy("lane").rowsBetween(*earlier)), F.lit(0))
    before = lanes.withColumn("inside", inside).join(blocks, "block").select("lane", (F.col("block_before") + F.col("inside")).alias("before"))
    given = F.coalesce(F.sum("bytes").over(Window.partitionBy("source").orderBy("lane").rowsBetween(*earlier)), F.lit(0))
    known = held.select("lane", "source", share.alias("share"), given.alias("given")).join(before, "lane")
    return known.select("lane", "source", "share", ((F.col("share") * F.col("before") - F.col("given")) / BYTES_PER_TOKEN).alias("owed"))


def pack(docs: DataFrame, tokenizer_path: str | None = None, weights: dict[str, float] | None = None) -> DataFrame:
    """Pack all ``docs`` (doc_id, text, source); one row for each piece, with its ids as little-endian 32-bit numbers.

    ``weights`` gives sources their target shares of the tokens (others have
    none and fill what remains); by default a source keeps its share of the
    corpus.  The tokenizer file defaults to byte_bpe_50k.json in $TOKENIZER_DIR.
    A document is its token ids and an end mark.  Null and empty texts are the
    end mark alone; a null source is a source of its own; repeated rows are
    packed as often as they occur, each in a lane of its own choice.  Rows are
    dealt out by their place in the input, so ``docs`` should be a stored table,
    which has the same places whenever it is read again.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    lanes = (docs.agg(F.sum(size)).first()[0] or 0) // LANE_BYTES + 1
    docs = docs.withColumn("lane", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(lanes)))
    sources = lane_sources(stored(docs.groupBy("lane", "source").agg(F.sum(size).alias("bytes")), "lanes"), weights)
    # A lane's sources come to its task as rows among the documents.
    rows = docs.withColumns({"share": F.lit(None).cast("double"), "owed": F.lit(None).cast("double")})
    return rows.unionByName(sources, allowMissingColumns=True).groupBy("lane").applyInArrow(lambda lane: _pack_lane(lane, path), PIECE)
