"""Exact similarity join of documents on their word shingles, by partition-and-enumerate signatures.

Two documents link when their shingle sets A and B have |A & B| >= t |A | B|.
Such sets differ in at most k elements, where k follows from t and the sizes.
Sizes fall into bands whose ends lie a factor t apart, so linked sets lie in the
same band or in neighbouring ones; every set is signed for its own band and the
next.  For a band the hash domain is cut into more than k ranges: at most k of
them hold a difference, so linked sets agree on a whole range and share the hash
of its elements.  (Ranges could be grouped and subsets of them enumerated; with
one range per subset the signatures are fewest.)

Sharing a signature only makes a pair a candidate.  Small sketches drop pairs
that are far apart, what remains connected forms families, and within each
family all sets are compared exactly, block against block.  No pairs are
written: a block returns each set's number of links and its component.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.components import connected_components
from moodflow.llm.packed import PACKET, deal, opened
from moodflow.llm.stored import shards, stored
from moodflow.llm.words import mix, shingle_sets, slices

# Signatures gathered in a task before they are dealt out, so that the parts are not tiny.
PACKED = 1 << 20

# Sets compared in one go; a larger family is compared block against block.
BLOCK = 1500

# A sketch has a bit for each of 256 random orders of a set's smallest elements.  Two sets agree on half of the
# bits by chance and on the more the more alike they are: on about 228 at a similarity of 0.8, or 213 where one
# set is the other and a quarter more.  The latter is the worst case; fewer than 166 come about once in 10^7 pairs.
# As many by chance come about once in 10^6 pairs.  That must be rare: many texts share a phrase and with it a
# signature, and a few false edges for each of them would join them all into one family.
SKETCH_ELEMENTS = 128
SKETCH_ORDERS = mix(np.arange(1, 257, dtype=np.uint64))
MOST_OTHER_BITS = 256 - 166
SKETCH = ["sketch_a", "sketch_b", "sketch_c", "sketch_d"]

# Columns of an incidence matrix that are multiplied at a time.
COLUMNS = 4096


def content_key(shingles: np.ndarray) -> int:
    """A 64-bit key that equal sets share."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Four 64-bit words of one-bit minimum hashes."""
    low = mix(shingles[:SKETCH_ELEMENTS][None, :] ^ SKETCH_ORDERS[:, None]).min(axis=1)
    return np.packbits((low & np.uint64(1)).astype(bool)).view(np.int64)


def band_ends(size: int, threshold: Fraction) -> tuple[int, int]:
    """The largest size in the band of ``size`` and the largest in the next band."""
    top = 1
    while top < size:
        top = max(top + 1, int(top / threshold))
    return top, max(top + 1, int(top / threshold))


def signatures(shingles: np.ndarray, ends: tuple[int, int], threshold: Fraction) -> np.ndarray:
    """Hashes of the set's elements in each range, for both bands.

    A range without elements is no signature: the other ranges suffice when
    more than k hold elements.  Otherwise one more signature, shared by all such
    sets of the band, stands for the empty ranges.
    """
    found = []
    for end in ends:
        k = int(2 * end * (1 - threshold) / (1 + threshold))
        ranges = k + 1 + (k + 9) // 10
        at = ((shingles >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        sums = np.add.reduceat(mix(shingles), starts)
        found.append(mix(sums + mix(at[starts] + np.uint64(end << 32))))
        if len(starts) <= k:
            found.append(mix(np.array([end], np.uint64)))
    return np.concatenate(found)


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            sets = shingle_sets(rows.column("text"), size)
            sketches = np.array([sketch(s) if len(s) else [0] * len(SKETCH) for s in sets], np.int64).reshape(-1, len(SKETCH))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    rows.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([content_key(s) if len(s) else None for s in sets], pa.int64()),
                    *[pa.array(x) for x in sketches.T],
                ],
                ["doc_id", "text_key", "n_shingles", "content", *SKETCH],
            )


def _sign(batches: Iterator[pa.RecordBatch], size: int, threshold: Fraction, parts: int) -> Iterator[pa.RecordBatch]:
    keys, owners, held, seen = [], [], 0, set()
    ends: dict[int, tuple[int, int]] = {}
    for batch in batches:
        for rows in slices(batch, "text"):
            for shingles in shingle_sets(rows.column("text"), size):
                if not len(shingles) or (content := content_key(shingles)) in seen:
                    continue
                seen.add(content)
                n = len(shingles)
                if n not in ends:
                    ends[n] = band_ends(n, threshold)
                keys.append(signatures(shingles, ends[n], threshold))
                owners.append(np.full(len(keys[-1]), content, np.int64))
                held += len(keys[-1])
            if held >= PACKED:
                yield deal(np.concatenate(keys), np.concatenate(owners), parts)
                keys, owners, held, seen = [], [], 0, set()
    if held:
        yield deal(np.concatenate(keys), np.concatenate(owners), parts)


def _shared(packets: pa.Table) -> pa.Table:
    """(signature, content) of the signatures that several contents have."""
    keys, owners = opened(packets)
    same = np.r_[False, keys[1:] == keys[:-1], False]
    several = same[:-1] | same[1:]
    keys, owners = keys[several], owners[several]
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])][: len(keys)]
    return pa.table({"signature": keys[new].view(np.int64), "content": owners[new]})


def _near_pairs(rows: pa.Table) -> pa.Table:
    """Edges that connect the contents of each signature whose sketches are alike."""
    signature = rows.column("signature").to_numpy()
    order = np.argsort(signature, kind="stable")
    signature = signature[order]
    content = rows.column("content").to_numpy()[order]
    bits = np.stack([rows.column(c).to_numpy()[order] for c in SKETCH], 1).view(np.uint64)
    starts = np.flatnonzero(np.r_[True, signature[1:] != signature[:-1]])
    sizes = np.diff(np.r_[starts, len(signature)])
    a, b = [], []
    twos = starts[sizes == 2]
    alike = np.bitwise_count(bits[twos] ^ bits[twos + 1]).sum(axis=1) <= MOST_OTHER_BITS
    a.append(content[twos[alike]])
    b.append(content[twos[alike] + 1])
    held = 0
    for at, n in zip(starts[sizes > 2], sizes[sizes > 2]):
        own, names = bits[at : at + n], content[at : at + n]
        for i in range(n - 1):
            near = np.flatnonzero(np.bitwise_count(own[i + 1 :] ^ own[i]).sum(axis=1) <= MOST_OTHER_BITS)
            if len(near):
                a.append(np.full(len(near), names[i]))
                b.append(names[i + 1 + near])
                held += len(near)
            if held > PACKED:
                a, b = ([x] for x in _forest(np.concatenate(a), np.concatenate(b)))
                held = 0
    return pa.table(dict(zip("ab", _forest(np.concatenate(a), np.concatenate(b)))))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to the smallest node of its component: as many edges as nodes at most."""
    nodes, at = np.unique(np.r_[a, b], return_inverse=True)
    label = _labels(at[: len(a)], at[len(a) :], len(nodes))
    inner = label != np.arange(len(nodes))
    return nodes[inner], nodes[label[inner]]


def _labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node of each node's component, for edges between nodes 0 to n - 1."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, up := new[new]):
            new = up
        if np.array_equal(new, label):
            return label
        label = new


def _compare(key: tuple, rows: pa.Table, size: int, threshold: Fraction) -> pa.Table:
    """Links between the sets of a block, or between those of two blocks, each pair of sets compared exactly."""
    low, high = key[1].as_py(), key[2].as_py()
    content = rows.column("content").to_numpy()
    block = rows.column("block").to_numpy()
    copies = rows.column("copies").to_numpy()
    sets = [s for chunk in rows.column("text").chunks for s in shingle_sets(chunk, size)]
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    elements, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = times > 1
    column = np.cumsum(kept) - 1
    owner, column = owner[kept[at]], column[at[kept[at]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(kept.sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    linked = common * (threshold.numerator + threshold.denominator) >= threshold.numerator * (lengths[:, None] + lengths[None, :])
    np.fill_diagonal(linked, False)
    if low != high:
        linked &= block[:, None] != block[None, :]
    label = _labels(*np.nonzero(linked), len(sets))
    return pa.table({"content": content, "links": linked @ copies, "leader": content[label]})


def near_duplicate_groups(docs: DataFrame, threshold: Fraction = Fraction(4, 5), words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, links) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach from the row, and
    ``links`` counts the rows that it links with.  A text's set holds its distinct
    runs of ``words`` lower-cased words; a shorter text is one run.  Null and
    empty texts, and texts of white space alone, have empty sets and link with
    nothing.  Repeated rows are rows of their own.  A row with a null doc_id can
    belong to a component but does not name it, unless no row has an id.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    parts = shards(docs)
    described = stored(
        keyed.mapInArrow(
            partial(_describe, size=words),
            ", ".join(f"{c} long" for c in ["doc_id", "text_key", "n_shingles", "content", *SKETCH]),
        ),
        "shingle_sets",
    )
    contents = stored(
        described.where("content is not null")
        .groupBy("content")
        .agg(
            F.min("text_key").alias("text_key"),
            *[F.min(c).alias(c) for c in SKETCH],
            F.count(F.lit(1)).alias("copies"),
            F.min("doc_id").alias("first_id"),
        ),
        "contents",
    )

    shared = (
        docs.select("text")
        .mapInArrow(partial(_sign, size=words, threshold=threshold, parts=parts), PACKET)
        .groupBy("part")
        .applyInArrow(_shared, "signature long, content long")
    )
    near = (
        shared.join(contents.select("content", *SKETCH), "content")
        .withColumn("part", F.pmod("signature", F.lit(parts)))
        .groupBy("part")
        .applyInArrow(_near_pairs, "a long, b long")
    )
    families = connected_components(near).withColumnRenamed("node", "content")
    blocks = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = (
        families.join(blocks, "component")
        .join(contents.select("content", "text_key", "copies"), "content")
        .select("component", "content", "copies", "text_key", "blocks", F.pmod(F.xxhash64("content"), "blocks").alias("block"))
    )
    compared = stored(
        keyed.select("text", "text_key")
        .join(members, "text_key")
        .groupBy("text_key", "component", "content", "copies", "blocks", "block")
        .agg(F.min("text").alias("text"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "content", "copies", "block", "text",
        )
        .groupBy("component", "low", "high")
        .applyInArrow(lambda key, rows: _compare(key, rows, words, threshold), "content long, links long, leader long"),
        "links",
    )
    groups = connected_components(compared.select(F.col("content").alias("a"), F.col("leader").alias("b")))
    named = (
        contents.join(groups, contents.content == groups.node, "left")
        .select("content", "copies", "first_id", F.coalesce("component", "content").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    links = compared.groupBy("content").agg(F.sum("links").alias("links"))
    by_content = (
        named.join(smallest, "component")
        .join(links, "content", "left")
        .select("content", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    return described.join(by_content, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def without_near_duplicates(docs: DataFrame, threshold: Fraction = Fraction(4, 5), words: int = 5) -> DataFrame:
    """The rows of ``docs`` (text, ...) but for all but the first of each group of near duplicates.

    Rows count as they are stored: repeated rows are duplicates whatever their
    ids.  ``docs`` must give its rows in the same order each time, as a stored table does.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row"))
    groups = near_duplicate_groups(numbered.select(F.col("number").alias("doc_id"), "row.text"), threshold, words)
    spare = stored(groups.where("doc_id > component_id").select(F.col("doc_id").alias("number")), "spare_documents")
    return numbered.join(spare, "number", "left_anti").select("row.*")
