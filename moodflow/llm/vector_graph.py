"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Vectors are dealt into shards, and every shard has a graph of its own: a row with
flat arrays.  Layer 0 holds all distinct vectors of the shard, each further layer
a sixteenth of the one below.  A search walks from the top layer down, each time
to the nearest vector it can reach, and in layer 0 keeps a list of the best found
so far.  All queries of a block walk at once.  The shards' results are merged.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.stored import stored

SHARD_ROWS = 8192
NEIGHBOURS = 16  # chosen by each vector; with those that chose it, up to twice as many
CANDIDATES = 48  # from which they are chosen
LAYER_RATIO = 16
BEAM = 96  # length of the list kept in layer 0
BLOCK = 256
QUERY_ROWS = 65536  # about so many queries meet a shard's graph in one task

GRAPH = "shard long, dimension int, ids binary, owner binary, vectors binary, layers array<binary>, links array<binary>"
FOUND = "query_id long, vec_id long, score double"


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of a and of b."""
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)[None], 0)


def link(vectors: np.ndarray) -> np.ndarray:
    """Each vector's neighbours, padded with -1.

    Of the nearest candidates one is chosen if it lies nearer to the vector than to
    any chosen before it, so that links lead in all directions; the nearest ones
    left over fill free places.
    """
    n = len(vectors)
    k = min(CANDIDATES, n - 1)
    chosen = np.full((n, NEIGHBOURS), -1)
    for at in range(0, n if k > 0 else 0, BLOCK):
        own = np.arange(at, min(at + BLOCK, n))
        far = distances(vectors[own], vectors)
        far[np.arange(len(own)), own] = np.inf
        near = np.argpartition(far, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(near, np.take_along_axis(far, near, 1).argsort(1, kind="stable"), 1)
        to_own = np.take_along_axis(far, near, 1)
        points = vectors[near]
        between = np.maximum((points**2).sum(2)[:, :, None] + (points**2).sum(2)[:, None] - 2 * points @ points.transpose(0, 2, 1), 0)
        kept = np.zeros(near.shape, bool)
        for c in range(k):
            blocked = (kept[:, :c] & (between[:, c, :c] < to_own[:, c, None])).any(axis=1)
            kept[:, c] = ~blocked & (kept.sum(axis=1) < NEIGHBOURS)
        first = np.argsort(~kept, axis=1, kind="stable")[:, :NEIGHBOURS]
        chosen[own, : first.shape[1]] = np.take_along_axis(near, first, 1)
    # Links lead both ways; a vector that very many chose keeps the nearest of them.
    a, b = np.repeat(np.arange(n), NEIGHBOURS), chosen.reshape(-1)
    a, b = a[b >= 0], b[b >= 0]
    back = np.setdiff1d(b * n + a, a * n + b)
    a, b = back // n, back % n
    length = ((vectors[a] - vectors[b]) ** 2).sum(1)
    order = np.lexsort((length, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    links = np.full((n, 2 * NEIGHBOURS), -1, np.int32)
    links[:, :NEIGHBOURS] = chosen
    links[a[place < NEIGHBOURS], NEIGHBOURS + place[place < NEIGHBOURS]] = b[place < NEIGHBOURS]
    return links


def _build(rows: pa.Table) -> pa.Table:
    ids = rows.column("vec_id").to_numpy()
    dimension = rows.column("dimension")[0].as_py()
    vectors = rows.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    distinct, owner = np.unique(vectors + 0.0, axis=0, return_inverse=True)
    order = np.lexsort((ids, owner.reshape(-1)))
    near = distinct.astype(np.float32)
    near -= near.mean(axis=0)
    layers, links = [np.arange(len(distinct), dtype=np.int32)], [link(near)]
    mixed = np.random.default_rng(5).permutation(len(distinct)).astype(np.int32)
    while len(layers[-1]) > 2 * LAYER_RATIO:
        layers.append(np.sort(mixed[: len(distinct) // LAYER_RATIO ** len(layers)]))
        links.append(link(near[layers[-1]]))
    return pa.table(
        {
            "shard": [rows.column("shard")[0].as_py()],
            "dimension": pa.array([dimension], pa.int32()),
            "ids": [ids[order].tobytes()],
            "owner": [owner.reshape(-1)[order].astype(np.int64).tobytes()],
            "vectors": [distinct.tobytes()],
            "layers": [[x.tobytes() for x in layers]],
            "links": [[x.tobytes() for x in links]],
        }
    )


def walk(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ``beam`` nearest vectors that links lead to from ``start``, nearest first (-1: none)."""
    n = len(queries)
    rows = np.arange(n)
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, -1] = True
    seen[rows, start] = True
    best = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf)
    open_ = np.zeros((n, beam), bool)
    best[:, 0], open_[:, 0] = start, True
    far[:, 0] = ((queries - vectors[start]) ** 2).sum(1)
    while open_.any():
        at = np.where(open_, far, np.inf).argmin(axis=1)
        live = np.flatnonzero(open_[rows, at])
        open_[live, at[live]] = False
        near = links[best[live, at[live]]]
        new = ~seen[live[:, None], near]
        seen[live[:, None], near] = True
        far_new = np.where(new, ((vectors[near] - queries[live, None]) ** 2).sum(2), np.inf)
        every = np.c_[far[live], far_new]
        order = every.argsort(axis=1, kind="stable")[:, :beam]
        far[live] = np.take_along_axis(every, order, 1)
        best[live] = np.take_along_axis(np.c_[best[live], near], order, 1)
        open_[live] = np.take_along_axis(np.c_[open_[live], new], order, 1) & np.isfinite(far[live])
    return np.where(np.isfinite(far), best, -1)


def _search(graphs: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    if not graphs.num_rows or not asked.num_rows:
        return none
    graph = {c: graphs.column(c)[0].as_py() for c in graphs.schema.names}
    dimension = graph["dimension"]
    ids, owner = np.frombuffer(graph["ids"], np.int64), np.frombuffer(graph["owner"], np.int64)
    exact = np.frombuffer(graph["vectors"]).reshape(-1, dimension)
    middle = exact.astype(np.float32).mean(axis=0)
    vectors = exact.astype(np.float32) - middle
    layers = [np.frombuffer(x, np.int32) for x in graph["layers"]]
    links = [np.frombuffer(x, np.int32).reshape(-1, 2 * NEIGHBOURS) for x in graph["links"]]
    first = np.searchsorted(owner, np.arange(len(exact) + 1))
    names = asked.column("vec_id").to_numpy()
    points = asked.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    out = []
    for at in range(0, len(names), BLOCK):
        own, name = points[at : at + BLOCK], names[at : at + BLOCK]
        near = own.astype(np.float32) - middle
        place = np.zeros(len(own), np.int64)
        for layer, link_ in zip(layers[:0:-1], links[:0:-1]):
            place = layer[walk(near, vectors[layer], link_, np.searchsorted(layer, place) if layer is not layers[-1] else place, 4)[:, 0]]
        found = walk(near, vectors, links[0], place, BEAM)
        query, column = np.nonzero(found >= 0)
        vector = found[query, column]
        score = np.sqrt(((own[query] - exact[vector]) ** 2).sum(1))
        # Of rows with the same vector only the k + 1 smallest ids can be among the k nearest others.
        times = np.minimum(first[vector + 1] - first[vector], k + 1)
        ends = np.cumsum(times)
        row = np.repeat(first[vector] - (ends - times), times) + np.arange(ends[-1])
        query, score, found_id = np.repeat(query, times), np.repeat(score, times), ids[row]
        other = found_id != name[query]
        query, score, found_id = query[other], score[other], found_id[other]
        order = np.lexsort((found_id, score, query))
        query, score, found_id = query[order], score[order], found_id[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < k
        out.append(pa.table({"query_id": name[query[top]], "vec_id": found_id[top], "score": score[top]}))
    return pa.concat_tables(out)


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors (vec_id, embedding) that are not null, not zero, and without null or non-finite components."""
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select("vec_id", numbers.alias("embedding"), F.size("embedding").alias("dimension"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    )


def build_graphs(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A graph row for each shard of about ``shard_rows`` vectors (vec_id, embedding) of the same length; unusable ones are left out."""
    own = usable(vectors)
    shards = max(-(-own.count() // shard_rows), 1)
    return stored(
        own.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("shard", "dimension").applyInArrow(lambda rows: _build(rows), GRAPH),
        "vector_graphs",
    )


def search(graphs: DataFrame, queries: DataFrame, k: int = 10, query_rows: int = QUERY_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query (vec_id, embedding), by Euclidean distance.

    A query does not find itself (its own id).  Equal distances go by the smaller
    id.  Repeated ids count once.  Unusable queries have no rows.  Queries meet a graph
    in blocks of about ``query_rows``, so no task holds all of them.
    """
    shards = graphs.agg(F.max("shard")).first()[0]
    asked = usable(queries).dropDuplicates(["vec_id"])
    blocks = max(-(-asked.count() // query_rows), 1)
    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards or 0).cast("long")))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("shard", every_shard)
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    parts, keys = int(graphs.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["shard", "dimension", "block"]
    found = (
        graphs.repartition(parts, *keys).groupBy(*keys).cogroup(asked.repartition(parts, *keys).groupBy(*keys))
        .applyInArrow(lambda own, block: _search(own, block, k), FOUND)
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
