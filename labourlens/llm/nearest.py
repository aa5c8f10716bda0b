"""Approximate nearest neighbours by NN-descent and greedy graph search.

NN-descent starts from a random neighbour graph and improves it by Spark
joins: around every node its neighbours and reverse neighbours meet, and
each takes over the nearest of these neighbours of neighbours.  Queries walk
the finished graph greedily, always from the best nodes found so far.

Nodes are distinct vectors, so any number of copies costs one node.  They
are dealt into shards of bounded size with a graph each; every query
searches every shard, in blocks of queries, and the results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourlens.llm.common import written

SHARD_NODES = 30_000
BLOCK_QUERIES = 1_000
EDGES = "node long, near long, score float"


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def keep_nearest(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The ``most`` best distinct neighbours of every node among all edges of a task."""
    if held := list(batches):
        table = pa.Table.from_batches(held)
        yield best_edges(*(table[c].to_numpy() for c in ("node", "near", "score")), most)


def best_edges(node: np.ndarray, near: np.ndarray, score: np.ndarray, most: int) -> pa.RecordBatch:
    order = np.lexsort((near, -score, node))
    node, near, score = node[order], near[order], score[order]
    new = np.concatenate([[True], (node[1:] != node[:-1]) | (near[1:] != near[:-1])])
    node, near, score = node[new], near[new], score[new]
    first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
    rank = np.arange(len(node)) - np.repeat(first, np.diff(np.append(first, len(node))))
    kept = rank < most
    return pa.RecordBatch.from_arrays([pa.array(node[kept]), pa.array(near[kept]), pa.array(score[kept])], ["node", "near", "score"])


def meet(met: DataFrame, most: int) -> DataFrame:
    """Edges between the members of each meeting (columns ``meeting``, ``node``, ``worst``, ``vector``).

    Members are compared all with all, but a meeting has bounded size.  Only
    edges better than a member's worst present neighbour are returned, at
    most ``most`` for a node and task.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        size, rest = 0, None

        def join(table: pa.Table) -> None:
            nonlocal size
            meeting, node, worst = (table[c].to_numpy() for c in ("meeting", "node", "worst"))
            vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float16).reshape(len(table), -1).astype(np.float32)
            first = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1]]))
            sizes = np.diff(np.append(first, len(table)))
            for a in range(0, len(first), 256):
                width = int(sizes[a:a + 256].max())
                place = np.minimum(first[a:a + 256, None] + np.arange(width), len(table) - 1)
                there = np.arange(width) < sizes[a:a + 256, None]
                own = vectors[place]
                scores = own @ own.transpose(0, 2, 1)
                scores[~(there[:, :, None] & there[:, None, :]) | (node[place][:, :, None] == node[place][:, None, :])] = -np.inf
                top = np.argpartition(-scores, min(8, width - 1), axis=2)[:, :, :8]
                value = np.take_along_axis(scores, top, 2)
                better = value > worst[place][:, :, None]
                x, y, _ = np.nonzero(better)
                found.append((node[place[x, y]], node[place[x, top[better]]], value[better]))
                size += len(x)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            meeting = table["meeting"].to_numpy()
            whole = int(np.searchsorted(meeting, meeting[-1])) if len(meeting) else 0
            if whole:
                join(table.slice(0, whole))
            rest = table.slice(whole)
            if size > 2_000_000:
                yield best_edges(*map(np.concatenate, zip(*found)), most)
                found, size = [], 0
        if rest is not None and len(rest):
            join(rest)
        if found:
            yield best_edges(*map(np.concatenate, zip(*found)), most)

    return met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, EDGES)


def neighbour_graph(nodes: DataFrame, degree: int = 20, rounds: int = 5) -> DataFrame:
    """Directed graph of near neighbours (``EDGES``), ``degree`` a node, by NN-descent.

    ``nodes`` has ``node``, ``shard`` and ``half`` (the vector in half
    precision, which only steers the graph).
    """
    def nearest(edges: DataFrame, name: str) -> DataFrame:
        return written(edges.repartition("node").mapInArrow(lambda batches: keep_nearest(batches, degree), EDGES), name)

    def with_vectors(met: DataFrame) -> DataFrame:
        return met.join(nodes.select(F.col("node").alias("own"), F.col("half").alias("vector")), met["node"] == F.col("own")) \
            .select("meeting", "node", "worst", "vector")

    shards = nodes.groupBy("shard").agg(F.greatest(F.lit(1), F.ceil(F.count("*") / 60)).alias("groups"))
    dealt = nodes.join(F.broadcast(shards), "shard")  # a row per SHARD_NODES nodes
    random = [dealt.select(F.xxhash64(F.lit(seed), "shard", F.pmod(F.xxhash64("node", F.lit(seed)), "groups")).alias("meeting"),
                           "node", F.lit(float("-inf")).cast("float").alias("worst"), F.col("half").alias("vector")) for seed in (1, 2, 3)]
    graph = nearest(meet(random[0].union(random[1]).union(random[2]), degree), "neighbour-graph")
    for turn in range(rounds):
        # Reverse neighbours are sampled, as NN-descent does, so that hubs stay bounded.
        by_hash = Window.partitionBy("near").orderBy(F.xxhash64("node", F.lit(turn)))
        back = graph.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= degree)
        met = graph.select(F.col("node").alias("meeting"), F.col("near").alias("node")) \
            .union(back.select(F.col("near").alias("meeting"), "node")) \
            .union(nodes.select(F.col("node").alias("meeting"), "node")).distinct()
        worst = graph.groupBy(F.col("node").alias("of")).agg(F.min("score").alias("worst"))
        met = met.join(worst, met["node"] == worst["of"], "left") \
            .select("meeting", "node", F.coalesce("worst", F.lit(float("-inf")).cast("float")).alias("worst"))
        graph = nearest(graph.union(meet(with_vectors(met), degree)), "neighbour-graph")
    return graph


def greedy_search(vectors: np.ndarray, links: list[np.ndarray], query: np.ndarray, starts: np.ndarray, most: int,
                  beam: int, stride: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the best ``most`` nodes found from ``starts``, ties to the smaller position.

    The ``stride`` best nodes not yet expanded among the best ``beam`` hand
    over their neighbours, until all of these are expanded.
    """
    seen = np.zeros(len(vectors), bool)
    seen[starts] = True
    nodes, scores, done = starts, vectors[starts] @ query, np.zeros(len(starts), bool)
    while True:
        if len(nodes) > beam:
            best = np.argpartition(-scores, beam)[:beam]
            nodes, scores, done = nodes[best], scores[best], done[best]
        waiting = np.flatnonzero(~done)
        if not len(waiting):
            break
        waiting = waiting[np.argsort(-scores[waiting])[:stride]]
        done[waiting] = True
        new = np.unique(np.concatenate([links[i] for i in nodes[waiting]]))
        new = new[~seen[new]]
        seen[new] = True
        nodes, scores = np.concatenate([nodes, new]), np.concatenate([scores, vectors[new] @ query])
        done = np.concatenate([done, np.zeros(len(new), bool)])
    best = np.lexsort((nodes, -scores))[:most]
    return nodes[best], scores[best]


def nearest_neighbours(rows: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       most: int = 20, degree: int = 20, rounds: int = 5, beam: int = 400) -> DataFrame:
    """The ``most`` nearest other rows of each row that ``queries`` selects.

    Nearness is the inner product in double precision.  Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``, nearest first, ties
    to the smaller id; fewer where there are fewer rows.  Null and zero
    vectors and those with null or non-finite components take no part, nor
    do rows without an id.  Ids are integers and vectors have one length.
    The search is approximate: ``degree``, ``rounds`` and ``beam`` trade
    time for recall.
    """
    valid = written(rows.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
                    .select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double") + 0.0).alias("vector"),
                            queries.alias("asked")), "vectors")
    distinct = valid.groupBy("vector").agg(F.min("id").alias("node"), F.max("asked").alias("asked"))
    shards = max(1, -(-distinct.count() // SHARD_NODES))

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [np.array(x, np.float64) for x in batch.column(2).to_pylist()]
            size = max((np.abs(x).max() for x in whole), default=1.0)
            half = [(x / max(1.0, size / 60_000)).astype(np.float16).tobytes() for x in whole]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([x.tobytes() for x in whole], pa.binary()),
                                              pa.array(half, pa.binary()), batch.column(3)], ["node", "shard", "whole", "half", "asked"])

    nodes = written(distinct.select("node", F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"), "vector", "asked")
                    .mapInArrow(halves, "node long, shard long, whole binary, half binary, asked boolean"), "nodes")
    graph = neighbour_graph(nodes, degree, rounds)
    near = graph.groupBy(F.col("node").alias("from")).agg(F.collect_list("near").alias("near"))
    linked = nodes.join(near, nodes["node"] == near["from"], "left").select("shard", "node", "whole", "near")
    asked = nodes.where("asked").select(F.col("node").alias("query"), F.col("whole").alias("wanted"))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def search(index: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(wanted):
            return pd.DataFrame({"query": [], "found": [], "score": []}).astype({"query": int, "found": int})
        index = index.sort_values("node")
        ids = index["node"].to_numpy()
        vectors = np.frombuffer(b"".join(index["whole"]), np.float64).reshape(len(ids), -1)
        sizes = np.array([0 if x is None else len(x) for x in index["near"]])
        source = np.repeat(np.arange(len(ids)), sizes)
        target = np.searchsorted(ids, np.concatenate([np.zeros(0, np.int64), *(x for x in index["near"] if x is not None)]))
        ends, others = np.concatenate([source, target]), np.concatenate([target, source])
        order = np.argsort(ends, kind="stable")
        links = np.split(others[order], np.searchsorted(ends[order], np.arange(1, len(ids))))
        starts = np.random.default_rng(5).permutation(len(ids))[:64]
        found = []
        for query, vector in zip(wanted["query"], wanted["wanted"]):
            where, scores = greedy_search(vectors, links, np.frombuffer(vector, np.float64), starts, most + 1, beam)
            found.append(pd.DataFrame({"query": query, "found": ids[where], "score": scores}))
        return pd.concat(found)

    left = linked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block")
    right = asked.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).groupBy("shard", "block")
    hits = left.cogroup(right).applyInPandas(search, "query long, found long, score double")

    # Copies of a node share its score; its smallest ids are all that can rank.
    copy = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    members = written(valid.join(distinct.select(F.col("vector").alias("same"), "node"), valid["vector"] == F.col("same"))
                      .select("id", "node", "asked"), "members")
    copies = members.withColumn("copy", copy).where(F.col("copy") <= most + 1).select(F.col("node").alias("found"), "id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return hits.join(members.where("asked").select(F.col("node").alias("query"), F.col("id").alias("query_id")), "query") \
        .join(copies, "found").where("id <> query_id").withColumn("rank", rank).where(F.col("rank") <= most) \
        .select("query_id", "rank", "id", "score")
