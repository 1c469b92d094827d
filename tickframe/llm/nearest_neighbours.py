"""Approximate nearest neighbours by a neighbour graph.

*Building (NN-descent).* Vectors start with neighbours from small blocks around
common pivots. Then, turn by turn, the neighbours of each vector are introduced
to each other, and every vector keeps the nearest it has met, until few
improve. *Searching.* From its own place and the pivots nearest to it, each
query walks the graph: the neighbours of the nearest vectors found so far are
measured, until none of them is new. Its own place matters in tight groups,
whose edges all stay inside, so that no pivot elsewhere leads to them.

Equal vectors are one node, however many rows share them. Rows whose vector is
null or zero, holds null or non-finite numbers, or isn't of the most common
length take no part. The pivots are a bounded sample; all vectors are indexed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.workspace import materialize

#: One pivot for this many vectors, up to a bound.
PIVOT_ROWS = 200
MAX_PIVOTS = 1024
#: Each vector starts in the blocks of its nearest pivots, so that blocks overlap.
START_BLOCKS = 3
#: Neighbours kept per vector, and as many that have it as a neighbour are introduced with them.
NEIGHBOURS = 24
BLOCK_ROWS = 800
MEETING_ROWS = 256
MAX_TURNS = 8
#: Building ends when fewer of the edges change in a turn.
MIN_CHANGE = 0.02
#: Vectors that a query keeps while it walks.
BEAM = 250
ENTRIES = 8
MAX_STEPS = 20

_SQUARES = "aggregate(zip_with({}, {}, (x, y) -> (cast(x AS double) - y) * (cast(x AS double) - y)), 0D, (s, x) -> s + x)"


def valid_vectors(table: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the rows that take part."""
    usable = "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)"
    rows = table.select("vec_id", "embedding").where(usable)
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    return rows.join(F.broadcast(length.select("n")), F.expr("size(embedding) = n")).drop("n")


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    products = a @ np.swapaxes(b, -1, -2)
    return np.maximum((a * a).sum(-1)[..., :, None] + (b * b).sum(-1)[..., None, :] - 2 * products, 0)


def _nearest_pivots(pivots: np.ndarray, count: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = _squared_distances(_matrix(batch.column(1), batch.num_rows), pivots)
                near = np.argsort(distances, axis=1, kind="stable")[:, :count].astype(np.int32)
                offsets = pa.array(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(near.reshape(-1)))], names=["node", "vector", "pivots"])

    return assign


def _edges(a: np.ndarray, b: np.ndarray, distance: np.ndarray) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "distance": pa.array(distance, pa.float64())})


def _block_edges(block: pa.Table) -> pa.Table:
    """The nearest neighbours of each vector within its block."""
    nodes, vectors = block["node"].to_numpy(), _matrix(block["vector"], len(block))
    distances = _squared_distances(vectors, vectors)
    np.fill_diagonal(distances, np.inf)
    near = np.argsort(distances, axis=1, kind="stable")[:, : min(NEIGHBOURS, len(nodes) - 1)]
    return _edges(np.repeat(nodes, near.shape[1]), nodes[near].reshape(-1), np.take_along_axis(distances, near, 1).reshape(-1))


def _introductions(meetings: pa.Table) -> pa.Table:
    """For each host of a group: the pairs of its guests that are nearer to
    each other than the farthest neighbour that the first of them has."""
    host, guest, worst = (meetings[c].to_numpy() for c in ("host", "node", "worst"))
    vectors = _matrix(meetings["vector"], len(meetings))
    order = np.argsort(host, kind="stable")
    _, first, counts = np.unique(host[order], return_index=True, return_counts=True)
    seat = np.arange(len(order)) - np.repeat(first, counts)
    table = np.full((len(counts), counts.max()), -1)
    table[np.repeat(np.arange(len(counts)), counts), seat] = order
    distances = _squared_distances(vectors[table], vectors[table])
    new = (table[:, :, None] >= 0) & (table[:, None, :] >= 0) & (distances < worst[table][:, :, None])
    group, i, j = np.nonzero(new & (guest[table][:, :, None] != guest[table][:, None, :]))
    return _edges(guest[table[group, i]], guest[table[group, j]], distances[group, i, j])


def _first_per(rows: DataFrame, key: str, order: list[str], count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("place", place).where(f"place <= {count}")


def build_graph(nodes: DataFrame) -> DataFrame:
    """The neighbour graph ``(a, b, distance)`` of ``nodes(node, vector, pivots)``;
    distances are squared."""
    size = nodes.count()
    starts = nodes.selectExpr("node", "vector", f"explode(slice(pivots, 1, {START_BLOCKS})) AS pivot")
    blocks = starts.groupBy("pivot").count().selectExpr("pivot", f"ceil(count / {BLOCK_ROWS}) AS parts")
    placed = starts.join(blocks, "pivot").withColumn("part", F.expr("pmod(xxhash64(node, pivot), parts)"))
    schema = "a long, b long, distance double"
    met = placed.groupBy("pivot", "part").applyInArrow(_block_edges, schema).groupBy("a", "b").agg(F.min("distance").alias("distance"))
    edges = materialize(_first_per(met, "a", ["distance", "b"], NEIGHBOURS).drop("place"))
    vectors = nodes.select("node", "vector")
    groups = -(-size // MEETING_ROWS)
    for _ in range(MAX_TURNS):
        backward = _first_per(edges.selectExpr("b AS host", "a AS node"), "host", [F.expr("xxhash64(host, node)"), "node"], NEIGHBOURS)
        meetings = edges.selectExpr("a AS host", "b AS node").union(backward.select("host", "node")).distinct()
        worst = edges.groupBy("a").agg(F.expr(f"if(count(*) < {NEIGHBOURS}, double('infinity'), max(distance))").alias("worst"))
        guests = vectors.join(worst.withColumnRenamed("a", "node"), "node", "left").fillna(float("inf"), ["worst"])
        met = meetings.join(guests, "node").withColumn("part", F.expr(f"pmod(xxhash64(host), {max(groups, 1)})"))
        found = met.groupBy("part").applyInArrow(_introductions, schema)
        every = edges.selectExpr("*", "0 AS new").union(found.selectExpr("*", "1 AS new")).groupBy("a", "b").agg(F.min("distance").alias("distance"), F.min("new").alias("new"))
        edges = materialize(_first_per(every, "a", ["distance", "b"], NEIGHBOURS).drop("place"))
        changed, total = edges.agg(F.sum("new"), F.count("*")).first()
        edges = edges.drop("new")
        if (changed or 0) <= MIN_CHANGE * total:
            break
    return edges


def search_graph(queries: DataFrame, nodes: DataFrame, edges: DataFrame, pivot_nodes: DataFrame) -> DataFrame:
    """Up to ``BEAM`` near nodes ``(query, node, distance)`` of every one of
    ``queries(query, node, vector, pivots)``; distances are squared."""
    lists = edges.groupBy("a").agg(F.collect_list("b").alias("near")).withColumnRenamed("a", "node")
    # The graph's edges are walked both ways: the nearest of those that have a node as neighbour belong to its list.
    backward = _first_per(edges.selectExpr("b AS node", "a AS near", "distance"), "node", ["distance", "near"], NEIGHBOURS)
    backward = backward.groupBy("node").agg(F.collect_list("near").alias("back"))
    lists = materialize(lists.join(backward, "node", "full").selectExpr("node", "array_union(coalesce(near, array()), coalesce(back, array())) AS near"))
    sought = queries.select("query", F.col("vector").alias("target"))

    def measured(pairs: DataFrame) -> DataFrame:
        return pairs.join(nodes.select("node", "vector"), "node").join(sought, "query").selectExpr(
            "query", "node", f"{_SQUARES.format('vector', 'target')} AS distance", "true AS fresh"
        )

    entries = queries.select("query", F.explode("pivots").alias("pivot")).join(pivot_nodes, "pivot").select("query", "node")
    beam = materialize(measured(entries.union(queries.select("query", "node")).distinct()))
    for _ in range(MAX_STEPS):
        step = beam.where("fresh").join(lists, "node").select("query", F.explode("near").alias("node")).distinct()
        step = step.join(beam.select("query", "node"), ["query", "node"], "left_anti")
        seen = beam.withColumn("fresh", F.lit(False)).unionByName(measured(step))
        beam = materialize(_first_per(seen, "query", ["distance", "node"], BEAM).drop("place"))
        if beam.where("fresh").isEmpty():
            break
    return beam.drop("fresh")


def nearest_neighbours(table: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The nearest rows of ``table(vec_id, embedding)`` found for every row of
    ``queries``, a selection of its rows, by Euclidean distance and then
    ``vec_id``; a query's own ``vec_id`` is left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``."""
    rows = valid_vectors(table)
    distinct = materialize(rows.groupBy("embedding").count().select(F.monotonically_increasing_id().alias("node"), F.col("embedding").alias("vector")))
    # One bounded sample: the nodes with the smallest hashes.
    n_pivots = min(MAX_PIVOTS, -(-distinct.count() // PIVOT_ROWS))
    pivots = distinct.orderBy(F.xxhash64("vector"), "node").limit(n_pivots).toPandas()
    if pivots.empty:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centres = np.stack(pivots["vector"].to_numpy()).astype(np.float64)
    pivot_nodes = table.sparkSession.createDataFrame([(k, int(node)) for k, node in enumerate(pivots["node"])], "pivot int, node long")
    kind = distinct.schema["vector"].dataType.simpleString()
    nodes = materialize(distinct.mapInArrow(_nearest_pivots(centres, ENTRIES), f"node long, vector {kind}, pivots array<int>"))
    edges = build_graph(nodes)

    members = rows.join(nodes.selectExpr("node", "vector AS embedding"), "embedding").select("node", "vec_id").distinct()
    members = materialize(_first_per(members, "node", ["vec_id"], count + 1).select("node", "vec_id"))
    asked = valid_vectors(table).join(queries.select("vec_id").distinct(), "vec_id", "left_semi").selectExpr("vec_id AS query", "embedding AS vector")
    asked = asked.dropDuplicates(["query"]).join(nodes, "vector").select("query", "node", "vector", "pivots")
    found = search_graph(materialize(asked), nodes, edges, pivot_nodes).join(members, "node").where("vec_id <> query")
    best = _first_per(found.groupBy("query", "vec_id").agg(F.min("distance").alias("distance")), "query", ["distance", "vec_id"], count)
    return best.selectExpr("query AS query_id", "place AS rank", "vec_id", "sqrt(distance) AS score")
