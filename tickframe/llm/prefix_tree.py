"""The tree of all openings that conversations share.

A node is a distinct sequence of first turns; the conversations that begin with
it are its members. The root is the empty sequence.

1. Each turn gets an id from its role and text, and each conversation one row
   per block of ``width`` turns, with the turn ids in columns by position.
2. One ``ROLLUP`` over these columns aggregates all prefixes of all blocks
   together. A later block is keyed by the node that the blocks before it lead
   to, so long conversations only add rows.
3. Sums over subtrees are a second ``ROLLUP``, over the nodes. They pass from
   block to block, as far down as openings are shared; below, a node has one
   member, one leaf and nothing to save.

Turns are ordered by ``turn`` (null first), then role and text. Null roles and
texts are empty ones. Wholly equal rows are turns of their own, and rows without
``conv_id`` are left out. A very long conversation is put in order in slices of
``SLICE_TURNS`` turn numbers, so it needs no single task. Ids of turns and nodes
are hashes of 128 bits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.workspace import materialize

BLOCK_TURNS = 8
#: Turn numbers that one task puts in order.
SLICE_TURNS = 10_000
#: Conversation ids that are joined to one text before they are hashed.
JOINED_IDS = 50_000

#: The columns of a node's key.
KEY = ["a", "b"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, the ``place`` of each turn (from 0) and its ``turn``: id and
    bytes of text."""
    return turns.sparkSession.sql(
        f"""
        WITH sliced AS (
            SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
                   coalesce(CAST(floor(turn / {SLICE_TURNS}) AS LONG), -9223372036854775808) AS slice
            FROM {{turns}} WHERE conv_id IS NOT NULL
        ), numbered AS (
            SELECT conv_id, slice, row_number() OVER (PARTITION BY conv_id, slice ORDER BY turn, role, text) - 1L AS place,
                   named_struct('a', xxhash64('a', role, text), 'b', xxhash64('b', role, text), 'n_bytes', octet_length(text)) AS turn
            FROM sliced
        ), slices AS (
            SELECT conv_id, slice,
                   sum(count(1)) OVER (PARTITION BY conv_id ORDER BY slice) - count(1) AS turns_before
            FROM sliced GROUP BY conv_id, slice
        )
        SELECT conv_id, place + turns_before AS place, turn FROM numbered JOIN slices USING (conv_id, slice)
        """,
        turns=turns,
    )


class Blocks:
    """The SQL of rows that hold ``width`` turns each, in columns ``t1``, ``t2``, ..."""

    def __init__(self, width: int):
        self.width = width
        self.names = [f"t{k}" for k in range(1, width + 1)]
        self.columns = ", ".join(self.names)
        #: How many of the columns hold a turn.
        self.filled = " + ".join(f"int({t} IS NOT NULL)" for t in self.names)

    def key(self, part: str, below: str = "TRUE") -> str:
        """One part of the key of the node at the end of a row: the key before
        the block, combined with a hash of each turn and its place."""
        steps = [f"if({t} IS NULL OR NOT ({below.format(k=k)}), 0L, xxhash64('{part}', block, {k}, {t}))" for k, t in enumerate(self.names, 1)]
        return " ^ ".join([f"before_{part}", *steps])

    def of_conversations(self, turns: DataFrame, conversations: DataFrame) -> DataFrame:
        """One row per conversation and block; each conversation has block 0.
        ``ends`` marks the block in which it ends."""
        turn_columns = ", ".join(f"max(CASE WHEN place % {self.width} = {k} THEN turn END) AS {t}" for k, t in enumerate(self.names))
        # The key before the first block is 0, so that a block's key is that of its own turns.
        own_keys = ", ".join(self.key(part).replace(f"before_{part}", "0L") + f" AS own_{part}" for part in KEY)
        earlier = "OVER (PARTITION BY conv_id ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return turns.sparkSession.sql(
            f"""
            WITH placed AS (
                SELECT conv_id, place div {self.width} AS block, place, turn FROM {{turns}}
                UNION ALL SELECT conv_id, 0L, NULL, NULL FROM {{conversations}} WHERE conv_id IS NOT NULL
            ), pivoted AS (SELECT conv_id, block, {turn_columns} FROM placed GROUP BY conv_id, block),
            keyed AS (SELECT *, {own_keys} FROM pivoted)
            SELECT conv_id, block, {self.columns},
                   {", ".join(f"coalesce(bit_xor(own_{part}) {earlier}, 0L) AS before_{part}" for part in KEY)},
                   lead(block) OVER (PARTITION BY conv_id ORDER BY block) IS NULL AS ends
            FROM keyed
            """,
            turns=turns,
            conversations=conversations,
        )

    def rollup(self, rows: DataFrame, sums: str) -> DataFrame:
        """``sums`` for every prefix of the columns of ``rows``; ``level`` is the
        prefix's length. Prefixes that end in an empty column are left out."""
        return rows.sparkSession.sql(
            f"""
            SELECT * FROM (
                SELECT block, before_a, before_b, {self.columns}, {self.width} - bit_count(grouping_id()) AS level, {sums}
                FROM {{rows}} GROUP BY block, before_a, before_b, ROLLUP({self.columns})
            ) WHERE level = {self.filled}
            """,
            rows=rows,
        )


def _nodes(blocks: Blocks, rows: DataFrame) -> DataFrame:
    """All nodes with the place where they lie in their block, their keys, and
    their parents' and children's facts."""
    found = blocks.rollup(rows, "min(conv_id) AS conv_id, count(1) AS n_convs").where("level > 0 OR block = 0")
    keys = [f"{blocks.key(part)} AS {part}" for part in KEY]
    parents = [f"{blocks.key(part, '{k} < level')} AS parent_{part}" for part in KEY]
    n_bytes = f"CASE level {' '.join(f'WHEN {k} THEN {t}.n_bytes' for k, t in enumerate(blocks.names, 1))} ELSE 0 END"
    nodes = materialize(found.selectExpr("*", f"block * {blocks.width} + level AS depth", *keys, *parents, f"(n_convs - 1) * {n_bytes} AS saved"))
    return nodes.sparkSession.sql(
        """
        SELECT n.*, p.conv_id AS parent_conv_id, p.n_convs AS parent_convs, coalesce(c.n_children, 0L) AS n_children
        FROM {nodes} n
        LEFT JOIN (SELECT parent_a AS a, parent_b AS b, count(1) AS n_children FROM {nodes} WHERE depth > 0 GROUP BY ALL) c USING (a, b)
        LEFT JOIN {nodes} p ON n.depth > 0 AND n.parent_a = p.a AND n.parent_b = p.b
        """,
        nodes=nodes,
    )


def _subtree_sums(blocks: Blocks, nodes: DataFrame) -> DataFrame:
    """Leaves and saved tokens in the subtree of each shared node, by its key."""
    shared = nodes.where("depth = 0 OR parent_convs > 1").selectExpr(
        "block", "before_a", "before_b", *blocks.names, *KEY, "int(n_convs = 1 OR n_children = 0) AS leaves", "saved"
    )
    last = shared.agg({"block": "max"}).first()[0] or 0
    found, below = None, None
    for block in range(last, -1, -1):
        rows = shared.where(f"block = {block}")
        if below is not None:
            rows = rows.join(below, KEY, "left").selectExpr(
                "block", "before_a", "before_b", *blocks.names, "leaves + coalesce(more_leaves, 0) AS leaves", "saved + coalesce(more_saved, 0) AS saved"
            )
        sums = blocks.rollup(rows, "sum(leaves) AS n_leaves, sum(saved) AS saved_tokens")
        if last:
            sums = materialize(sums)
        below = sums.where("level = 0").selectExpr("before_a AS a", "before_b AS b", "n_leaves AS more_leaves", "saved_tokens AS more_saved")
        own = sums.where("level > 0 OR block = 0").selectExpr(*(f"{blocks.key(part)} AS {part}" for part in KEY), "n_leaves", "saved_tokens")
        found = own if found is None else found.unionByName(own)
    return found


def _runs(batches: Iterator[pa.RecordBatch], start, add, finish, limit: int) -> Iterator[pa.RecordBatch]:
    """Folds runs of rows with equal keys; a run is cut after ``limit`` rows."""
    key, state, n, out = None, None, 0, []
    for batch in batches:
        for a, b, first, value in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) != key or n == limit:
                if key is not None:
                    out.append((*key, *finish(state)))
                key, state, n = (a, b), start(first), 0
            add(state, value)
            n += 1
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "first", "value"), row)) for row in out])
            out = []
    if key is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "first", "value"), (*key, *finish(state))))])


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _runs(batches, lambda first: (first, []), lambda state, i: state[1].append(str(i)), lambda state: (state[0], ",".join(state[1])), JOINED_IDS)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def add(state, ids: str) -> None:
        state[1].update(("," * state[2] + ids).encode())
        state[2] = 1

    return _runs(batches, lambda first: [first, hashlib.sha256(), 0], add, lambda state: (state[0], state[1].hexdigest()), 1 << 62)


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """For each node the digest of the conversations that end there.

    The ids of one node may be many. They are sorted and joined to long texts
    by all tasks; one task only has to hash these, one after the other."""
    schema = "a long, b long, first long, value string"
    ids = ends.selectExpr(*KEY, "CAST(conv_id AS LONG) AS first", "CAST(conv_id AS LONG) AS value")
    lists = ids.repartitionByRange(*KEY, "first").sortWithinPartitions(*KEY, "first").mapInArrow(_join_ids, schema)
    return lists.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(_hash_lists, schema).selectExpr(*KEY, "value AS ends_sha256")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, width: int = BLOCK_TURNS) -> DataFrame:
    """The nodes of ``turns(conv_id, turn, role, text)``.

    ``conversations(conv_id)`` may list conversations without turns as well;
    they are members of the root. Returns for each node ``conv_id`` (its smallest
    member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of text that members
    share with an earlier member, over the subtree) and ``ends_sha256``, the
    digest of the ids of members that have no further turn."""
    blocks = Blocks(width)
    listed = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    rows = materialize(blocks.of_conversations(numbered_turns(turns), listed.distinct()))
    nodes = materialize(_nodes(blocks, rows))
    ends = _digests_of_ends(rows.where("ends").selectExpr("conv_id", *(f"{blocks.key(part)} AS {part}" for part in KEY)))
    return nodes.join(_subtree_sums(blocks, nodes), KEY, "left").join(ends, KEY, "left").selectExpr(
        "conv_id", "CAST(depth AS LONG) AS depth", "parent_conv_id", "n_convs", "n_children",
        "coalesce(n_leaves, 1L) AS n_leaves", "coalesce(saved_tokens, 0L) AS saved_tokens", "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )
