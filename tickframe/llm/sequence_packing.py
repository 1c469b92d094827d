"""Packing documents into training sequences of equal attention cost.

A piece of n tokens costs ``n + n * n / QUADRATIC_TOKENS``: a linear part for
the layers and a quadratic one for attention inside the piece. Pieces are
taken by descending cost, and each goes to the sequence of the lowest cost so
far that still has room for it, so that sequences fill up evenly and a batch
doesn't wait for its dearest member.

Documents are encoded once. A document longer than a sequence is cut into full
sequences and a rest; all other documents stay whole. Pieces are dealt at
random to packing groups of bounded size, so a group fits one task however
large the corpus is. Groups are packed by the pieces' lengths alone, and the
token ids join their places afterwards.

A null text is an empty one and has only the end token. Repeated rows and
null or repeated ids are packed like any other."""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.text_bytes import text_blocks, word_spans
from tickframe.llm.word_ids import WordIds, library_encoder, read_text
from tickframe.workspace import fresh_dir, save_and_reload

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
QUADRATIC_TOKENS = 8192
#: Mean number of pieces packed together by one task.
GROUP_PIECES = 20_000

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def piece_cost(tokens: int) -> float:
    return tokens + tokens * tokens / QUADRATIC_TOKENS


class _Rooms:
    """Open sequences by free tokens; finds the cheapest with enough room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.heaps = [[] for _ in range(self.leaves)]
        self.best = [None] * (2 * self.leaves)

    def _refresh(self, free: int) -> None:
        node = free + self.leaves
        self.best[node] = self.heaps[free][0] if self.heaps[free] else None
        while node > 1:
            a, b = self.best[node & ~1], self.best[node | 1]
            node >>= 1
            self.best[node] = b if a is None else a if b is None else min(a, b)

    def put(self, cost: float, sequence: int, free: int) -> None:
        heapq.heappush(self.heaps[free], (cost, sequence, free))
        self._refresh(free)

    def take(self, tokens: int) -> tuple[float, int, int] | None:
        low, high, found = tokens + self.leaves, 2 * self.leaves, None
        while low < high:
            if low & 1:
                found = min(filter(None, (found, self.best[low])), default=None)
                low += 1
            if high & 1:
                high -= 1
                found = min(filter(None, (found, self.best[high])), default=None)
            low, high = low >> 1, high >> 1
        if found:
            heapq.heappop(self.heaps[found[2]])
            self._refresh(found[2])
        return found


def assign_sequences(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, n = _Rooms(capacity), -(-int(lengths.sum()) // capacity)
    for k in range(n):
        rooms.put(0.0, k, capacity)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        tokens = int(lengths[piece])
        cost, k, free = rooms.take(tokens) or (0.0, n, capacity)
        n = max(n, k + 1)
        sequence[piece], offset[piece] = k, capacity - free
        rooms.put(cost + piece_cost(tokens), k, free - tokens)
    return sequence, offset


def lower_case_word_ids(data: np.ndarray, offsets: np.ndarray, word_ids: WordIds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, ids per word and words before each text, for tokenizers that lower
    the case and never join letters with punctuation. Lower-casing first saves
    table entries; it must not make a special token of ``<|...|>`` in capitals."""
    if b"<|" not in data.tobytes():
        data = _LOWER[data]
    starts, ends, before = word_spans(data, offsets, marks_apart=True)
    return *word_ids(data, starts, ends), before


def _piece_batches(tokenizer_json: str, capacity: int, end_token: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        word_ids = WordIds(library_encoder(Tokenizer.from_str(tokenizer_json)))
        task = TaskContext.get().partitionId()
        deal, n_before = np.random.default_rng(task), task << 40
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                ids, lengths, before = lower_case_word_ids(data, offsets, word_ids)
                cuts = np.concatenate([[0], np.cumsum(lengths)])[before]
                ids = np.insert(ids, cuts[1:], end_token).astype(np.int32)
                cuts += np.arange(len(cuts))
                tokens = np.diff(cuts)
                n_pieces = -(-tokens // capacity)
                text = np.repeat(np.arange(len(tokens)), n_pieces)
                start = (np.arange(len(text)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * capacity
                length = np.minimum(capacity, tokens[text] - start)
                ends = np.concatenate([[0], np.cumsum(length)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(text)) + n_before), batch.column(0).take(pa.array(text + row)), pa.array(start), pa.array(length),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(tokens[text]), pa.array(deal.random(len(text)))],
                    names=["piece", "doc_id", "start", "length", "ids", "doc_tokens", "draw"],
                )
                n_before += len(text)

    return pieces


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN
) -> DataFrame:
    """Packs ``documents(doc_id, text)``.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's ids, those ``ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Each document's ids end with ``end_token``. The
    ids of a sequence's pieces, by ``offset``, are the training sequence."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    encoded = documents.select("doc_id", "text").mapInArrow(
        _piece_batches(read_text(tokenizer_path), capacity, end_token),
        f"piece long, doc_id {id_type}, start long, length long, ids array<int>, doc_tokens long, draw double",
    )
    # Parquet, so that packing reads the lengths without the ids.
    pieces = save_and_reload(encoded, fresh_dir(documents.sparkSession, "pieces"))
    groups = -(-pieces.count() // GROUP_PIECES)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "draw"], ascending=[False, True], ignore_index=True)
        sequence, offset = assign_sequences(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(group["packing_group"].to_numpy(np.int64) << 32) + sequence, offset=offset)[["piece", "sequence_id", "offset"]]

    dealt = pieces.select("piece", "length", "draw", F.floor(F.col("draw") * groups).alias("packing_group"))
    places = dealt.groupBy("packing_group").applyInPandas(pack, "piece long, sequence_id long, offset long")
    return pieces.join(places, "piece").select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def with_id_checksums(packed: DataFrame) -> DataFrame:
    """``packed`` with ``ids_crc32``, the checksum of the ids as little-endian
    32-bit integers, in place of ``ids``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            raw, at = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B"), (ids.offsets.to_numpy() * 4).tolist()
            sums = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])], pa.int64())
            columns = [sums if c == "ids" else batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["ids_crc32" if c == "ids" else c for c in packed.columns]
    types = ["long" if c == "ids" else packed.schema[c].dataType.simpleString() for c in packed.columns]
    return packed.mapInArrow(add, ", ".join(f"{c} {t}" for c, t in zip(names, types)))
