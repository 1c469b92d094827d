"""Aligns the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE, B a SentencePiece model; both read a text with
a space before it.

1. The tokens of each side lie on the text's bytes. An as-of merge finds, for
   each token's start, the token of the other side that covers it. Both
   directions together are all pairs of overlapping tokens: the links.
2. Where tokens of both sides end at the same byte, the text is cut into groups.
3. For each pair of ids, the documents that link it are counted over the whole
   corpus. The commonest pairs are looked up in a table of bounded size on the
   executors, all others by a join, so the result is exact for any vocabulary.

Null and empty texts have no tokens. Nor have texts that a tokenizer doesn't
give back byte by byte, such as those that hold B's own mark of a space. Rows
keep their ids, repeated or null, and each row counts as a document; other
columns are left out."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm import bpe_lexicon
from tickframe.llm.piece_prefixes import KEPT_WORDS, SPACE_MARK, PieceVocabulary, encode_block, joined_entries, with_leading_space, word_encoder
from tickframe.llm.text_bytes import text_blocks
from tickframe.llm.word_ids import WordIds, library_encoder, read_text
from tickframe.workspace import fresh_dir, save_and_reload

#: Bytes of text aligned at a time; their tokens take about a hundred times as much.
BLOCK_BYTES = 1 << 19
#: Most pairs of ids that executors hold in memory, 12 bytes each.
COMMON_PAIRS = 1 << 21
#: Distinct pairs that a task counts before it reports them.
COUNTED_PAIRS = 1 << 22

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@dataclass
class Tokens:
    """The tokens of a block of texts: ids, the text each lies in, and its
    bytes, counted from the start of the block."""

    ids: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def place(cls, ids: np.ndarray, cuts: np.ndarray, sizes: np.ndarray) -> Tokens:
        """Places the ids of a block, whose texts begin at ``cuts``; ``sizes`` are
        the bytes of each id. Together, the tokens are the whole block."""
        lengths = sizes[ids]
        ends = np.cumsum(lengths)
        return cls(ids.astype(np.int64), np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)), ends - lengths, ends)


def overlapping(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The places of all overlapping tokens, as pairs from ``a`` and ``b``."""
    sides = [pd.DataFrame({"text": x.text, "start": x.starts, name: np.arange(len(x.ids))}) for x, name in ((a, "a"), (b, "b"))]
    starts_of_a = pd.merge_asof(*sides, on="start", by="text")
    starts_of_b = pd.merge_asof(*sides[::-1], on="start", by="text")
    # Tokens that start together are in both.
    later = starts_of_b["start"].to_numpy() > a.starts[starts_of_b["a"].to_numpy()]
    return (np.concatenate([starts_of_a[x].to_numpy(), starts_of_b[x].to_numpy()[later]]) for x in ("a", "b"))


def group_numbers(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group of each token of both sides, and the text of each group."""
    common = np.intersect1d(a.ends, b.ends, assume_unique=True)
    at = np.searchsorted(a.ends, common)
    return np.searchsorted(common, a.ends), np.searchsorted(common, b.ends), a.text[at]


def group_lists(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, group_text: np.ndarray, texts: int, entries: list[bytes]) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``. For each id,
    ``entries`` has its digits with a comma, a bar and a semicolon."""
    n_groups = len(group_text)
    until_a, until_b = (np.cumsum(np.bincount(x, minlength=n_groups)) for x in (group_a, group_b))
    codes = np.empty(len(group_a) + len(group_b), np.int64)
    at_a, at_b = np.arange(len(group_a)) + np.concatenate([[0], until_b])[group_a], np.arange(len(group_b)) + until_a[group_b]
    codes[at_a], codes[at_b] = 3 * a.ids, 3 * b.ids
    codes[at_a[until_a - 1]] += 1
    codes[at_b[until_b - 1]] += 2
    until = np.concatenate([[0], until_a + until_b])
    return [x[:-1] for x in joined_entries(entries, codes, until[np.searchsorted(group_text, np.arange(texts + 1))])]


class Aligner:
    """Encodes runs of texts with both tokenizers.

    Both give a text's bytes back, but B reads its own mark of a space as a
    space: such a text has other bytes after B and isn't aligned."""

    def __init__(self, tokenizer_json: str, vocabulary: PieceVocabulary):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        self.words_a = WordIds(library_encoder(self.tokenizer), KEPT_WORDS)
        self.words_b, self.joined = word_encoder(vocabulary)
        self.sizes_a = np.diff(bpe_lexicon.token_bytes(tokenizer_json)[1])
        self.sizes_b = np.fromiter(map(len, vocabulary.token_bytes), np.int64)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, int, Tokens, Tokens]]:
        """Yields (first text, texts, tokens of A, tokens of B)."""
        marked = pc.match_substring(pc.fill_null(texts, ""), SPACE_MARK)
        texts = pc.if_else(marked, pa.scalar("", texts.type), texts)
        for row, data, offsets in text_blocks(with_leading_space(texts), BLOCK_BYTES):
            ids_a, cuts_a = bpe_lexicon.encode_block(data, offsets, self.words_a, self.tokenizer)
            ids_b, cuts_b = encode_block(data, offsets, self.joined, self.words_b)
            yield row, len(offsets) - 1, Tokens.place(ids_a, cuts_a, self.sizes_a), Tokens.place(ids_b, cuts_b, self.sizes_b)


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, vocabulary: PieceVocabulary) -> Aligner:
    """A Python worker keeps its tables of encoded words for its next tasks."""
    return Aligner(tokenizer_json, vocabulary)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def _align_batches(tokenizer_json: str, vocabulary: PieceVocabulary, with_groups: bool, names: list[str]):
    """Rows with their numbers, digests, distinct linked pairs and how often each is linked."""
    n_b = len(vocabulary.token_bytes)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = aligner(tokenizer_json, vocabulary)
        entries = [b"%d%c" % (i, mark) for i in range(max(n_b, len(encode.sizes_a))) for mark in b",|;"]
        n_before = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, n, a, b in encode(batch.column(1)):
                place_a, place_b = overlapping(a, b)
                group_a, group_b, group_text = group_numbers(a, b)
                lists = group_lists(a, b, group_a, group_b, group_text, n, entries)
                text, pair = a.text[place_a], a.ids[place_a] * n_b + b.ids[place_b]
                order = np.lexsort((pair, text))
                text, pair = text[order], pair[order]
                new = np.ones(len(pair), bool)
                new[1:] = (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])
                first = np.flatnonzero(new)
                distinct = np.bincount(text[first], minlength=n)
                columns = [
                    pa.array(np.arange(n) + n_before),
                    batch.column(0).slice(row, n),
                    *(pa.array(np.bincount(x, minlength=n)) for x in (a.text, b.text, group_text, text)),
                    pa.array([hashlib.sha256(x).hexdigest() if x else "" for x in lists], pa.string()),
                    _lists(pair[first], distinct),
                    _lists(np.diff(np.append(first, len(pair))).astype(np.int32), distinct),
                ]
                if with_groups:
                    columns.append(pa.array([x.decode() for x in lists], pa.string()))
                n_before += n
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return align


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of a task and how many documents link each."""
    pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        met, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        pairs, which = np.unique(np.concatenate([pairs, met]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        if len(pairs) > COUNTED_PAIRS:
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])
            pairs, counts = pairs[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])


def common_pairs(counted: DataFrame, limit: int) -> DataFrame:
    """The pairs in at least 2 ** k documents, for the least k that leaves ``limit`` pairs or fewer."""
    sizes = counted.groupBy(F.floor(F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()
    total, least = 0, 1 << 62
    for size, n in sizes:
        total += n
        if total > limit:
            break
        least = 1 << size
    return counted.where(F.col("n") >= least)


def _look_up(common, kept: list[str]):
    """Sums over the pairs that ``common`` holds; the others are left for a join."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = common.value
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            sizes = np.diff(pairs.offsets.to_numpy())
            row, pair = np.repeat(np.arange(len(sizes)), sizes), pairs.flatten().to_numpy()
            place = np.searchsorted(known, pair)
            found = place < len(known)
            found[found] = known[place[found]] == pair[found]
            at, linked, of = place[found], times[found], row[found]
            order = [
                pa.array(np.bincount(of, linked * best[at], len(sizes)).astype(np.int64)),
                # Sums of whole numbers below 2 ** 53 are exact.
                pa.array(np.bincount(of, linked * counts[at], len(sizes)).astype(np.int64)),
                _lists(pair[~found], np.bincount(row[~found], minlength=len(sizes))),
                _lists(times[~found], np.bincount(row[~found], minlength=len(sizes))),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + order, names=[*kept, "n_best", "count_sum", "pairs", "times"])

    return look_up


def align_documents(
    documents: DataFrame, tokenizer_path: str, model_path: str, with_groups: bool = True, common_limit: int = COMMON_PAIRS
) -> DataFrame:
    """Aligns the tokens of ``documents(doc_id, text)``.

    Returns ``doc_id``; the tokens of each side, groups and links (``n_a``,
    ``n_b``, ``n_groups``, ``n_links``); ``n_best``, the links whose pair is in as
    many documents as any pair of its A id; ``count_sum``, the documents of each
    link's pair, added up; ``groups_sha256``, the digest of the groups; and,
    with ``with_groups``, the ``groups`` as ``a1,a2|b1;a3|b2,b3``, in decimal ids."""
    spark, vocabulary = documents.sparkSession, PieceVocabulary.load(model_path)
    kept = ["row", "doc_id", *COUNTS, "groups_sha256"]
    types = ["long", documents.schema["doc_id"].dataType.simpleString(), *["long"] * len(COUNTS), "string"]
    groups = ["groups"] * with_groups
    schema = ", ".join(f"{c} {t}" for c, t in zip(kept, types))
    align = _align_batches(read_text(tokenizer_path), vocabulary, with_groups, [*kept, "pairs", "times", *groups])
    aligned = documents.select("doc_id", "text").mapInArrow(align, f"{schema}, pairs array<long>, times array<int>" + ", groups string" * with_groups)
    folder = fresh_dir(spark, "alignment")
    aligned = save_and_reload(aligned, f"{folder}/links")

    counted = aligned.select("pairs").mapInArrow(_count_batches, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counted = save_and_reload(counted, f"{folder}/pairs")
    # One row for each id of A.
    best = counted.groupBy((F.col("pair") / len(vocabulary.token_bytes)).cast("long").alias("a")).agg(F.max("n").alias("most"))
    counted = counted.join(F.broadcast(best), F.expr(f"pair div {len(vocabulary.token_bytes)} = a")).selectExpr("pair", "n", "n = most AS best")
    common = common_pairs(counted, common_limit).orderBy("pair").toPandas()
    shared = spark.sparkContext.broadcast(tuple(common[c].to_numpy(t) for c, t in (("pair", np.int64), ("n", np.int64), ("best", bool))))

    summed = aligned.mapInArrow(_look_up(shared, [*kept, *groups]), schema + ", groups string" * with_groups + ", n_best long, count_sum long, pairs array<long>, times array<int>")
    summed = save_and_reload(summed, f"{folder}/sums")
    rest = summed.where("size(pairs) > 0").selectExpr("row", "inline(arrays_zip(pairs, times))").withColumnRenamed("pairs", "pair")
    rest = rest.join(counted, "pair").groupBy("row").agg(F.expr("sum(times * n) AS more_sum"), F.expr("sum(if(best, times, 0)) AS more_best"))
    return summed.join(rest, "row", "left").selectExpr(
        "doc_id", *COUNTS, "n_best + coalesce(more_best, 0) AS n_best", "count_sum + coalesce(more_sum, 0) AS count_sum", "groups_sha256", *groups
    )
