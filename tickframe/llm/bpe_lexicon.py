"""Byte-level BPE encoding with a lexicon of frequent words, and decoding.

1. Words are counted over all texts, and the most frequent are encoded once.
2. They are compiled into a minimal acyclic transducer: an automaton whose
   words share prefixes and suffixes, and whose transitions add up to a word's
   number, which gives its ids. It is one array, which every executor fetches
   as a file and maps into memory.
3. Each distinct word of a block of texts is looked up there; the tokenizer
   merges those not found. The ids are the same as those of whole texts.

A null text counts as an empty one and has no ids. Rows keep their ids,
repeated or null."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.text_bytes import IS_SPACE, hash_spans, is_letter, is_mark, text_blocks
from tickframe.llm.word_ids import WordIds, byte_letters, gather_runs, library_encoder, read_text
from tickframe.workspace import fresh_dir

#: Most words in the lexicon, and their greatest length in bytes.
LEXICON_WORDS = 50_000
LEXICON_WORD_BYTES = 40
#: A task reports the words it met this often; a word that is frequent everywhere is so in some task.
REPORTED_COUNT = 8
#: Distinct words that a task counts before it reports them.
COUNTED_WORDS = 1 << 20

_SPECIAL = "<|endoftext|>"


def piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts texts where the tokenizer's pattern always cuts: before the last
    white space of a run, around a run's rest, and between ASCII letters and
    punctuation. Returns starts, ends and pieces before each text."""
    n = len(data)
    begins = np.zeros(n + 1, bool)
    space = IS_SPACE[data]
    firsts = offsets[offsets < n]
    before, after = np.zeros(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[firsts] = False
    after[firsts[firsts > 0] - 1] = True
    begins[:n] = space & (~before | ~after)
    letter, mark = is_letter(data), is_mark(data)
    begins[1:n] |= (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1]) | (~space[1:] & space[:-1] & (data[:-1] != 0x20))
    begins[firsts] = True
    starts = np.flatnonzero(begins[:n])
    return starts, np.append(starts[1:], n)[: len(starts)], np.searchsorted(starts, offsets)


def needs_whole_text(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The texts that must not be cut: those with white space outside ASCII or
    a special token."""
    lead = np.flatnonzero(np.isin(data[:-2], (0xC2, 0xE1, 0xE2, 0xE3))) if len(data) > 2 else np.empty(0, np.int64)
    a, b, c = data[lead], data[lead + 1], data[lead + 2]
    spaces = (a == 0xC2) & ((b == 0x85) | (b == 0xA0)) | (a == 0xE1) & (b == 0x9A) & (c == 0x80) | (a == 0xE3) & (b == 0x80) & (c == 0x80)
    spaces |= (a == 0xE2) & ((b == 0x80) & ((c <= 0x8A) | np.isin(c, (0xA8, 0xA9, 0xAF))) | (b == 0x81) & (c == 0x9F))
    at = lead[spaces].tolist()
    if len(data) >= 2 and data[-2] == 0xC2 and data[-1] in (0x85, 0xA0):
        at.append(len(data) - 2)
    raw, special = data.tobytes(), _SPECIAL.encode()
    k = raw.find(special)
    while k >= 0:
        at.append(k)
        k = raw.find(special, k + 1)
    return np.unique(np.searchsorted(offsets, at, "right") - 1).astype(np.int64)


class Transducer:
    """A minimal acyclic automaton from byte words to token ids, held in one
    integer array: sorted transitions, their targets and steps, final states,
    and the ids of each word number."""

    def __init__(self, array: np.ndarray):
        self.array = array
        n_edges, n_states, n_words, n_ids = (int(x) for x in array[:4])
        cuts = np.cumsum([4, n_edges, n_edges, n_edges, n_states, n_words + 1, n_ids])
        self.edges, self.targets, self.steps, self.final, self.offsets, self.ids = (array[a:b] for a, b in zip(cuts, cuts[1:]))

    @classmethod
    def build(cls, entries: dict[bytes, list[int]]) -> Transducer:
        """Adds words in order; once a word leaves a branch, its states are
        replaced by equal ones that exist already."""
        words = sorted(entries)
        children: list[dict[int, int]] = [{}]
        final = [False]
        register: dict[tuple, int] = {}
        path: list[tuple[int, int, int]] = []

        def settle(depth: int) -> None:
            while len(path) > depth:
                parent, byte, child = path.pop()
                shape = (final[child], *children[child].items())
                children[parent][byte] = register.setdefault(shape, child)

        last = b""
        for word in words:
            shared = len(os.path.commonprefix([word, last]))
            settle(shared)
            state = path[-1][2] if path else 0
            for byte in word[shared:]:
                children.append({})
                final.append(False)
                path.append((state, byte, len(children) - 1))
                children[state][byte] = state = len(children) - 1
            final[state] = True
            last = word
        settle(0)

        # Number the states that are left, and count the words that end below each.
        numbers, order, stack = {0: 0}, [0], [0]
        while stack:
            for child in children[stack.pop()].values():
                if child not in numbers:
                    numbers[child] = len(numbers)
                    order.append(child)
                    stack.append(child)
        below: dict[int, int] = {}
        stack = [0]
        while stack:
            open_children = [c for c in children[stack[-1]].values() if c not in below]
            if open_children:
                stack += open_children
            else:
                state = stack.pop()
                below[state] = final[state] + sum(below[c] for c in children[state].values())
        edges = []
        for state in order:
            step = int(final[state])
            for byte, child in sorted(children[state].items()):
                edges.append((numbers[state] * 256 + byte, numbers[child], step))
                step += below[child]
        edges.sort()
        ids = [entries[w] for w in words]
        offsets = np.cumsum([0, *map(len, ids)])
        table = np.array(edges, np.int64).reshape(-1, 3)
        head = [len(edges), len(order), len(words), int(offsets[-1])]
        flat = np.array([i for x in ids for i in x], np.int64)
        return cls(np.concatenate([head, *table.T, [final[s] for s in order], offsets, flat]).astype(np.int64))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for unknown ones; all words move through
        the automaton together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(words), np.uint8)
        out = np.full(len(words), -1, np.int64)
        at = np.flatnonzero(lengths <= LEXICON_WORD_BYTES) if len(self.edges) else np.empty(0, np.int64)
        state, number, depth = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), 0
        while len(at):
            ended = lengths[at] == depth
            accepted = ended & (self.final[state] == 1)
            out[at[accepted]] = number[accepted]
            at, state, number = at[~ended], state[~ended], number[~ended]
            key = state * 256 + data[starts[at] + depth]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            found = self.edges[edge] == key
            at, edge = at[found], edge[found]
            state, number, depth = self.targets[edge], number[found] + self.steps[edge], depth + 1
        return out

    def encoder(self, merge):
        """Encodes words from the lexicon, and all others with ``merge``."""

        def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            number = self.numbers(words)
            known = number >= 0
            lengths = np.zeros(len(words), np.int64)
            lengths[known] = self.offsets[number[known] + 1] - self.offsets[number[known]]
            merged, lengths[~known] = merge([words[i] for i in np.flatnonzero(~known)])
            values = np.concatenate([self.ids, merged])
            starts = np.zeros(len(words), np.int64)
            starts[known] = self.offsets[number[known]]
            starts[~known] = len(self.ids) + np.cumsum(lengths[~known]) - lengths[~known]
            return gather_runs(values, starts, lengths), lengths

        return encode


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def report() -> pa.RecordBatch:
        often = [(w, n) for w, n in counts.items() if n >= REPORTED_COUNT]
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in often], pa.binary()), pa.array([n for _, n in often], pa.int64())], names=["word", "n"])

    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(0)):
            starts, ends, _ = piece_spans(data, offsets)
            _, first, n = np.unique(hash_spans(data, starts, ends), return_index=True, return_counts=True)
            raw = data.tobytes()
            for a, b, k in zip(starts[first].tolist(), ends[first].tolist(), n.tolist()):
                counts[raw[a:b]] += k
            if len(counts) > COUNTED_WORDS:
                yield report()
    yield report()


def build_lexicon(documents: DataFrame, tokenizer_json: str) -> Transducer:
    """The transducer of the most frequent words of ``documents(text)``."""
    from tokenizers import Tokenizer

    counted = documents.select("text").mapInArrow(_count_batches, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.where(f"length(word) <= {LEXICON_WORD_BYTES}").orderBy(F.desc("n"), "word").limit(LEXICON_WORDS)
    words = []
    for (word,) in top.select("word").collect():
        try:
            bytes(word).decode("utf-8")
            words.append(bytes(word))
        except UnicodeDecodeError:
            continue
    ids, lengths = library_encoder(Tokenizer.from_str(tokenizer_json))(words)
    ends = np.cumsum(lengths)
    return Transducer.build({w: ids[b - n : b].tolist() for w, b, n in zip(words, ends.tolist(), lengths.tolist())})


def share_array(spark: SparkSession, array: np.ndarray, name: str) -> str:
    """Writes an array to the shared folder and has every executor fetch it;
    returns the name for ``SparkFiles.get``."""
    folder = fresh_dir(spark, name)
    file_name = f"{folder.rpartition('/')[2]}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{file_name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(array.tobytes()))
    out.close()
    spark.sparkContext.addFile(f"{folder}/{file_name}")
    return file_name


def token_bytes(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens, concatenated, and where each begins."""
    byte_of = {letter: b for b, letter in byte_letters().items()}
    model = json.loads(tokenizer_json)
    tokens = {i: bytes(byte_of[c] for c in token) for token, i in model["model"]["vocab"].items()}
    tokens |= {x["id"]: x["content"].encode() for x in model["added_tokens"]}
    values = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum([0, *map(len, values)])


def decode_ids(ids: np.ndarray, tokens: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``ids`` and how many each id has."""
    values, offsets = tokens
    lengths = offsets[ids + 1] - offsets[ids]
    return gather_runs(values, offsets[ids], lengths), lengths


def encode_block(data: np.ndarray, offsets: np.ndarray, word_ids: WordIds, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts of a block, concatenated, and where each text begins."""
    starts, ends, before = piece_spans(data, offsets)
    ids, lengths = word_ids(data, starts, ends)
    cuts = np.concatenate([[0], np.cumsum(lengths)])[before]
    whole = needs_whole_text(data, offsets)
    if len(whole):
        parts = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for k in whole.tolist():
            text = data[offsets[k] : offsets[k + 1]].tobytes().decode("utf-8")
            parts[k] = np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        ids, cuts = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
    return ids, cuts


def encode_documents(documents: DataFrame, tokenizer_path: str, with_ids: bool = True) -> DataFrame:
    """Encodes ``documents(doc_id, text)`` and decodes the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers), ``decoded_sha256`` (of the decoded text)
    and, with ``with_ids``, the ``ids`` and the ``decoded`` text."""
    tokenizer_json = read_text(tokenizer_path)
    file_name = share_array(documents.sparkSession, build_lexicon(documents, tokenizer_json).array, "lexicon")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        lexicon = Transducer(np.memmap(SparkFiles.get(file_name), np.int64, "r"))
        word_ids, tokens = WordIds(lexicon.encoder(library_encoder(tokenizer))), token_bytes(tokenizer_json)
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                ids, cuts = encode_block(data, offsets, word_ids, tokenizer)
                decoded, lengths = decode_ids(ids, tokens)
                ends = np.concatenate([[0], np.cumsum(lengths)])[cuts]
                raw_ids, raw = memoryview(ids.astype("<u4")).cast("B"), memoryview(decoded)
                digests = [
                    pa.array([hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(at.tolist(), at[1:].tolist())], pa.string())
                    for view, at in ((raw_ids, cuts * 4), (raw, ends))
                ]
                columns = [batch.column(0).slice(row, len(offsets) - 1), pa.array(np.diff(cuts)), *digests]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.astype(np.int32))))
                    columns.append(pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(decoded)))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * with_ids
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids", "decoded"] * with_ids
    return documents.select("doc_id", "text").mapInArrow(encode, schema)
