"""Token ids of many texts, with every distinct word encoded once.

A tokenizer that never looks across white space gives a text the ids of its
words, one after the other. Words repeat a lot, so a table from word hashes to
ids replaces most of the tokenizer's work."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np

from tickframe.llm.text_bytes import hash_spans

#: Words kept by each Python worker; the table starts anew beyond it.
TABLE_WORDS = 2 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that
    ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated slices ``values[start : start + length]``."""
    ends = np.cumsum(lengths)
    at = np.repeat(starts - ends + lengths, lengths)
    at += np.arange(len(at))
    return values[at]


class WordIds:
    """Looks up word spans of a block; ``encode`` gets the words not seen yet
    and returns their ids, concatenated, and how many each word has.

    The words of each block form a sorted table of their own. A table is merged
    with the one before it once that is less than twice as long, so there are
    few tables, and each word is copied a few times only."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = TABLE_WORDS):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        #: Hashes in order, and where the ids of each word start and how many there are.
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.ids, self.n_ids = np.empty(1 << 16, np.uint32), 0

    def _add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        if self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.n_ids], np.empty(self.n_ids + len(ids), np.uint32)])
        self.ids[self.n_ids : self.n_ids + len(ids)] = ids
        starts = self.n_ids + np.cumsum(lengths) - lengths
        self.n_ids += len(ids)
        table = (hashes, starts, lengths)
        while self.tables and len(self.tables[-1][0]) < 2 * len(table[0]):
            table = tuple(map(np.concatenate, zip(self.tables.pop(), table)))
            order = np.argsort(table[0], kind="stable")
            table = tuple(column[order] for column in table)
        self.tables.append(table)
        return starts

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans, concatenated, and how many each span has."""
        hashes, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if sum(len(table[0]) for table in self.tables) > self.limit:
            self._clear()
        at, lengths, new = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64), np.arange(len(hashes))
        for known, known_at, known_lengths in self.tables:
            place = np.minimum(np.searchsorted(known, hashes[new]), len(known) - 1)
            found = known[place] == hashes[new]
            at[new[found]], lengths[new[found]] = known_at[place[found]], known_lengths[place[found]]
            new = new[~found]
        if len(new):
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            ids, lengths[new] = self.encode(words)
            at[new] = self._add(hashes[new], ids, lengths[new])
        return gather_runs(self.ids, at[which], lengths[which]), lengths[which]


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def library_encoder(tokenizer) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """Encodes words with a byte-level tokenizer of the tokenizers library.

    Its rules neither change nor cut a word of lower-case Latin letters (after
    one space or none), so its merges get such words directly, which takes a
    quarter of the time."""
    letters, merges = byte_letters(), tokenizer.model
    space = " " if tokenizer.encode(" ", add_special_tokens=False).ids else ""

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, others = [()] * len(words), []
        for k, word in enumerate(words):
            text = word.decode("utf-8")
            bare = text.removeprefix(space)
            if bare.isalpha() and bare == bare.lower() and (bare.isascii() or max(bare) < "\u0250"):
                ids[k] = [x.id for x in merges.tokenize(word.decode("latin-1").translate(letters))]
            else:
                others.append((k, text))
        found = tokenizer.encode_batch_fast([text for _, text in others], add_special_tokens=False)
        for (k, _), encoding in zip(others, found):
            ids[k] = encoding.ids
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    return encode
