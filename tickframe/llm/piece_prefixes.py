"""SentencePiece (BPE) encoding by a table of each prefix's last token, and decoding.

Every prefix of a text has one encoding, and so one last token. It is the only
piece that ends there and is compatible with the last token of the prefix
before it: merging the two pieces' characters gives these two pieces again.

1. An automaton of all pieces finds the pieces that end at each place.
2. Going forward, the compatible one is stored for each prefix.
3. Going backward from the end, the stored pieces are the ids.

This takes time in proportion to a text's length, however long its words are.
No piece contains some pairs of bytes, such as a letter and the space after it,
so texts are cut there first, and each distinct part is encoded once.

A null text counts as an empty one and has no ids. Rows keep their ids,
repeated or null; other columns are left out."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickframe.llm.text_bytes import text_blocks
from tickframe.llm.word_ids import WordIds

#: Encoded words that a Python worker keeps from task to task.
KEPT_WORDS = 1 << 19
#: How pieces write a space.
SPACE_MARK = "▁"


def _same_rank(scores: list[float]) -> dict[float, int]:
    return {score: rank for rank, score in enumerate(sorted(set(scores), reverse=True))}


class PieceVocabulary:
    """The pieces of a model, and the last merge that makes each of them.

    Pieces hold spaces in place of the model's mark. Characters and byte pieces
    have no merge and rank -1; lower ranks merge first."""

    def __init__(self, library):
        self.digest = hashlib.sha256(library.serialized_model_proto()).hexdigest()
        ids = range(library.get_piece_size())
        named = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ids = {library.id_to_piece(i).replace(SPACE_MARK, " "): i for i in named}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        ranks = _same_rank([library.get_score(i) for i in named])
        self.rank = {i: ranks[library.get_score(i)] if len(self.pieces[i]) > 1 else -1 for i in named}
        self.left, self.right = {}, {}
        for piece, i in self.ids.items():
            if len(piece) > 1:
                self.left[i], self.right[i] = self._last_merge(piece)
        self.token_bytes = [b""] * len(ids)
        for i, piece in self.pieces.items():
            self.token_bytes[i] = piece.encode("utf-8")
        for b, i in enumerate(self.byte_ids):
            self.token_bytes[i] = bytes([b])

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        from sentencepiece import SentencePieceProcessor

        return cls(SentencePieceProcessor(model_file=path))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, PieceVocabulary) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)

    def _last_merge(self, piece: str) -> tuple[int, int]:
        """Merges the characters of ``piece``, best rank first, then leftmost."""
        parts = list(piece)
        while len(parts) > 2:
            merged = [self.ids.get(a + b) for a, b in zip(parts, parts[1:])]
            _, k = min((self.rank[i], k) for k, i in enumerate(merged) if i is not None)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return self.ids[parts[0]], self.ids[parts[1]]

    def compatible(self, a: int, b: int) -> bool:
        """Whether encoding piece ``a`` followed by piece ``b`` gives these two.

        Takes their merges back, latest first. The pieces that then meet must
        not merge before the merge that was taken back last. Of equal ranks the
        leftmost merges first, so those of ``b`` are later than those of ``a``,
        and one across the border comes between the two."""
        before = float("inf")
        while True:
            across = self.ids.get(self.pieces[a] + self.pieces[b])
            if across is not None and self.rank[across] < before:
                return False
            rank_a, rank_b = self.rank[a], self.rank[b]
            if rank_a < 0 and rank_b < 0:
                return True
            if rank_b >= rank_a:
                b, before = self.left[b], rank_b + 1
            else:
                a, before = self.right[a], rank_a

    def joined_bytes(self) -> np.ndarray:
        """For each pair of bytes (256 * first + second) whether a text must not
        be cut between them: some piece or character contains the pair."""
        joined = np.zeros((256, 256), bool)
        joined[:, 0x80:0xC0] = True
        for piece in self.ids:
            raw = piece.encode("utf-8")
            joined[list(raw[:-1]), list(raw[1:])] = True
        return joined.reshape(-1)


class _Followers(dict):
    """Whether each piece can follow ``before`` (-1: nothing, or a character
    that never merges), found out when it is first asked for."""

    def __init__(self, vocabulary: PieceVocabulary, before: int):
        self.vocabulary, self.before = vocabulary, before

    def __missing__(self, piece: int) -> bool:
        self[piece] = self.before < 0 or self.vocabulary.compatible(self.before, piece)
        return self[piece]


class PrefixEncoder:
    """Encodes texts without the tokenizer's own code."""

    def __init__(self, vocabulary: PieceVocabulary):
        import ahocorasick

        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.lengths = {i: len(piece) for i, piece in vocabulary.pieces.items()}
        #: By the id before; the last entry is that of -1.
        self.followers = [_Followers(vocabulary, i) for i in [*range(len(vocabulary.token_bytes)), -1]]

    def _last_tokens(self, text: str) -> list[int]:
        """The last token of each prefix; -1 for characters outside the
        vocabulary, which never merge."""
        last, followers, done = [-1] * (len(text) + 1), self.followers, -1
        for end, (piece, length) in self.automaton.iter(text):
            if end != done and followers[last[end + 1 - length]][piece]:
                last[end + 1] = piece
                done = end
        return last

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, concatenated, and how many each has.

        Words are encoded as one text; a line break, which merges with nothing,
        keeps them apart."""
        texts = [word.decode("utf-8") for word in words]
        text = "\n".join(texts)
        last, ids, lengths = self._last_tokens(text), [], np.empty(len(words), np.int64)
        end = len(text)
        for k in range(len(words) - 1, -1, -1):
            start, n = end - len(texts[k]), len(ids)
            while end > start:
                token = last[end]
                if token < 0:
                    ids += [self.vocabulary.byte_ids[b] for b in reversed(text[end - 1].encode("utf-8"))]
                    end -= 1
                else:
                    ids.append(token)
                    end -= self.lengths[token]
            lengths[k] = len(ids) - n
            end = start - 1
        return np.array(ids[::-1], np.uint32), lengths


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Texts as the model reads them: a space comes first, and its mark for
    spaces is a space. Empty texts stay empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    marked = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
    marked = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, marked)
    return pc.replace_substring(marked, SPACE_MARK, " ")


def encode_block(data: np.ndarray, offsets: np.ndarray, joined: np.ndarray, word_ids: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts of a block, concatenated, and where each text begins."""
    n = len(data)
    begins = np.ones(n, bool)
    begins[1:] = ~joined[data[:-1].astype(np.uint16) * 256 + data[1:]]
    begins[offsets[offsets < n]] = True
    starts = np.flatnonzero(begins)
    ids, lengths = word_ids(data, starts, np.append(starts[1:], n)[: len(starts)])
    return ids, np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]


def joined_entries(table: list[bytes], codes: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """For each text, the entries of ``table`` for its ``codes``, joined."""
    entries, at = [table[code] for code in codes.tolist()], cuts.tolist()
    return [b"".join(entries[a:b]) for a, b in zip(at, at[1:])]


@lru_cache(maxsize=2)
def word_encoder(vocabulary: PieceVocabulary) -> tuple[WordIds, np.ndarray]:
    """The table of encoded words and the pairs of bytes that stay joined.

    A Python worker keeps them for its next tasks."""
    return WordIds(PrefixEncoder(vocabulary), KEPT_WORDS), vocabulary.joined_bytes()


def encode_documents(documents: DataFrame, model_path: str, with_ids: bool = True) -> DataFrame:
    """Encodes ``documents(doc_id, text)`` and decodes the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined
    by commas), ``decoded_sha256`` (of the decoded text) and, with ``with_ids``,
    the ``ids`` and the ``decoded`` text. Decoding gives a text back, with
    spaces for the model's own mark of a space."""
    vocabulary = PieceVocabulary.load(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids, joined = word_encoder(vocabulary)
        decimals = [b"%d," % i for i in range(len(vocabulary.token_bytes))]
        for batch in batches:
            for row, data, offsets in text_blocks(with_leading_space(batch.column(1))):
                ids, cuts = encode_block(data, offsets, joined, word_ids)
                # The space that was put first is not part of the text, nor is the last comma one of the list.
                decoded = [x[1:] for x in joined_entries(vocabulary.token_bytes, ids, cuts)]
                listed = [x[:-1] for x in joined_entries(decimals, ids, cuts)]
                columns = [
                    batch.column(0).slice(row, len(decoded)),
                    pa.array(np.diff(cuts)),
                    *(pa.array([hashlib.sha256(x).hexdigest() for x in values], pa.string()) for values in (listed, decoded)),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.astype(np.int32))))
                    columns.append(pa.array([x.decode("utf-8") for x in decoded], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * with_ids
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids", "decoded"] * with_ids
    return documents.select("doc_id", "text").mapInArrow(encode, schema)
