"""Encoding and packing against the tokenizers library. All texts are made up for the tests."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickframe.llm import bpe_lexicon, sequence_packing
from tickframe.llm.word_ids import tokenizer_file

TEXTS = [
    "", None, "a  b", "  x \n\n y\t", "x   y", "foo  <|endoftext|> bar", "it's 'second' we'll--'s", "tab\t\tword \n", "\u3000a\u00a0b",
    "\u00a0  c", "end ", "end  ", "\n", "é,à. “q” – d", "a\x1cb c\x85", "😀 😀😀  z", "1,234.5 a1,b2", "don't!!'s", "WORD Word <|ENDOFTEXT|>",
    "a b c " * 4000, "x" * 5000,
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "null id", 1), (0, "", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int")


def test_ids_equal_the_librarys(spark, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = bpe_lexicon.encode_documents(texts, tokenizer_file("byte_bpe_50k.json")).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "null id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_transducer_knows_its_words_only():
    entries = {w.encode(): [k, k + 1][: 1 + k % 2] for k, w in enumerate(["tap", "taps", "top", "tops", "é", " a", "a"])}
    transducer = bpe_lexicon.Transducer.build(entries)
    words = sorted(entries)
    assert transducer.numbers([*words, b"ta", b"tapss", b"", b"z" * 100]).tolist() == [*range(len(words)), -1, -1, -1, -1]
    assert int(transducer.array[1]) < sum(map(len, words))  # states are shared


def test_pieces_cover_all_ids_and_sequences_have_no_gaps(spark, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    packed = sequence_packing.pack_documents(texts.where("doc_id > 0"), tokenizer_file("word_bpe_49k.json")).cache()
    rows = packed.collect()
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in sequence_packing.with_id_checksums(packed).collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text in enumerate(TEXTS[1:], 1):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for piece in sorted(pieces[doc_id], key=lambda r: r.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids == ids[at : at + piece.length].tolist()
            assert sums[doc_id, at] == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for piece in sorted(members, key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= sequence_packing.SEQUENCE_TOKENS


def test_sequences_are_full_and_even():
    lengths = np.minimum(np.random.default_rng(3).lognormal(6, 1, 5000).astype(np.int64) + 1, 4096)
    sequence, _ = sequence_packing.assign_sequences(lengths)
    assert lengths.sum() / (4096 * (sequence.max() + 1)) > 0.97


def test_empty_tables(spark, texts):
    none = texts.limit(0)
    assert bpe_lexicon.encode_documents(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert sequence_packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
