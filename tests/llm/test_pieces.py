"""SentencePiece encoding and token alignment against the libraries. All texts are made up for the tests."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickframe.llm import piece_prefixes, token_alignment
from tickframe.llm.word_ids import WordIds, tokenizer_file

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"

TEXTS = [
    "", None, " ", "   ", "a  b", "  x \n\n y\t", "foo  <|endoftext|> bar <s> <0x41>", "▁marked▁ text", "　a b", "é,à. “q” – d",
    "😀 😀😀  z 漢字かな", "1,234.5 a1,b2", "\x00\x1c", "the the the the", "tokens of both sides", "a b c " * 3000, "x" * 3000, " " * 100, "of sides both tokens",
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(None, "null id", 1, "x"), (4, "a  b", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_a int, row string")


def test_ids_equal_the_librarys(spark, texts):
    library = SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    rows = piece_prefixes.encode_documents(texts, tokenizer_file(PIECES)).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        ids = library.encode("null id" if row.doc_id is None else TEXTS[row.doc_id] or "")
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_random_texts_of_pieces_and_odd_characters():
    library = SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    vocabulary = piece_prefixes.PieceVocabulary.load(tokenizer_file(PIECES))
    draw, pieces = np.random.default_rng(5), [*vocabulary.ids, *"aeinrst   \n\t.,'é漢​"]
    words = ["".join(pieces[i] for i in draw.integers(0, len(pieces), draw.integers(1, 6))) for _ in range(20_000)]
    words += [" " * n + "a" * n for n in range(1, 60)]
    ids, lengths = WordIds(piece_prefixes.PrefixEncoder(vocabulary))(*_spans(words))
    ends = np.cumsum(lengths)
    for word, end, n in zip(words, ends.tolist(), lengths.tolist()):
        # The model puts a space first; it is left out here, so words that begin with one are compared.
        if word[0] == " ":
            assert ids[end - n : end].tolist() == library.encode(word[1:]) or len(word) == 1


def _spans(words):
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw])
    return np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends


def _places(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def _plain_alignment():
    """Every document's tokens, compared pair by pair."""
    a, b = Tokenizer.from_file(tokenizer_file(BYTES)), SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    a.encode_special_tokens = True
    found = {}
    for doc, text in [*enumerate(TEXTS), (None, "null id"), ("again", "a  b")]:
        if not text or "▁" in text:
            found[doc] = ([], [], [], [])
            continue
        encoded, ids_b = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, map(b.id_to_piece, ids_b))]
        # Letters of byte-level tokens stand for one byte each.
        spans_a, spans_b = _places(encoded.tokens), _places(bytes_b)
        assert spans_a[-1][1] == spans_b[-1][1] == len((" " + text).encode())
        links, k = [], 0
        for i, (start, end) in enumerate(spans_a):
            while spans_b[k][1] <= start:
                k += 1
            j = k
            while j < len(spans_b) and spans_b[j][0] < end:
                links.append((encoded.ids[i], ids_b[j]))
                j += 1
        cuts = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups = [tuple([i for i, (_, e) in zip(ids, spans) if low < e <= high] for ids, spans in ((encoded.ids, spans_a), (ids_b, spans_b))) for low, high in zip([0, *cuts], cuts)] if len(text) < 200 else None
        found[doc] = (encoded.ids, ids_b, groups if groups is not None else cuts, links)
    return found


@pytest.mark.parametrize("common", [token_alignment.COMMON_PAIRS, 3])
def test_alignment_equals_comparing_all_tokens(spark, texts, common):
    expected = _plain_alignment()
    counts = Counter(pair for *_, links in expected.values() for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = token_alignment.align_documents(texts, tokenizer_file(BYTES), tokenizer_file(PIECES), common_limit=common).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        ids_a, ids_b, groups, links = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(ids_a), len(ids_b), len(groups), len(links))
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == best[x[0]] for x in links)
        assert row.groups_sha256 == (hashlib.sha256(row.groups.encode()).hexdigest() if ids_a else "")
        if groups and isinstance(groups[0], tuple):
            assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_empty_tables(spark, texts):
    none = texts.limit(0)
    assert piece_prefixes.encode_documents(none, tokenizer_file(PIECES)).count() == 0
    assert token_alignment.align_documents(none, tokenizer_file(BYTES), tokenizer_file(PIECES)).count() == 0
