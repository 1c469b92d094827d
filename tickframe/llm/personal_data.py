"""Personal data in texts, found by expanding anchors.

An Aho-Corasick automaton finds all at-signs, URL schemes, digits and account
cues of a text in one pass. Small parsers then expand each anchor to the
boundaries of an e-mail address, IP address, card number, phone number, URL
login or account number, and validate it.

Spans count code points, with the end exclusive. A null text has none. Rows
keep their ids, repeated or null."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
N_BASE = 4
#: Words before an account number, in any case.
ACCOUNT_CUES = ("account", "acct", "iban", "passport", "customer id", "konto", "cuenta", "compte")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"[A-Za-z0-9._%+-]+:[^\s/@:]+(?=@)")
_ACCOUNT = re.compile(r"(?:\x20?(?i:no\.?|number|nr\.?))?\x20?[:#]?\x20?([A-Z]{0,4}[0-9](?:[\x20-]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def anchor_automaton():
    """The automaton; each anchor's value is its sort and its length."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for sort, words in (("@", "@"), ("digit", "0123456789"), ("+", "+"), ("scheme", ["://"])):
        for word in words:
            automaton.add_word(word, (sort, len(word)))
    for cue in ACCOUNT_CUES:
        automaton.add_word(cue, ("cue", len(cue)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, anchors: Callable) -> list[tuple[int, int, int]]:
    """All spans as (start, place in ``KINDS``, end), in that order.
    ``anchors`` yields the automaton's matches."""
    found = []
    #: Where the last match of each kind ended, valid or not; matches don't overlap.
    email_end = card_end = phone_end = ip_end = 0
    # Only ASCII letters are lowered, as others could change the text's length.
    for last, (sort, length) in anchors(text.encode().lower().decode()):
        at = last + 1 - length
        if sort == "digit":
            if at >= ip_end:
                match = _IP.match(text, at)
                # A run of digits that fails at its start fails at all its digits.
                ip_end = match.end() if match else _DIGITS.match(text, at).end()
                if match and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split(".")):
                    found.append((at, 1, ip_end))
            if at >= card_end and (match := _CARD.match(text, at)):
                card_end = match.end()
                digits = _only_digits(match[0])
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((at, 2, card_end))
        elif sort == "@":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (match := _DOMAIN.match(text, at + 1)):
                email_end = match.end()
                found.append((start, 0, email_end))
        elif sort == "+":
            if at >= phone_end and (match := _PHONE.match(text, at)):
                phone_end = match.end()
                if 10 <= len(_only_digits(match[0])) <= 15:
                    found.append((at, 3, phone_end))
        elif match := (_LOGIN if sort == "scheme" else _ACCOUNT).match(text, last + 1):
            found.append((match.start(match.lastindex or 0), 4 if sort == "scheme" else 5, match.end()))
    return sorted(set(found))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    anchors = anchor_automaton().iter
    for batch in batches:
        spans = [find_spans(text, anchors) if text else [] for text in batch.column(1).to_pylist()]
        listed = [[f"{KINDS[kind]}:{a}:{b}" for a, kind, b in found] for found in spans]
        base = [",".join(x for x, s in zip(names, found) if s[1] < N_BASE) for names, found in zip(listed, spans)]
        counts = [pa.array([sum(s[1] == kind for s in found) for found in spans], pa.int64()) for kind in range(len(KINDS))]
        digests = pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base], pa.string())
        columns = [batch.column(0), *counts[:N_BASE], digests, pa.array([",".join(x) for x in listed], pa.string()), *counts[N_BASE:]]
        yield pa.RecordBatch.from_arrays(columns, names=_COLUMNS)


_COLUMNS = ["doc_id", *(f"n_{k}" for k in KINDS[:N_BASE]), "base_sha256", "spans", *(f"n_{k}" for k in KINDS[N_BASE:])]


def scan_documents(documents: DataFrame) -> DataFrame:
    """The personal data of every row of ``documents(doc_id, text)``: counts
    per kind, all ``spans`` as comma-joined ``kind:start:end``, and
    ``base_sha256``, a digest of those of the first four kinds."""
    types = {"doc_id": documents.schema["doc_id"].dataType.simpleString(), "base_sha256": "string", "spans": "string"}
    return documents.select("doc_id", "text").mapInArrow(_scan, ", ".join(f"{c} {types.get(c, 'long')}" for c in _COLUMNS))
