"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import texts

#: Kinds in the order in which spans with the same start are listed. The first four need no context.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
BASE_KINDS = KINDS[:4]

#: Words near a span that make its kind likelier.
CONTEXT = {
    "email": ("mail", "contact", "@"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "ssn": ("ssn", "social security"),
    "secret": ("token", "secret", "password", "passwd", "api_key", "apikey", "api key", "credential"),
}
#: Score of a valid span without context, and what a context word within CONTEXT_CHARS before or after it adds.
SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.3, "secret": 0.2}
CONTEXT_GAIN, CONTEXT_CHARS, LEAST_SCORE = 0.4, 40, 0.5

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts within a run of digits, so it need only be tried at the start of one.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+")
# The name that a secret is assigned to, as in `api_key=...`.
_KEY_NAME = re.compile(r"[A-Za-z_-][A-Za-z0-9_-]*+=++(?=[A-Za-z0-9_+/=-]{20})")
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod97(code: str) -> bool:
    """Whether an account number without blanks has a valid ISO 13616 checksum."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_PART.fullmatch(text, start - 1, start):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        else:
            done = max(done, at + 1)
        at = text.find("@", max(done, at + 1))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers; the pattern may take in words that follow one, so ends before them are tried too."""
    at = 0
    while found := _IBAN.search(text, at):
        start, end = found.span()
        while end > start and not (15 <= len(code := text[start:end].replace(" ", "")) <= 34 and mod97(code)):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        at = max(end, start + 1)


def _secrets(text: str) -> Iterator[tuple[int, int, int]]:
    """Start and end of possible secrets, and where the key name or the dotted parts before each begin."""
    first = last = -1
    for m in _SECRET.finditer(text):
        if last < 0 or m.start() != last + 1 or text[last] != ".":
            first = m.start()
        last = m.end()
        if _DIGIT.search(m[0]) and re.search("[A-Za-z]", m[0]):
            name = _KEY_NAME.match(text, m.start(), m.end())
            yield name.end() if name else m.start(), m.end(), first


def _near(text: str, start: int, end: int, first: int) -> str:
    """What stands around a span and, if it is the end of something longer, around the beginning of that."""
    ahead = text[max(0, first - CONTEXT_CHARS) : min(start, first + CONTEXT_CHARS)]
    return "\n".join((ahead, text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS])).lower()


def _proposed(text: str) -> Iterator[tuple[str, int, int] | tuple[str, int, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 3 or len(p) == 3 and p <= "255" for part in m.groups()):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 40 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    yield from (("iban", *span) for span in _ibans(text))
    for m in _SSN.finditer(text):
        if m[0][:3] not in ("000", "666") and m[0][0] != "9" and m[0][4:6] != "00" and m[0][7:] != "0000":
            yield "ssn", *m.span()
    yield from (("secret", *found) for found in _secrets(text))


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data, by start, then kind; offsets in code points, end exclusive."""
    spans = []
    for kind, start, end, *first in _proposed(text):
        near = _near(text, start, end, *first or [start])
        score = min(1.0, SCORE[kind] + CONTEXT_GAIN * any(word in near for word in CONTEXT[kind]))
        if score >= LEAST_SCORE:
            spans.append((kind, start, end, round(score, 2)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def _search(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t or "")] for t in batch.column("text").to_pylist()]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _SPANS)], ["doc_id", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with its spans of personal data.

    Spans of one kind never overlap; those of different kinds may. A null or empty
    text has none. Repeated rows are searched one by one; other columns are ignored.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>"
    return texts.map_texts(docs, _search, schema, doc_id=docs["doc_id"].cast("long"), text=docs["text"])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the basic kinds, and all spans."""
    found = personal_data(texts.documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in BASE_KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined("spans").alias("spans"), *(count(kind) for kind in KINDS[4:]),
    )
