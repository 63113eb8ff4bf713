"""Personal data in texts: patterns propose spans, checksums confirm them, and
words nearby adjust how sure a finding is."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone", "iban")

_MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
_MAIL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Every ip, card and phone lies inside one such stretch, and most texts have few of them.
_NUMERIC = re.compile(r"[0-9+][0-9\x20().+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN_HEAD = re.compile(r"\b[A-Z]{2}[0-9]{2}")
#: Characters of an account number by country; other countries have no fixed length.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN_REST = {
    country: re.compile(rf"(?:\x20?[A-Z0-9]){{{length - 4}}}\b") for length, countries in _IBAN_LENGTHS.items() for country in countries.split()
}
_IBAN_OTHER = re.compile(r"(?:\x20?[A-Z0-9]){11,30}\b")

#: How sure a confirmed match is by itself, and words that make it surer.
SURE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
NEARBY = {
    "email": re.compile(r"mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
}
NEARBY_CHARS = 40
NEARBY_GAIN = 0.1


def luhn(digits: str) -> bool:
    """Whether the last digit is right for the others (payment cards)."""
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(double[int(d)] for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the two check digits are right for the rest (bank accounts)."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _MAIL_CHARS:
            start -= 1
        host = _MAIL_HOST.match(text, at + 1) if start < at else None
        done = host.end() if host else at + 1
        if host:
            yield start, done
        at = text.find("@", done)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts, each as long as its country has them, whatever capitals or digits follow."""
    done = 0
    for head in _IBAN_HEAD.finditer(text):
        rest = _IBAN_REST.get(head[0][:2], _IBAN_OTHER).match(text, head.end()) if head.start() >= done else None
        if rest and mod97((head[0] + rest[0]).replace(" ", "")):
            done = rest.end()
            yield head.start(), done


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of all confirmed spans, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for stretch in _NUMERIC.finditer(text):
        low, high = stretch.span()
        for m in _IP.finditer(text, low, high):
            if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split("."))):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text, low, high):
            if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text, low, high):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    found += [(start, 4, end) for start, end in _accounts(text)]
    return sorted(found)


def _score(text: str, start: int, kind: str, end: int) -> float:
    around = text[max(0, start - NEARBY_CHARS) : start] + "\n" + text[end : end + NEARBY_CHARS]
    return min(1.0, SURE[kind] + NEARBY_GAIN * bool(NEARBY[kind].search(around)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, findings) for each row of ``docs`` (doc_id, text).

    ``findings`` holds (kind, start, end, score) in order of start, then of KINDS;
    positions count code points.  Spans of one kind never overlap, those of different
    kinds may.  A null text counts as empty and has none.  Other columns are ignored.
    """
    finding = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def find(batches):
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": a, "end": b, "score": _score(text, a, KINDS[k], b)} for a, k, b in find_spans(text)] if text else []
                for text in batch["text"].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(finding))], ["doc_id", "findings"])

    schema = "doc_id long, findings array<struct<kind:string,start:bigint,end:bigint,score:double>>"
    return docs.select("doc_id", "text").mapInArrow(find, schema)
