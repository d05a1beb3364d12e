"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

Email addresses, network addresses, payment cards and international phone
numbers are found by form alone. Forms that harmless text shares, such as a
phone number without a country code, count only with a telling word nearby, and
bank account numbers only if their check digits hold. Each text is read in one
pass: patterns are tried at "@", "+" and runs of digits, so a text's cost grows
with its length alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "local_phone", "short_card", "national_id")
KINDS = BASE_KINDS + ADDED_KINDS
LEAST_SCORE = 0.5
NEARBY_CHARS = 40

# Score of a span by its form and checks alone.
FORM_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7,
               "iban": 0.9, "local_phone": 0.3, "short_card": 0.3, "national_id": 0.3}
CONTEXT_SCORE = 0.3
# Words that make a kind likelier, in English, German, French and Spanish.
CONTEXT = {
    "email": "email e-mail mail contact kontakt correo courriel",
    "ip": "ip host server address adresse dirección login",
    "card": "card credit visa mastercard amex karte kreditkarte carte tarjeta",
    "phone": "phone telephone call mobile fax telefon handy anrufen téléphone appelez teléfono llame móvil",
    "iban": "iban account bank konto compte cuenta banque banco",
    "national_id": "ssn social security steuer sozialversicherung sécurité sociale seguro dni",
}
CONTEXT["local_phone"], CONTEXT["short_card"] = CONTEXT["phone"], CONTEXT["card"]
CONTEXT_WORDS = {kind: frozenset(words.split()) for kind, words in CONTEXT.items()}
# Length of a bank account number by country.
IBAN_LENGTHS = {
    "AD": 24, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21,
    "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26}

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9][0-9 ().-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SHORT_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,14}(?![ -]?[0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){6,11}(?![0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_ACCOUNT = re.compile(r"(?<![^\W_])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_SEPARATORS = str.maketrans("", "", " ().-+")
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)?")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text, and how sure it is that they are personal data."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a card number's check digit holds."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account number's check digits hold."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _is_ip(address: str) -> bool:
    parts = [part.lstrip("0") for part in address.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _base_spans(text: str, numbers: list[tuple[int, int]]) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for low, high in numbers:
        for m in _IP.finditer(text, low, high):
            if _is_ip(m[0]):
                yield "ip", *m.span()
        for m in _CARD.finditer(text, low, high):
            digits = m[0].translate(_SEPARATORS)
            if len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 8 <= len(m[0].translate(_SEPARATORS)) <= 15:
            yield "phone", *m.span()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    for m in _ACCOUNT.finditer(text):
        length = IBAN_LENGTHS.get(m[1][:2], 0)
        places = [at for at, c in enumerate(m[1], m.start()) if c != " "][:length]
        if len(places) == length > 0 and not text[places[-1] + 1:places[-1] + 2].isalnum() and mod97("".join(
                text[at] for at in places)):
            yield m.start(), places[-1] + 1


def _added_spans(text: str, numbers: list[tuple[int, int]]) -> Iterator[tuple[str, int, int]]:
    for start, end in _accounts(text):
        yield "iban", start, end
    for low, high in numbers:
        for m in _NATIONAL_ID.finditer(text, low, high):
            yield "national_id", *m.span()
        for m in _SHORT_CARD.finditer(text, low, high):
            if luhn(m[0].translate(_SEPARATORS)):
                yield "short_card", *m.span()
        for m in _LOCAL_PHONE.finditer(text, low, high):
            yield "local_phone", *m.span()


def _score(text: str, kind: str, start: int, end: int) -> float:
    nearby = text[max(0, start - NEARBY_CHARS):start] + " " + text[end:end + NEARBY_CHARS]
    told = not CONTEXT_WORDS[kind].isdisjoint(_WORD.findall(nearby.lower()))
    return min(1.0, FORM_SCORES[kind] + CONTEXT_SCORE * told)


def find_personal_data(text: str | None) -> list[Span]:
    """Spans of a whole text by kind, then place; none for a null text.

    Spans of ``BASE_KINDS`` are all those of the given form whose checks hold.
    Others count if they score at least ``LEAST_SCORE`` and overlap no span found before them.
    """
    if not text:
        return []
    numbers = [m.span() for m in _NUMBERS.finditer(text)]
    spans = [Span(*x, _score(text, *x)) for x in _base_spans(text, numbers)]
    if numbers:
        taken = bytearray(len(text))
        for _, start, end, _ in spans:
            taken[start:end] = b"x" * (end - start)
        for kind, start, end in _added_spans(text, numbers):
            score = _score(text, kind, start, end)
            if score >= LEAST_SCORE and taken.find(b"x", start, end) < 0:
                spans.append(Span(kind, start, end, score))
                taken[start:end] = b"x" * (end - start)
    return sorted(spans, key=lambda x: (KINDS.index(x.kind), x.start))


def personal_data(text: Column) -> Column:
    """Array of structs ``(kind, start, end, score)``: the personal data of each text, see ``find_personal_data``."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [[x._asdict() for x in find_personal_data(t.as_py())] for t in texts]
        return pa.array(found, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))

    return find(text)
