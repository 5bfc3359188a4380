"""Find personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.steps import small_batches

KINDS = ["email", "ip", "card", "phone", "iban", "national", "secret"]

# An address is looked for around each @, so that long words without one cost no more than short ones.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")  # matches every number, so no digit is read twice
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
NATIONAL = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\)|0[0-9]{1,4}|[0-9]{3})[ ./-]{1,3}[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9.-])")
# A value that is given to a name, or a long word; names of secrets are among the context words.
SECRET = re.compile(r"[A-Za-z0-9_+/-]{16,}|(?<=[=:])[\"']?[^\s\"'=:,;]{6,}")
# Beginnings of keys that services hand out, which no other word has.
ISSUED = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{12,}|gh[opsu]_[A-Za-z0-9]{20,}|sk[_-][A-Za-z0-9_-]{16,}|xox[abp]-[0-9A-Za-z-]{16,}|AIza[\w-]{30,}")

# Words that speak for a kind of data when they stand close to it.
CONTEXT = {
    "email": ("mail", "contact", "write", "correo"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment", "carte", "karte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account", "konto", "compte", "cuenta"),
    "national": ("phone", "call", "tel", "mobile", "fax", "móvil", "handy"),
    "secret": ("token", "password", "passwd", "pwd", "secret", "api_key", "apikey", "api key", "access key", "bearer", "credential"),
}
# How sure a confirmed span is without such a word, and what a word adds.
CONFIRMED = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "national": 0.4, "secret": 0.4}
BONUS = {"email": 0.1, "ip": 0.1, "card": 0.1, "phone": 0.1, "iban": 0.1, "national": 0.3, "secret": 0.4}
# Characters around a span that are searched for such words, and the score that a span must reach.
NEAR, LEAST = 40, 0.6


def luhn(digits: str) -> bool:
    """The checksum of payment cards: every second digit from the right counts twice."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of international account numbers; letters count as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers at a time; of a longer dotted sequence the rest is looked at again."""
    for found in DOTTED.finditer(text):
        start, parts = found.start(), found[0].split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def _numbers(text: str, pattern: re.Pattern, least: int, most: int, check=None) -> Iterator[tuple[int, int]]:
    for found in pattern.finditer(text):
        if found.end() - found.start() >= least:
            digits = "".join(c for c in found[0] if "0" <= c <= "9")
            if least <= len(digits) <= most and (check is None or check(digits)):
                yield found.span()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Words in capitals may follow the number, so shorter ends at a space are tried as well."""
    for found in IBAN.finditer(text):
        number = found[0]
        while number:
            compact = number.replace(" ", "")
            if 15 <= len(compact) <= 34 and mod97(compact):
                yield found.start(), found.start() + len(number)
                break
            number = number.rpartition(" ")[0]


def is_random(word: str) -> bool:
    """Whether a word has letters and digits without the regularity of written language."""
    counts = Counter(word)
    entropy = -sum(n / len(word) * log2(n / len(word)) for n in counts.values())
    return any("0" <= c <= "9" for c in word) and any(c.isalpha() for c in word) and entropy > min(3.0, 0.8 * log2(len(word)))


def _secrets(text: str) -> Iterator[tuple[int, int]]:
    for found in SECRET.finditer(text):
        start = found.start() + (found[0][0] in "\"'")
        if is_random(text[start:found.end()]):
            yield start, found.end()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``kind, start, end, score`` of each span, by kind and then by start; positions count code points."""
    found = {"email": _emails(text), "ip": _addresses(text), "card": _numbers(text, DIGITS, 16, 19, luhn),
             "phone": _numbers(text, PHONE, 8, 15) if "+" in text else (), "iban": _accounts(text),
             "national": _numbers(text, NATIONAL, 8, 12), "secret": _secrets(text)}
    out = []
    for kind in KINDS:
        ends = {end for _, _, end, _ in out} if kind == "national" else ()
        for start, end in found[kind]:
            if end in ends:  # the end of a number with its country code
                continue
            around = f"{text[max(0, start - NEAR):start]} {text[end:end + NEAR]}".lower()
            hint = any(word in around for word in CONTEXT[kind]) or kind == "secret" and ISSUED.match(text, start, end) is not None
            score = round(CONFIRMED[kind] + BONUS[kind] * hint, 2)
            if score >= LEAST:
                out.append((kind, start, end, score))
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    for batch in small_batches(batches, "text"):
        spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t or "")]
                 for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``kind, start, end, score``.

    Kinds are e-mail and IPv4 addresses, payment cards, phone numbers with a
    country code, bank accounts, national phone numbers and secrets such as
    passwords and access keys.  The last two have no checksum: they count only
    with a word close by that speaks for them, or in a form that only issued
    keys have.  Very long texts are searched whole.  A NULL text has no spans, repeated rows
    are searched each for itself, an empty table gives an empty result, and
    other columns of ``docs`` are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.selectExpr(f"`{id_col}` as doc_id", f"`{text_col}` as text").mapInArrow(
        _scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>")
