"""Find and mask personal data in text.

Regular expressions propose spans, checksums confirm them (Luhn for payment
cards, mod 97 for bank accounts), and words shortly before a span raise its
score. Spans of the plain patterns are always kept; further candidates are
kept from a score of ``MIN_SCORE``: payment cards inside longer digit
sequences, bank account numbers, and phone numbers without a country code
next to a word that announces one.

Every pattern is anchored or possessive, so the time is linear in the length
of a text, also for very long runs of letters or digits. A null text holds
no spans; rows are judged one by one, so ties and repeated rows need no rule.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordaudit.llm.spans import ARROW_SPANS, SPANS_TYPE, in_order, span_report
from recordaudit.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")
MIN_SCORE = 0.7
CONTEXT_CHARS = 40

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match takes all digits it can, so one that starts inside a run of digits is never the leftmost.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
CARD_IN_DIGITS = re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9+(])\(?[0-9]{3,5}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
CONTEXT = {
    "email": re.compile(r"mail|contact|write to"),
    "ip": re.compile(r"\bip\b|address|server|host"),
    "card": re.compile(r"card|visa|credit|debit|payment|karte|carte|tarjeta"),
    "phone": re.compile(r"phone|call|mobile|\btel|fax|telefon|t[ée]l[ée]phone|tel[ée]fono"),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta"),
}
PATTERN_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.4, "phone": 0.7, "iban": 0.4}
CHECKSUM_BONUS = 0.4
CONTEXT_BONUS = 0.2


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    odd = sum(map(int, digits[::-2]))
    return (odd + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account number (IBAN) passes its mod-97 check."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    """Leftmost non-overlapping addresses, found from each ``@`` outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def find_spans(text: str | None) -> list[dict]:
    """All spans of personal data in one text, in order."""
    if not text:
        return []
    found: list[tuple] = []

    def score(kind: str, start: int, checked: bool) -> float:
        near = CONTEXT[kind].search(text[max(0, start - CONTEXT_CHARS) : start].lower())
        return round(min(1.0, PATTERN_SCORE[kind] + CHECKSUM_BONUS * checked + CONTEXT_BONUS * bool(near)), 2)

    def keep(kind: str, start: int, end: int, checked: bool = False, base: bool = True) -> None:
        found.append((kind, start, end, score(kind, start, checked), base))

    for start, end in _emails(text):
        keep("email", start, end)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            keep("ip", *m.span())
    for m in DIGITS.finditer(text):
        if m.end() - m.start() < 14:
            continue
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            keep("card", *m.span(), checked=True)
        elif len(digits) > 14:
            for inner in CARD_IN_DIGITS.finditer(text, m.start(), m.end()):
                if luhn(_digits(inner[0])):
                    keep("card", *inner.span(), checked=True, base=False)
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                keep("phone", *m.span())
    taken = sorted((start, end) for kind, start, end, *_ in found if kind in ("phone", "card"))
    at = reach = 0
    for m in LOCAL_PHONE.finditer(text):
        while at < len(taken) and taken[at][0] <= m.start():
            reach, at = max(reach, taken[at][1]), at + 1
        if reach <= m.start() and score("phone", m.start(), False) > PATTERN_SCORE["phone"]:
            keep("phone", *m.span(), base=False)
    for m in IBAN.finditer(text):
        account = m[0].replace(" ", "")
        if 15 <= len(account) <= 34 and mod97(account) and score("iban", m.start(), True) >= MIN_SCORE:
            keep("iban", *m.span(), checked=True, base=False)
    return in_order(found, KINDS)


@F.arrow_udf(SPANS_TYPE)
def personal_spans(texts: pa.Array) -> pa.Array:
    return pa.array([find_spans(t.as_py()) for t in texts], type=ARROW_SPANS)


def masked(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    if not text:
        return text
    out, end = [], 0
    for s in find_spans(text):
        if s["start"] >= end:
            out += [text[end : s["start"]], f"[{s['kind'].upper()}]"]
        end = max(end, s["end"])
    return "".join([*out, text[end:]])


@F.arrow_udf(T.StringType())
def masked_text(texts: pa.Array) -> pa.Array:
    return pa.array([masked(t.as_py()) for t in texts], type=pa.string())


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add the spans of personal data in ``text_col``; a column already named ``spans_col`` is replaced."""
    return docs.withColumn(spans_col, personal_spans(F.col(text_col)))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` by placeholders such as ``[EMAIL]``; other columns stay."""
    return docs.withColumn(text_col, masked_text(F.col(text_col)))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return span_report(find_personal_data(docs), BASE_KINDS)
