"""Find credentials left in text or code.

Plain patterns find assignments to password-like names, cloud access keys and
long hexadecimal strings. Other strings are judged by novelty: zstandard
compresses the text shortly before a candidate, with a dictionary of common
identifiers as its history, once without and once with the candidate. The
extra bytes per character say how little the candidate owes to words, names
and the text around it. Long strings of few different characters cost less
however random they are, so the cost is held against the least that a few
random strings of the same length and alphabet cost in the same place. Candidates near a word such
as ``key`` or ``credential`` whose share of that cost, or of one byte per
character if that is less, reaches ``min_novelty`` are reported as ``novel``.

A null text holds no spans; rows are judged one by one. The time is linear in
the length of a text.
"""

from __future__ import annotations

import builtins
import functools
import keyword
import random
import re
import string

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordaudit.llm.spans import ARROW_SPANS, SPANS_TYPE, in_order, span_report
from recordaudit.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")
CONTEXT_CHARS = 256
SENSITIVE_CHARS = 48
MIN_NOVELTY = 0.9
#: Random strings that a candidate is held against.
RANDOM_STRINGS = 8
#: Random strings up to this length are remembered.
REMEMBERED_CHARS = 1024

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
DIGIT = re.compile(r"[0-9]")
SENSITIVE = re.compile(r"key|secret|token|passw|credential|auth|bearer|private|signature")
#: From small to large; plain numbers count as hexadecimal.
ALPHABETS = (
    "0123456789abcdef", "0123456789ABCDEF", string.ascii_uppercase + "234567", string.ascii_lowercase + "234567",
    string.digits + string.ascii_uppercase, string.digits + string.ascii_lowercase,
    string.digits + string.ascii_letters, string.digits + string.ascii_letters + "+/_-",
)


@functools.cache
def _compressor() -> zstandard.ZstdCompressor:
    """A compressor whose history is the vocabulary of ordinary code: keywords, built-in names, their methods."""
    names = {*keyword.kwlist, *dir(builtins)} | {m for kind in (str, dict, list, set, bytes, int) for m in dir(kind)}
    words = " ".join(sorted(names)).encode()
    history = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=history, write_content_size=False, write_checksum=False)


@functools.lru_cache(256)
def random_like(alphabet: str, length: int) -> list[str]:
    """Random strings, always the same for an alphabet and length."""
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(RANDOM_STRINGS)]


def novelty(before: str, candidate: str) -> float:
    """Extra compressed bytes that ``candidate`` costs after ``before``, as a share of what random strings like it cost."""
    size = lambda text: len(_compressor().compress(text.encode()))
    alone, length = size(before), max(1, len(candidate))
    used = set(candidate.rstrip("="))
    alphabet = next((a for a in ALPHABETS if used <= set(a)), ALPHABETS[-1])
    strings = random_like if length <= REMEMBERED_CHARS else random_like.__wrapped__
    expected = min(size(before + text) for text in strings(alphabet, length)) - alone
    return (size(before + candidate) - alone) / max(1, min(length, expected))


def find_spans(text: str | None, min_novelty: float = MIN_NOVELTY) -> list[dict]:
    """All credentials in one text, in order."""
    if not text:
        return []
    found = [("assign", *m.span(), 1.0, True) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span(), 1.0, True) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), 1.0, True) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end, *_ in found)
    for m in CANDIDATE.finditer(text):
        while known and known[0][1] <= m.start():
            known.pop(0)
        if known and known[0][0] < m.end():
            continue
        if DIGIT.search(m[0]) and SENSITIVE.search(text[max(0, m.start() - SENSITIVE_CHARS) : m.start()].lower()):
            cost = novelty(text[max(0, m.start() - CONTEXT_CHARS) : m.start()], m[0])
            if cost >= min_novelty:
                found.append(("novel", *m.span(), round(min(1.0, cost), 3), False))
    return in_order(found, KINDS)


@F.arrow_udf(SPANS_TYPE)
def secret_spans(texts: pa.Array) -> pa.Array:
    return pa.array([find_spans(t.as_py()) for t in texts], type=ARROW_SPANS)


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add the credentials found in ``text_col``; a column already named ``spans_col`` is replaced."""
    return docs.withColumn(spans_col, secret_spans(F.col(text_col)))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many credentials of each kind it holds, and where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return span_report(find_secrets(docs), BASE_KINDS)
