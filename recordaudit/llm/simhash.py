"""Near-duplicate documents by SimHash fingerprints, found by ball hashing.

A fingerprint has 64 bits; each says whether over half of a text's word
shingles hash to a 1 there. Two fingerprints within ``radius`` bits of each
other have a value between them that lies within half the radius of both. So
every distinct fingerprint emits all values within half the radius, and equal
values bring the pairs together: no value can gather more fingerprints than
such a ball holds, however many documents share a fingerprint. Colliding pairs
are checked bit by bit.

Words are separated by ASCII white space; A-Z count as lower case. A text with
fewer words than a shingle is one shingle, a null or blank text has fingerprint
zero and links like any other. An empty table gives no rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from recordaudit.llm.components import connected_components
from recordaudit.session import shared_folder
from recordaudit.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash fingerprint of a text as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[-n:].tolist(), strict=True)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text_col: str = "text", shingle_words: int = SHINGLE_WORDS):
    """The fingerprint of a text column."""

    @F.arrow_udf(T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(F.col(text_col))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Per document: its fingerprint and the smallest document id that links of at most ``radius`` bits reach."""
    if radius % 2:
        raise ValueError("radius must be even")
    shared_folder(docs.sparkSession)
    marked = docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprints(text_col, shingle_words).alias("fingerprint")).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()

    flips = [sum(1 << bit for bit in bits) for k in range(radius // 2 + 1) for bits in combinations(range(64), k)]
    flips = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f).cast("long") for f in flips])
    variants = nodes.select("fingerprint", "node", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "fingerprint", "node"
    )
    # All fingerprints around one variant lie within the radius of each other, so a chain links them all.
    chain = Window.partitionBy("variant").orderBy("fingerprint")
    met = variants.select("node", "fingerprint", F.lag("node").over(chain).alias("other"), F.lag("fingerprint").over(chain).alias("its"))
    links = met.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("its"))) <= radius).select("node", "other")

    groups = nodes.join(connected_components(links), "node", "left")
    groups = groups.select("fingerprint", F.coalesce("component", "node").alias("component_id")).checkpoint()
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
