"""Prepare a text corpus for language-model training, from raw documents to packed sequences.

Each stage reads what its predecessor kept and returns a table of documents;
the last returns the packed token pieces. ``run`` writes every stage as Parquet
under the shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordaudit.llm import packing, personal_data, quality, repeated_text, simhash
from recordaudit.llm.tokens import tokenizer_file
from recordaudit.session import job_folder
from recordaudit.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its threshold."""
    model = quality.fit_on(docs, quality.training_labels(read_table(spark, tables_dir, "labels")))
    return docs.where(quality.quality_score(spark, model) >= quality.KEEP_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that repeat both id and text, one stays. Documents without an id
    are compared with nothing and stay.
    """
    groups = simhash.near_duplicates(docs.where("doc_id is not null")).where("doc_id = component_id")
    groups = groups.groupBy("doc_id").agg(F.count("*").alias("rows")).checkpoint()
    once = docs.join(groups.where("rows = 1"), "doc_id", "left_semi")
    repeated = docs.join(groups.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null")).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that stand earlier in the corpus; a character cut in half goes too."""
    name = max(docs.columns, key=len) + "_cut"  # longer than any name in use
    cut = repeated_text.remove_repeats(docs, cut_col=name)
    text = F.when(F.col(name)["n_removed"] > 0, repeated_text.as_text(F.col(name)["kept"])).otherwise(F.col("text"))
    return cut.withColumn("text", text).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by placeholders."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packing.pack(packing.cut_documents(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    folder, docs = job_folder(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
