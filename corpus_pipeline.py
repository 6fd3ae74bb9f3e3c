"""From raw documents to training sequences.

Each stage takes (spark, docs, source_dir), works on all documents that the one before kept, and
returns the columns of ``documents``; the last returns packed sequences instead. ``run`` writes every
stage's result to the shared checkpoint folder, so a failure never repeats finished stages' work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import lines, packing, pii, quality, simhash
from ledgerlake.llm.tables import materialise


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.with_verdict(docs).where("quality.kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that match an earlier one, and documents of which nothing is left."""
    done = lines.without_repeated_lines(docs)
    some = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return _with_length(done.where(some).select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of least doc_id in each near-duplicate component."""
    return simhash.one_of_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data, by the key in ledgerlake.pseudonym.key."""
    return _with_length(pii.pseudonymise(docs, spark.conf.get("ledgerlake.pseudonym.key", "trial")))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of up to 1024 tokens."""
    return packing.pack(packing.token_pieces(docs))


def _with_length(docs: DataFrame) -> DataFrame:
    """n_chars says how long the text is now, where there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
