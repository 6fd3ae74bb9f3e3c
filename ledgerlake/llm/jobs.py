"""Named jobs over a folder of document tables, each ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (credentials, language_model, lines, minhash, packing, pii, quality, search,
                            simhash, syncmers, unigram, warc)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate component."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"), carry=["doc_id"])
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence."""
    pieces = packing.token_pieces(_table(spark, source_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = quality.with_verdict(_table(spark, source_dir, "documents"), carry=["doc_id"])
    return judged.select("doc_id", "quality.*")


def sentencepiece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token ids, and the text that they decode to."""
    found = unigram.Codec(spark).round_trip(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "ids", F.size("ids").alias("n_tokens"), "decoded")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as read back from the archives that hold it."""
    records = warc.read_archives(warc.write_archives(_table(spark, source_dir, "pages")))
    return records.select(_page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", _page_number("refers_to").alias("refers_to"))


def _page_number(name: str) -> Column:
    return F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's credentials: counts, positions, and a digest of those of the main kinds."""
    found = credentials.find_secrets(_table(spark, source_dir, "documents").select("doc_id", "text"))
    main = ["assign", "access", "hex"]
    count = {k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long") for k in main}
    return found.select(
        "doc_id", *(n.alias(f"n_{k}") for k, n in count.items()),
        F.sha2(credentials.listed(F.filter("secrets", lambda s: s["kind"].isin(main))), 256).alias("base_sha256"),
        credentials.listed(F.col("secrets")).alias("spans"))


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data.

    The key is the session setting ledgerlake.pseudonym.key; set it for anything but a trial.
    """
    return pii.pseudonymise(_table(spark, source_dir, "documents"),
                            spark.conf.get("ledgerlake.pseudonym.key", "trial"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of the same text with its last quarter overwritten by the
    start of the next document, and how alike the document is to both."""
    docs = _table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = syncmers.with_next(docs, "doc_id", "text", "next_text", groups)
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    docs = docs.select("doc_id", "text", "next_text", n.cast("long").alias("n_chars"), edited.alias("edited"))
    found = syncmers.with_anchors(docs, {"text": "own", "edited": "changed", "next_text": "following"})
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.as_text(F.col("own")).alias("fingerprint"),
        syncmers.as_text(F.col("changed")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        syncmers.likeness(F.col("own"), F.col("following")).alias("near_next"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that match an earlier one."""
    return lines.without_repeated_lines(_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of every document by a model that learns from six sevenths of them."""
    docs = _table(spark, source_dir, "documents")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = docs.select("doc_id", "text", F.coalesce(part == 2, F.lit(False)).alias("held_out"))
    return language_model.score(docs, "held_out", carry=["doc_id", "held_out"]).select("doc_id", "held_out", "lm.*")


def shingle_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its near-duplicate component by two-word shingles, and whether it is kept."""
    docs = _table(spark, source_dir, "documents")
    return minhash.near_duplicates(docs, shingle=2, percent=80, carry=["doc_id"])


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item, to find out what a corpus gives away."""
    items = _table(spark, source_dir, "benchmark").select("item_id", "text")
    return search.ranked_documents(_table(spark, source_dir, "documents"), items, most=20)
