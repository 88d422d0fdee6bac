"""The corpus jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (bpe, byte_model, fingerprints, jaccard_join, line_chunks, packing, page_text, privacy, quality,
                           substring_dedup, token_store)
from roadpulse.llm.shared import tokenizer_json, tokenizer_path
from roadpulse.sources import scratch

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def documents_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def trusted_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that people have marked as good and not as toxic."""
    return spark.read.parquet(f"{base_dir}/labels.parquet").filter("quality = 1 and coalesce(toxic, 0) <> 1").select("doc_id")


def toxic_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that people have marked as toxic."""
    return spark.read.parquet(f"{base_dir}/labels.parquet").filter("toxic = 1").select("doc_id")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard_join.similar_groups(documents_of(spark, base_dir))


def token_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document lies in the token store written from all texts."""
    folder = scratch.new_run_dir(spark, "token-sequences")
    manifest = token_store.write_sequences(documents_of(spark, base_dir), tokenizer_json(tokenizer_path(WORD_TOKENIZER)), folder)
    return token_store.read_documents(manifest, folder)


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents read like trusted ones, and their plain counts."""
    return (quality.judged(documents_of(spark, base_dir), trusted_of(spark, base_dir), toxic_of(spark, base_dir))
            .select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score", "toxicity"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return (substring_dedup.remove_repeats(documents_of(spark, base_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack(documents_of(spark, base_dir), tokenizer_json(tokenizer_path(BYTE_TOKENIZER)))


def encoding_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return bpe.encode_and_decode(documents_of(spark, base_dir), tokenizer_json(tokenizer_path(WORD_TOKENIZER)))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they change as texts change."""
    return fingerprints.fingerprinted(documents_of(spark, base_dir))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier document holds."""
    return line_chunks.without_repeated_lines(documents_of(spark, base_dir)).select("row.doc_id", "n_lines", "n_removed", "text")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    rows = privacy.found(documents_of(spark, base_dir))

    def number(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("row.doc_id", *map(number, ("email", "ip", "card", "phone")),
                       F.sha2(privacy.listed(F.col("found")), 256).alias("base_sha256"),
                       privacy.listed(F.concat("found", "telling")).alias("spans"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every text is to a model that has learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return byte_model.score(documents_of(spark, base_dir), held_out)
