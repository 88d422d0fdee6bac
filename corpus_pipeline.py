"""From raw documents to packed training sequences.

Documents that read unlike trusted ones or like toxic ones go, then runs of lines that earlier
documents hold, then near copies; personal data is hidden, and what is left
is packed into sequences.  Every stage is written to shared storage before
the next one reads it, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm import jobs
from roadpulse.llm.jaccard_join import one_of_each_group
from roadpulse.llm.line_chunks import drop_repeated_lines
from roadpulse.llm.packing import pack
from roadpulse.llm.privacy import without_personal_data
from roadpulse.llm.quality import keep_good
from roadpulse.llm.shared import tokenizer_json, tokenizer_path, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, jobs.trusted_of(spark, sf_dir), jobs.toxic_of(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, tokenizer_json(tokenizer_path(jobs.BYTE_TOKENIZER)))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = jobs.documents_of(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
