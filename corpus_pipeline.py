"""From raw documents to packed training sequences, one written table per stage.

Every stage reads what the one before it kept, and its result is written as Parquet and
read again, so a stopped run loses at most one stage and no plan spans two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm import exact_dedup, near_dedup, packing, pii, quality_rules
from shopfloor.llm.tables import read_documents
from shopfloor.session import new_work_dir


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that measure like good documents of their language and source."""
    return quality_rules.drop_poor(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents without personal data in their texts."""
    return pii.sanitise(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of even cost, one row per piece of a document."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality", quality),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("personal_data", personal_data),
    ("sequences", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    work = new_work_dir(spark, "corpus")
    docs = read_documents(spark, tables_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{work}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
