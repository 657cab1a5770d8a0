"""From raw documents to packed training sequences.

Each stage is ``stage(spark, docs, data_dir) -> DataFrame`` and works on all that
the one before it kept.  :func:`run` stores the result of every stage, so a lost
executor never repeats an earlier one.

Null and empty texts are clean and equal to each other: the exact-copies stage leaves one
of them.  Rows that repeat another are exact copies too.  A null doc_id counts as the
smallest.  All but the last stage return the columns of the documents, whatever their
names, and every stage takes a table without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.llm.contamination import drop_contaminated
from pulseboard.llm.exact_dedup import drop_exact_copies
from pulseboard.llm.jobs import table, word_tokenizer
from pulseboard.llm.near_dup import drop_near_duplicates
from pulseboard.llm.packing import pack_documents
from pulseboard.llm.toxicity import drop_toxic
from pulseboard.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, does not reject."""
    return drop_toxic(docs, table(spark, data_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed into sequences of 4,096 tokens."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
