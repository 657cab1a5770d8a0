"""The operators of this subpackage over the standard tables of a data folder.

Every job is ``job(spark, data_dir) -> DataFrame`` and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.alignment import align_tokens, count_links
from pulseboard.llm.contamination import contamination
from pulseboard.llm.exact_dedup import exact_groups
from pulseboard.llm.html_text import main_texts
from pulseboard.llm.language import language_scores
from pulseboard.llm.minhash import near_duplicate_components
from pulseboard.llm.near_dup import near_duplicates
from pulseboard.llm.ngram_lm import text_scores
from pulseboard.llm.packing import pack_documents
from pulseboard.llm.repeats import remove_repeats
from pulseboard.llm.toxicity import toxicity_scores


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, 0 to 4, by the checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into 4,096-token sequences, with a checksum of each piece's ids."""
    return pack_documents(table(spark, data_dir, "documents"), word_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and of which."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_groups(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with weights from pages that mark their article."""
    pages = table(spark, data_dir, "pages")
    return main_texts(pages, labelled=pages).withColumn("n_chars", F.length("text").cast("long"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four of five folds."""
    scores = toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), fold() != 0)
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = language_scores(table(spark, data_dir, "documents"), fold() != 0, path)
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under word runs counted in four of five folds."""
    scores = text_scores(table(spark, data_dir, "documents"), fold() != 1)
    return scores.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, with its number of links."""
    return near_duplicates(table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats strings of 200 bytes, and a digest of the rest."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the first one of all that share most of their word pairs, directly or through others."""
    return near_duplicate_components(table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document, with a digest of the groups they form."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(table(spark, data_dir, "documents"), *paths).withColumn("groups_sha256", digest).drop("groups")
    return count_links(aligned)
