"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that the
next one reads from Parquet. All but the last keep the columns of documents.
Null texts and texts without a letter leave in the language stage at the
latest; an empty table passes through every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm.batches import held_out, read_texts, written
from biblioflow.llm.jobs import tokenizer_file
from biblioflow.llm.language import UNDETERMINED, fit_languages, identify_language
from biblioflow.llm.near_text import drop_near_duplicates
from biblioflow.llm.packing import pack_documents
from biblioflow.llm.quality import fit_quality, score_quality


def kept_by(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` whose text ``judge`` gives columns that meet ``condition``.

    The other columns travel in a struct, so they can have any names.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = judge(docs.select(others.alias("document"), "text")).where(condition)
    return found.select("document.*", "text").select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs.where(~held_out(F.col("doc_id"))), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return kept_by(docs, lambda texts: score_quality(texts, model), "predicted = 1")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return kept_by(docs, lambda texts: identify_language(texts, model), f"lang_pred != '{UNDETERMINED}'")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality", keep_good_texts), ("language", keep_known_languages), ("near duplicates", keep_one_of_each), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
