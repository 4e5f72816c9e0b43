"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before has kept, and all but the
last return documents with the same columns.  ``run`` writes every stage's
result as Parquet in the shared checkpoint folder and reads it back, so a
lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm.decontaminate import test_passages
from rinkflow.llm.languages import UNDETERMINED, fit_languages, identify_languages
from rinkflow.llm.near_copies import drop_near_copies
from rinkflow.llm.packing import pack_documents
from rinkflow.llm.secrets import find_secrets
from rinkflow.llm.spans import replaced
from rinkflow.llm.staging import staged
from rinkflow.sources.tables import read_table


def _with(docs: DataFrame, operator: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Apply ``operator`` to documents and restore their columns, whatever their names.

    The operator gets the documents with columns named ``_0``, ``_1``, ...
    and the name of the text column, and may add columns and drop rows.
    """
    names = docs.columns
    found = operator(docs.toDF(*[f"_{i}" for i in range(len(names))]), f"_{names.index('text')}")
    return found.select(*[F.col(f"_{i}").alias(name) for i, name in enumerate(names)])


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or without any n-gram of a known language."""
    filters = fit_languages(docs)
    return _with(docs, lambda d, text: identify_languages(d, filters, text).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") > 0)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def without_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _with(docs, lambda d, text: test_passages(d, benchmark, text).where("NOT contaminated"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; all documents stay."""
    clean = _with(docs, lambda d, text: replaced(find_secrets(d, text), "spans", text, "[secret]"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_languages),
    ("near copies", without_near_copies),
    ("decontamination", without_test_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``{sf_dir}/documents.parquet``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
