"""Ready-made jobs: each applies one operator to whole landed tables.

``job(spark, root)`` reads ``{root}/{table}.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm.decontaminate import test_passages
from rinkflow.llm.languages import fit_languages, identify_languages
from rinkflow.llm.near_copies import near_copies
from rinkflow.llm.packing import pack_documents
from rinkflow.llm.personal_data import find_personal_data
from rinkflow.llm.repeated_bytes import repeated_bytes
from rinkflow.llm.repeated_passages import repeated_passages
from rinkflow.llm.secrets import find_secrets
from rinkflow.llm.similar_vectors import similar_vectors
from rinkflow.llm.staging import staged
from rinkflow.llm.token_alignment import align_tokens, with_pair_counts
from rinkflow.llm.token_files import read_token_files, write_token_files
from rinkflow.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from rinkflow.sources.sinks import work_dir
from rinkflow.sources.tables import read_table

#: Verdicts that are settled for hosts with their subdomains and the beginnings of paths.
URL_RULES = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"),
             Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/")]


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_copies(read_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document shares with the test items, and whether it counts as contaminated."""
    found = test_passages(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out of the fit."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    filters = fit_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = identify_languages(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers, and identifiers found by context, per document."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Assigned passwords and tokens, access keys, hex keys and random credentials per document."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; TOKENIZER_DIR names the tokenizers' folder."""
    return pack_documents(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the words of its host and path."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES)


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine similarity of 0.9 or more."""
    return similar_vectors(read_table(spark, root, "embeddings"))


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that several documents share, and which occurrences to remove."""
    return repeated_passages(read_table(spark, root, "documents"))


def repeated_document_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the strings of 200 bytes that occur more than once."""
    return repeated_bytes(read_table(spark, root, "documents"))


def token_file_contents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write all documents' token ids to files, read them back, and tell where each document lies and what it holds."""
    out = out or work_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), out, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, out).select(F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                                               F.crc32("ids").alias("ids_crc32"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its token pairs are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = staged(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "pairs"), "aligned-tokens")
    return with_pair_counts(aligned)
