"""Corpus jobs over a folder of raw tables: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.decontamination import find_contamination
from starledger.llm.exact_dedup import find_exact_duplicates
from starledger.llm.language_id import identify_languages
from starledger.llm.minhash import find_near_duplicates
from starledger.llm.mixing import mix_sources
from starledger.llm.sharding import shard_documents
from starledger.llm.substring_dedup import WHITE_SPACE, cut_repeated_passages
from starledger.llm.suffix_dedup import cut_repeats
from starledger.llm.token_files import tokenize_documents
from starledger.llm.url_filter import Rule, judge_urls
from starledger.llm.warc import archive_pages
from starledger.llm.whitening import whiten

URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return find_exact_duplicates(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard from 0 to 23 and a place in it for every document, equal texts together."""
    return shard_documents(table(spark, folder, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "group_size")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, repeated or left out so that small sources weigh more."""
    return mix_sources(table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its 400-byte strings that occur elsewhere."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    cut = cut_repeats(docs).withColumn("cut_sha256", F.sha2("kept", 256)).drop("kept").dropDuplicates(["doc_id"])
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return find_near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cut = cut_repeated_passages(docs).withColumn("cut_sha256", F.sha2("kept", 256)).drop("kept").dropDuplicates(["doc_id"])
    words = F.filter(F.split(F.coalesce("text", F.lit("")), WHITE_SPACE), lambda w: w != "")
    whole = docs.withColumn("words", words).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.sha2(F.array_join("words", " "), 256).alias("sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without the held-out third."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the packed files, read back from them."""
    return tokenize_documents(table(spark, folder, "documents"), default_tokenizer())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with the similarity of the passage."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(table(spark, folder, "embeddings"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record in a web archive, as read back from its files."""
    return archive_pages(table(spark, folder, "pages")).drop("payload", "url")
