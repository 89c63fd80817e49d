"""From raw documents to token files: a training corpus in five stages.

Each stage takes (spark, docs, folder), works on all documents that the stage
before it kept, and returns a DataFrame; ``run`` writes it as Parquet and reads
it again for the next one, so a stage that fails can be repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.decontamination import find_contamination
from starledger.llm.language_id import identify_languages
from starledger.llm.minhash import find_near_duplicates
from starledger.llm.mixing import mix_sources
from starledger.llm.queries import default_tokenizer, table
from starledger.llm.token_files import tokenize_documents
from starledger.staging import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language, null and empty ones among them."""
    return identify_languages(docs, docs).where("accepted").select(docs.columns)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Store ``docs`` with a number of its own for each row, whatever their ids are."""
    key = "row"
    while key in docs.columns:
        key += "_"
    return stage(docs.withColumn(key, F.monotonically_increasing_id()), "rows"), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first in the order of the files.

    Documents without words all stay.  Null and repeated ids make no difference:
    a document that was delivered twice stays once.
    """
    rows, key = with_row_key(docs)
    kept = find_near_duplicates(rows, id_col=key).where("kept").select(key)
    return rows.join(kept.hint("merge"), key, "left_semi").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark, whatever their ids are."""
    rows, key = with_row_key(docs)
    found = find_contamination(rows, table(spark, folder, "benchmark"), id_col=key).select(key).distinct()
    return rows.join(found.hint("merge"), key, "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more; null is a source too."""
    return mix_sources(docs, copy_col=None)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mixture, in its shuffled order, into packed token files; returns their index."""
    return tokenize_documents(docs, default_tokenizer(), by_id=False)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mixing", mix_by_source),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages; returns the token files' index."""
    docs = table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
