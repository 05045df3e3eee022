"""From raw documents to token ids: languages, near copies, benchmark passages, secrets, encoding.

Each stage takes (spark, docs, sf_dir) and returns what it keeps, with the columns of docs; the last one
returns token ids. Between stages the documents are written as Parquet and read again. A doc_id names
one document, so rows that repeat it stay or go together; rows with a null doc_id stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import bpe, decontaminate, language, ngram_join, secret_scan
from kontor.llm.storage import shared_folder

#: A text that fits its best language less than this isn't in any of the known languages; new texts in one fit it by about 1.
LEAST_FIT = 0.7
#: Benchmark items of fewer words are ordinary phrases; they make no document go.
LEAST_ITEM_WORDS = 8


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, null texts, and texts in none of the languages that docs names.

    Where docs names no language that can be learned, all texts with letters stay.
    """
    model = language.learn_languages(docs)
    if not len(model.grams):
        return docs.filter(language.has_letter())
    found = language.identify(docs, model, with_fit=True)
    return _without(docs, found.filter((F.col("lang_pred") == language.UNDETERMINED) | (F.col("fit") < LEAST_FIT)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return _without(docs, ngram_join.jaccard_components(docs).filter("doc_id <> component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item of LEAST_ITEM_WORDS words or more."""
    items = decontaminate.with_words(spark.read.parquet(f"{sf_dir}/benchmark.parquet"), LEAST_ITEM_WORDS)
    return _without(docs, decontaminate.find_overlaps(docs, items))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with live credentials masked in their texts."""
    return secret_scan.mask_secrets(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: (doc_id, n_tokens, ids); an empty text has none."""
    ids = F.when(F.col("ids") == "", F.array().cast("array<int>")).otherwise(F.split("ids", " ").cast("array<int>"))
    return bpe.encode_texts(docs).select("doc_id", ids.alias("ids")).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_live_secrets),
    ("BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table; each stage's result lies in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
