"""Turn a table of raw documents into packed training sequences.

Every stage takes the documents that the one before it kept, as a table with
the columns of ``documents``, and returns those that it keeps.  The last stage
returns the places of all documents' tokens in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.encoding import tokenizer_path
from postflow.llm.mixing import mixed_documents
from postflow.llm.near_duplicates import drop_near_duplicates
from postflow.llm.packing import pack_documents
from postflow.llm.quality import accepted_documents
from postflow.llm.repeated_spans import remove_repeats
from postflow.session import run_dir, table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and insults, as the rows of ``labels`` and the form of all documents show them."""
    return accepted_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of 200 bytes or more that several places share."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source as its weight in the mix asks; some are taken twice."""
    return mixed_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("repeated_spans", without_repeats),
    ("mixing", mixed_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is saved below the checkpoint folder and read by the next."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
