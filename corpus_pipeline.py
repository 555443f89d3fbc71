"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and
read again as the next one's `docs`. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.clean_lines import clean_lines
from blockwatch.llm.find_secrets import find_secrets, masked
from blockwatch.llm.mix_sources import mixed_documents
from blockwatch.llm.pack_sequences import pack_sequences
from blockwatch.llm.row_keys import keyed_rows
from blockwatch.llm.similar_documents import document_classes
from blockwatch.session import written


def _with_text(judged: DataFrame, text: Column) -> DataFrame:
    """The input documents with another text and its length."""
    document = F.col("document").withField("text", text).withField("n_chars", F.char_length(text).cast("long"))
    return judged.select(document.alias("document")).select("document.*")


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality, and bad lines from the others."""
    return _with_text(clean_lines(docs).filter("kept"), F.col("clean_text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Every row is compared by itself, also where rows share an id or have none. Among rows with the same
    id the first in the table stays. Documents without words have no copies, and all stay.
    """
    rows = keyed_rows(docs)
    classes = document_classes(rows.select("row", "document.text"), doc_id="row").withColumnRenamed("doc_id", "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = classes.join(rows.select("row", "document.doc_id"), "row").groupBy("class_id").agg(F.min_by("row", order).alias("row"))
    return rows.join(kept.select("row"), "row", "left_semi").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    return _with_text(find_secrets(docs), masked(F.col("document.text"), F.col("spans")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target weights, in mixed order."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", clean),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, over the folder's `documents`. Returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
