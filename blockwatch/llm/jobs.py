"""One runnable job per corpus operator, over the tables of a data folder.

Jobs that tokenize take the tokenizer folder as an argument; it defaults to the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.clean_lines import clean_lines
from blockwatch.llm.code_vectors import encode_vectors, train_codebooks, usable_vectors
from blockwatch.llm.find_licenses import find_licenses
from blockwatch.llm.find_passages import passage_overlap
from blockwatch.llm.find_secrets import KINDS, find_secrets, span_list
from blockwatch.llm.merkle_manifest import merkle_manifest
from blockwatch.llm.mix_sources import mix_sources
from blockwatch.llm.near_vectors import near_vectors
from blockwatch.llm.pack_sequences import pack_sequences
from blockwatch.llm.similar_documents import similar_documents
from blockwatch.llm.token_files import read_token_files, write_token_files
from blockwatch.llm.token_rollup import commit_batch, estimated_changes, token_changes, token_totals, undone
from blockwatch.llm.url_rules import judge_urls, rule_table
from blockwatch.session import fresh_path, written

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return similar_documents(_read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return near_vectors(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return clean_lines(_read(spark, data_dir, "documents")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the known forms, and all positions."""
    found = find_secrets(_read(spark, data_dir, "documents"))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    known = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    return found.select("document.doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(span_list(known).cast("binary"), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document enter a mix with set shares of its sources."""
    return mix_sources(_read(spark, data_dir, "documents")).documents.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The documents' tokens packed into sequences of 2048, one row per piece."""
    pieces = pack_sequences(_read(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizers), end_id=1)
    return pieces.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    judged = judge_urls(_read(spark, data_dir, "pages").select("page_id", "url"), rule_table(spark, URL_RULES))
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All license notices in the documents, with their positions and differences in wording."""
    return find_licenses(_read(spark, data_dir, "documents"))


def token_file_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to packed files, and digest what the files hold."""
    path = fresh_path(spark, "token_files")
    write_token_files(_read(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json", tokenizers), end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None, store: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer.

    The documents enter the totals at once with estimated tokens; a second batch revises these to the
    exact counts. On a kept `store`, a repeated run changes nothing.
    """
    store, version = store or fresh_path(spark, "token_rollup"), "byte_bpe_50k"
    docs = _read(spark, data_dir, "documents")
    estimated = estimated_changes(docs, version)
    commit_batch(store, "arrived", estimated)
    exact = token_changes(docs, _tokenizer("byte_bpe_50k.json", tokenizers), version)
    commit_batch(store, "counted", exact.unionByName(undone(estimated)))
    return token_totals(spark, store)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether its proof holds after some were tampered
    with: one more character is claimed for the documents whose id's CRC-32 is divisible by 7."""
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    tampered = F.when(chosen, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    manifest = merkle_manifest(_read(spark, data_dir, "documents"), {"n_chars": tampered})
    return manifest.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words that it shares with a benchmark item."""
    found = passage_overlap(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight codebook indexes, with its error and that of all with its label."""
    vectors = usable_vectors(_read(spark, data_dir, "embeddings"), "embedding")
    codebooks = train_codebooks(vectors)
    codes = written(encode_vectors(vectors, codebooks), "vector_codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "name")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(codebooks.text()).cast("binary"), 256).alias("codebooks_sha256"))
