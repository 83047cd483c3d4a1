"""Jobs over a folder of corpus tables, each ``(spark, root) -> DataFrame``.

``root`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import (
    decontamination, exact_dedup, language, line_dedup, mixing, phrases, quality, sentencepieces, simhash, url_filter, warc,
)
from retailstar.llm.frames import held_out
from retailstar.llm.url_filter import Rule
from retailstar.session import scratch_path

# Which parts of the crawl to use: a rule holds for its host and all hosts below it.
CRAWL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score, reliable."""
    docs = table(spark, root, "documents")
    known = language.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs, known)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "reliable")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each group of equal texts: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_dedup.copy_groups(table(spark, root, "documents"))


def quality_model(spark: SparkSession, root: str, docs: DataFrame | None = None) -> quality.ByteNet:
    """The quality network, learned from all labelled documents that are not held out."""
    labels = table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return quality.learn_quality(table(spark, root, "documents") if docs is None else docs, labels)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document: doc_id, held_out, score, predicted."""
    scored = quality.score_quality(table(spark, root, "documents"), quality_model(spark, root))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document: doc_id, fingerprint, component_id."""
    return simhash.near_copy_groups(table(spark, root, "documents"), shingle=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, score, question, answer."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the training mix takes each document: doc_id, source, size, source_size, target, passes, taken."""
    return mixing.mix_sources(table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the crawl rules allow each page: page_id, host, path, rule, verdict."""
    return url_filter.judge_urls(table(spark, root, "pages"), CRAWL_RULES)


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of each document that copy an earlier line: doc_id, lines, dropped."""
    return line_dedup.repeated_lines(table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages, archived as WARC and read back.

    page_id, payload_bytes, payload_digest, record_type and refers_to; and of the records beside the
    response, request_bytes (the size of the request's body) and metadata (its text).
    """
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), path)
    page = lambda record: F.regexp_extract(record, r":(-?\d+)>$", 1).try_cast("long")
    return warc.captures(warc.read_records(spark, path)).select(
        page(F.col("record_id")).alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        page(F.col("response.refers_to")).alias("refers_to"),
        F.octet_length("request").alias("request_bytes"),
        F.trim(F.regexp_replace(F.col("metadata").cast("string"), r"\r\n", " ")).alias("metadata"),
    )


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as SentencePiece ids and back: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The model is a file in ``tokenizers``, or else in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = table(spark, root, "documents").select("doc_id", "text")
    return sentencepieces.encode_texts(docs, model, decoded_col="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of each language: lang, rank, phrase, a, l, r, n, score."""
    return phrases.collocations(table(spark, root, "documents"))
