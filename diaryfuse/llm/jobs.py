"""Corpus jobs as functions of ``(spark, data_dir)``, where ``data_dir`` holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from diaryfuse.llm import decontamination, line_dedup, packing, personal_data, quality, simhash, substring_dedup, token_files, url_filter, warc
from diaryfuse.llm.encoding import definition
from diaryfuse.llm.tables import read
from diaryfuse.session import new_work_dir


def _tokenizer(name: str) -> str:
    return definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(read(spark, data_dir, "documents"), length_col="n_chars")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"), shingle=4, distance=4)


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    hits = F.col("benchmark_hits")
    return decontamination.mark_contamination(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id", hits["n_words"].cast("long").alias("n_words"), hits["n_hit"].cast("long").alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", hits["items"]), 256).alias("items_sha256"), hits["contaminated"].alias("contaminated"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as files of token ids and list what a reader finds in them."""
    files = token_files.write_token_files(
        read(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), new_work_dir(spark, "token-files"))
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs earlier in the corpus, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list the records read back."""
    files = warc.write_archives(read(spark, data_dir, "pages"), new_work_dir(spark, "archives"))
    page = lambda uri: F.regexp_extract(uri, r"^<urn:x-page:(-?\d+)>$", 1).try_cast("long")
    return warc.read_archives(spark, files, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the personal data in every document: by kind, a digest of those found by form, and all as text."""
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    base = F.filter("spans", lambda s: s["kind"] < personal_data.KINDS.index("term"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.format_string(
        "%s:%d:%d", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long")
    return personal_data.find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def judge_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page fetch with the blocklists that covered its URL at that time."""
    changes = read(spark, data_dir, "blocklist_changes").select(
        F.col("ListName").alias("list_name"), F.col("Entry").alias("pattern"), F.col("ChangeTime").alias("changed_at"),
        (F.col("Action") == "add").alias("listed"), F.col("ChangeID").alias("number"))
    return url_filter.judge_captures(read(spark, data_dir, "page_fetches"), changes, "FetchID", "Url", "FetchTime")
