"""From raw documents to packed training sequences: filter, de-duplicate, decontaminate, pack.

Each stage takes the documents that the stage before has kept and returns those it
keeps, with the columns of ``documents``; the last one returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from diaryfuse.llm import decontamination, line_dedup, packing, quality, simhash
from diaryfuse.llm.encoding import definition
from diaryfuse.llm.tables import read, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labelled ones, rejects."""
    model = quality.train(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality.scorer(model)("text") >= quality.ACCEPTED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of several lines that an earlier document has; every document stays."""
    return line_dedup.remove_repeated_lines(docs, length_col="n_chars")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id.

    Rows are told apart by their own number, not by id: of rows that share an id, each is judged by
    its text, and a row without an id stays only if no row of its group has one.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicate_groups(rows, shingle=4, distance=4, id_col="_row").select(
        F.col("doc_id").alias("_row"), "component_id")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the benchmark."""
    marked = decontamination.mark_contamination(docs, read(spark, sf_dir, "benchmark"), output="_hits")
    return marked.where(~F.col("_hits.contaminated")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_near_duplicate),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again before the next stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
