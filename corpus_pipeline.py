"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack it.

Each stage takes the session, the documents that the stage before it kept and the folder
of the tables, and returns a DataFrame.  All but the last return the columns of ``documents``;
the last returns the pieces of the packed training sequences with their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity.llm import decontaminate, lines, packing, quality, simhash
from parity.llm.labelled import fold
from parity.llm.shared import written
from parity.sources.tables import Tables


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_low_quality(docs, Tables(spark, sf_dir).labels, fold(5) != 0)


def keep_new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document, or line, already has."""
    return lines.drop_repeated_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.drop_contaminated(docs, Tables(spark, sf_dir).benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, as pieces of documents with their place and text."""
    return packing.packed_texts(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", keep_new_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading the result of each."""
    docs = Tables(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
