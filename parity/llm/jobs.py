"""Text jobs over a folder of tables; each takes a session and the folder.

The folder holds ``documents`` (``doc_id, text, source``), ``labels`` (``doc_id, quality, toxic``),
``benchmark`` (``item_id, text``) and ``embeddings`` (``vec_id, embedding``) as Parquet.  Classifiers
are trained on one part of the labelled documents; the other part is marked ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm import decontaminate, lines, nearest, packing, personal_data, quality, ranking, simhash, tokens, toxicity
from parity.llm.labelled import fold
from parity.session import shared_dir
from parity.sources.tables import Tables


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(Tables(spark, folder).documents)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts and a digest of the rules' spans, and all spans."""
    return personal_data.span_digests(personal_data.find_personal_data(Tables(spark, folder).documents))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicate_components(Tables(spark, folder).documents)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels."""
    t = Tables(spark, folder)
    model = toxicity.toxicity_model(t.documents, t.labels, fold(3) != 1)
    score = toxicity.toxicity_score(model, F.col("text"))
    return (t.documents.select("doc_id", (fold(3) == 1).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    t = Tables(spark, folder)
    model = quality.quality_model(t.documents, t.labels, fold(5) != 0)
    score = quality.quality_score(model, F.col("text"))
    return (t.documents.select("doc_id", (fold(5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each contaminated document holds."""
    t = Tables(spark, folder)
    return decontaminate.contaminated(t.documents, t.benchmark)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the class of every line and the lines that stay."""
    return lines.line_decisions(Tables(spark, folder).documents).drop("text_hash")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector the 20 others with the largest inner product."""
    return nearest.top_products(Tables(spark, folder).embeddings, F.col("vec_id") % 20 == 0)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    Counts are cached in the shared folder for later runs.  ``tokenizer`` is a file; without one,
    ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    counts = tokens.token_counts(Tables(spark, folder).documents, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                                 f"{shared_dir(spark)}/parity/token-counts")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    t = Tables(spark, folder)
    return ranking.top_documents(t.documents, t.benchmark)
