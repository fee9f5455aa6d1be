"""From raw documents to token ids: the stages that a training corpus goes through, in order.

Every stage reads all that the one before it kept. The first four return documents with the columns
they came with; the last returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import benchmark_overlap, near_duplicates, piece_encoding, quality_classifier, secret_scan
from coursepulse.llm.pieces import Vocabulary
from coursepulse.session import run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, fitted to ``<root>/labels.parquet``, scores 0.5 or more.

    Without any labels every document stays.
    """
    model = quality_classifier.fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = quality_classifier.score_quality(docs, model, "__quality", keep=docs.columns)
    return scored.where(F.col("__quality.score") >= 0.5).drop("__quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no ten consecutive words with an item of ``<root>/benchmark.parquet``."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = benchmark_overlap.find_overlap(docs, items, result="__overlap", keep=docs.columns)
    return found.where(F.size("__overlap.hit_spans") == 0).drop("__overlap")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of every credential."""
    return secret_scan.redact(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id`` and ``pieces``, the piece ids of the text, with a check that they decode to it."""
    encoder = piece_encoding.Encoder(Vocabulary.load())
    return piece_encoding.encode(docs, encoder).select("doc_id", "encoded.pieces", "encoded.lossless")


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``.

    Each stage's result is written to a new folder under the shared checkpoint folder and read from
    there, so a lost executor never sets the run back by more than a stage, and every step can be
    looked at afterwards.
    """
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
