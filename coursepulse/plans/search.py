"""Search over lesson captions: an index of words that is made once, and searches that read only their words.

Cues are scored with BM25, which favours rare words, repeated words and short cues.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.text import clean_words
from coursepulse.operators.ranking import top_k_per_group
from coursepulse.plans.subtitles import remove_stop_words, timed_cues
from coursepulse.session import run_folder
from coursepulse.sources.tables import read_table

SEARCHES = ("can we re-run it", "so now don't", "key-value café")
RESULTS = 10
#: Folders that words and cues are spread over. A search reads those of its words and results.
PARTS = 32
# How fast repeats of a word stop counting, and how much long cues lose.
REPEATS, LENGTH_WEIGHT = 1.2, 0.75

CUES_SCHEMA = "source_file STRING, line_no INT, start_ms BIGINT, text STRING, part INT"
WORDS_SCHEMA = "word STRING, source_file STRING, line_no INT, times BIGINT, length BIGINT, part INT"


def _part(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")


def index_captions(lines: DataFrame, path: str) -> None:
    """Write the cues of caption lines and an index of their words under ``path``."""
    spark = lines.sparkSession
    cues = timed_cues(lines).select("source_file", "line_no", "start_ms", "text", _part("source_file", "line_no").alias("part"))
    cues.repartition("part").write.partitionBy("part").parquet(f"{path}/cues")
    cues = spark.read.schema(CUES_SCHEMA).parquet(f"{path}/cues")
    words = remove_stop_words(cues.select("source_file", "line_no", F.explode(clean_words(F.col("text"))).alias("word")))
    counted = words.groupBy("source_file", "line_no", "word").agg(F.count(F.lit(1)).alias("times"))
    lengths = words.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("length"))
    placed = counted.join(lengths, ["source_file", "line_no"]).withColumn("part", _part("word"))
    # A common word may hold many rows, so a part is spread over several files and each is sorted by word.
    spread = F.pmod(F.xxhash64("source_file"), F.lit(8))
    placed.repartition("part", spread).sortWithinPartitions("part", "word").write.partitionBy("part").parquet(f"{path}/words")
    lengths.agg(F.count(F.lit(1)).alias("cues"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")


def search_captions(spark: SparkSession, path: str, searches: Sequence[str] = SEARCHES, results: int = RESULTS) -> DataFrame:
    """The ``results`` cues that match each search best, equal scores by file and line. Nothing matches a search without words."""
    asked = spark.createDataFrame([(search,) for search in dict.fromkeys(searches)], "search STRING")
    asked = remove_stop_words(asked.select("search", F.explode(F.array_distinct(clean_words(F.col("search")))).alias("word")))
    parts = [row.part for row in asked.select(_part("word").alias("part")).distinct().collect()]
    cues, mean_length = spark.read.parquet(f"{path}/totals").first()
    # A few words for each search.
    hits = spark.read.schema(WORDS_SCHEMA).parquet(f"{path}/words").where(F.col("part").isin(parts)).drop("part").join(F.broadcast(asked), "word")
    holding = hits.select("word", "source_file", "line_no").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (cues - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    damping = REPEATS * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length))
    weight = rarity * (REPEATS + 1) * F.col("times") / (F.col("times") + damping)
    scored = hits.join(F.broadcast(holding), "word").groupBy("search", "source_file", "line_no").agg(F.round(F.sum(weight), 6).alias("score"))
    best = top_k_per_group(scored, ["search"], results, [F.desc("score"), F.asc("source_file"), F.asc("line_no")])
    # At most ``results`` rows for each search; they also say which parts of the cues are read.
    best = F.broadcast(best.withColumn("part", _part("source_file", "line_no")))
    found = spark.read.schema(CUES_SCHEMA).parquet(f"{path}/cues").join(best, ["part", "source_file", "line_no"])
    return found.select("search", "rank", "source_file", "line_no", "start_ms", "text", "score")


def caption_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten moments in the lessons that best match each of a few searches."""
    path = run_folder(spark, "caption_search")
    index_captions(read_table(spark, root, "subtitle_lines"), path)
    return search_captions(spark, path)
