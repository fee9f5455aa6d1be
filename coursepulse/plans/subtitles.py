"""Keyword rankings over lesson subtitles.

Cleaning deletes every character that is neither an ASCII letter nor white space (so cue numbers
and time ranges vanish and ``don't`` becomes ``dont``), lower-cases, splits on white space and
removes stop words. Word counts are summed partially per task before the shuffle by word, and
per-file rankings keep a partial top-k before the shuffle by file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.text import clean_words
from coursepulse.operators.arrival import with_prior_max
from coursepulse.operators.joins import join_lookup
from coursepulse.operators.ranking import top_k, top_k_per_group
from coursepulse.sources.tables import read_table

# A cue's time range, as caption files write it.
TIME_LINE = r"^[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\z"
# Default stop words: common English function words that carry no topic.
STOP_WORDS: tuple[str, ...] = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "we", "you", "this", "for", "on", "with",
    "as", "be", "are", "not",
)


def remove_stop_words(words: DataFrame, stop_words: Sequence[str] | DataFrame = STOP_WORDS) -> DataFrame:
    """Drop rows whose ``word`` is a stop word (exact match).

    A literal list becomes an in-set filter inside the scan stage; a stop-word table (one
    ``word`` column) is anti-joined, broadcast when proven small.
    """
    if isinstance(stop_words, DataFrame):
        return join_lookup(words, stop_words.select("word").distinct(), "word", "left_anti")
    return words.where(~F.col("word").isin(*stop_words))


def cleaned_words(lines: DataFrame, keep: Sequence[str] = (), stop_words: Sequence[str] | DataFrame = STOP_WORDS) -> DataFrame:
    """One row per cleaned, non-stop word of each line, with the ``keep`` columns alongside."""
    words = lines.select(*keep, F.explode(clean_words(F.col("line"))).alias("word"))
    return remove_stop_words(words, stop_words)


def rank_keywords(lines: DataFrame, k: int = 100, stop_words: Sequence[str] | DataFrame = STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent cleaned words over all lines; ties by word ascending."""
    counts = cleaned_words(lines, (), stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.desc("count"), F.asc("word")], "rank").select("rank", "word", "count")


def rank_keywords_per_file(lines: DataFrame, k: int = 10, stop_words: Sequence[str] | DataFrame = STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent cleaned words of each source file; ties by word ascending."""
    counts = (
        cleaned_words(lines, ("source_file",), stop_words)
        .groupBy("source_file", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_k_per_group(counts, ["source_file"], k, [F.desc("count"), F.asc("word")], "rank")
    return ranked.select("source_file", "rank", "word", "count")


def keyword_cooccurrence(lines: DataFrame, keywords: int = 100, partners: int = 10,
                         stop_words: Sequence[str] | DataFrame = STOP_WORDS) -> DataFrame:
    """For each of the top ``keywords`` words, the ``partners`` cleaned words found on the most
    caption lines together with it (a line counts once however often either word repeats); ties
    by word ascending. Columns: keyword, keyword_rank, rank, word, lines.

    No all-pairs product is formed: each line pairs only its occurrences of the top keywords (a
    broadcast of at most ``keywords`` rows) with its own distinct words, so the pairs grow with at
    most ``keywords`` times the word count. Pair counts are partial before the shuffle, and the
    per-keyword top list keeps ``partners`` rows per task before it.
    """
    top = rank_keywords(lines, keywords, stop_words).select(
        F.col("word").alias("keyword"), F.col("rank").alias("keyword_rank")
    )
    line_words = cleaned_words(lines, ("source_file", "line_no"), stop_words).distinct()
    # at most `keywords` rows
    hits = line_words.join(F.broadcast(top), F.col("word") == F.col("keyword")).select(
        "source_file", "line_no", "keyword", "keyword_rank"
    )
    pairs = hits.join(line_words, ["source_file", "line_no"]).where(F.col("word") != F.col("keyword"))
    counts = pairs.groupBy("keyword", "keyword_rank", "word").agg(F.count(F.lit(1)).alias("lines"))
    ranked = top_k_per_group(counts, ["keyword"], partners, [F.desc("lines"), F.asc("word")], "rank")
    return ranked.select("keyword", "keyword_rank", "rank", "word", "lines")


def timed_cues(lines: DataFrame) -> DataFrame:
    """One row per time line of a caption file, with its times in milliseconds and its speech.

    Speech is the trimmed lines after the time line up to the next blank line or time line, joined by
    spaces. Each line looks up the last such line before it along blocks of lines, so that a long file
    is never ordered in one task.
    """
    text = F.trim(F.col("line"), F.lit(" \t"))
    lines = lines.select("source_file", "line_no", text.alias("text")).withColumn(
        "time_no", F.when(F.col("text").rlike(TIME_LINE), F.col("line_no")))
    # The last time line or blank line before a line says whether it is speech, and of which cue.
    starts = F.col("time_no").isNotNull()
    mark_no = F.when(starts | (F.col("text") == ""), 2 * F.col("line_no").cast("long") + starts.cast("int"))
    lines = lines.withColumn("mark_no", mark_no)
    placed = with_prior_max(lines, "mark_no", "last_mark", group=("source_file",), order="line_no", across_groups=False)
    is_speech = F.col("mark_no").isNull()
    mark = F.coalesce("mark_no", "last_mark")
    cues = placed.where(mark % 2 == 1).groupBy("source_file", F.floor(mark / 2).cast("int").alias("cue_no")).agg(
        F.max(F.when(~is_speech, F.col("text"))).alias("time"),
        F.array_sort(F.collect_list(F.when(is_speech, F.struct("line_no", "text")))).alias("speech"),
    )

    def millis(at: int) -> Column:
        hours, minutes, seconds, rest = (F.substring("time", at + step, size).cast("long") for step, size in ((0, 2), (3, 2), (6, 2), (9, 3)))
        return ((hours * 60 + minutes) * 60 + seconds) * 1000 + rest

    return cues.select("source_file", F.col("cue_no").alias("line_no"), millis(1).alias("start_ms"), millis(18).alias("end_ms"),
                       F.array_join(F.transform("speech", lambda s: s.text), " ").alias("text"))


def caption_cues(spark: SparkSession, root: str) -> DataFrame:
    """Timed cues of all caption files."""
    return timed_cues(read_table(spark, root, "subtitle_lines"))


def keyword_ranking(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The most frequent meaningful words across all subtitle text."""
    return rank_keywords(read_table(spark, root, "subtitle_lines"), k)


def keyword_ranking_per_file(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top cleaned keywords of each caption file, for per-lesson tagging."""
    return rank_keywords_per_file(read_table(spark, root, "subtitle_lines"), k)


def keyword_cooccurrence_top(spark: SparkSession, root: str) -> DataFrame:
    """Ten words most often on the same caption line as each of the 100 top keywords."""
    return keyword_cooccurrence(read_table(spark, root, "subtitle_lines"))


_WORDS_SQL = """
WITH words AS (
    SELECT source_file, unnest(regexp_split_to_array(
               lower(regexp_replace(line, '[^a-zA-Z\\s]', '', 'g')), '\\s+')) AS word
    FROM subtitle_lines
),
kept AS (
    SELECT * FROM words WHERE word <> '' AND word NOT IN (
        'the', 'of', 'and', 'to', 'in', 'a', 'is', 'that', 'it', 'we', 'you', 'this', 'for', 'on',
        'with', 'as', 'be', 'are', 'not')
)
"""

KEYWORD_RANKING_SQL = _WORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word,
       CAST(count(*) AS BIGINT) AS count
FROM kept GROUP BY word
ORDER BY count(*) DESC, word LIMIT 100
"""

KEYWORD_RANKING_PER_FILE_SQL = _WORDS_SQL + """
, counts AS (SELECT source_file, word, count(*) AS n FROM kept GROUP BY 1, 2),
ranked AS (
    SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY n DESC, word) AS INTEGER) AS rank,
           word, CAST(n AS BIGINT) AS count
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""

KEYWORD_COOCCURRENCE_TOP_SQL = """
WITH words AS (
    SELECT source_file, line_no, unnest(regexp_split_to_array(
               lower(regexp_replace(line, '[^a-zA-Z\\s]', '', 'g')), '\\s+')) AS word
    FROM subtitle_lines
),
kept AS (
    SELECT * FROM words WHERE word <> '' AND word NOT IN (
        'the', 'of', 'and', 'to', 'in', 'a', 'is', 'that', 'it', 'we', 'you', 'this', 'for', 'on',
        'with', 'as', 'be', 'are', 'not')
),
top AS (
    SELECT word, CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS r
    FROM kept GROUP BY word ORDER BY count(*) DESC, word LIMIT 100
),
lw AS (SELECT DISTINCT source_file, line_no, word FROM kept),
pairs AS (
    SELECT t.word AS keyword, t.r AS keyword_rank, o.word, count(*) AS n
    FROM lw k JOIN top t ON k.word = t.word
    JOIN lw o ON o.source_file = k.source_file AND o.line_no = k.line_no AND o.word <> k.word
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT keyword, keyword_rank, CAST(row_number() OVER (PARTITION BY keyword ORDER BY n DESC, word) AS INTEGER) AS rank,
           word, CAST(n AS BIGINT) AS lines
    FROM pairs
)
SELECT * FROM ranked WHERE rank <= 10
"""

CAPTION_CUES_SQL = """
WITH l AS (SELECT source_file, line_no, trim(line, chr(32) || chr(9)) AS text FROM subtitle_lines),
t AS (
    SELECT *, regexp_full_match(text, '[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}') AS is_time
    FROM l
),
c AS (SELECT *, max(CASE WHEN is_time THEN line_no END) OVER w AS cue FROM t WINDOW w AS (PARTITION BY source_file ORDER BY line_no)),
b AS (
    SELECT *, max(CASE WHEN text = '' THEN 1 ELSE 0 END) OVER (PARTITION BY source_file, cue ORDER BY line_no) AS ended
    FROM c WHERE cue IS NOT NULL
),
g AS (
    SELECT source_file, cue, max(CASE WHEN is_time THEN text END) AS t,
           coalesce(string_agg(text, ' ' ORDER BY line_no) FILTER (WHERE NOT is_time AND ended = 0), '') AS text
    FROM b GROUP BY source_file, cue
)
SELECT source_file, cue AS line_no,
       CAST(((t[1:2]::INT * 60 + t[4:5]::INT) * 60 + t[7:8]::INT) * 1000 + t[10:12]::INT AS BIGINT) AS start_ms,
       CAST(((t[18:19]::INT * 60 + t[21:22]::INT) * 60 + t[24:25]::INT) * 1000 + t[27:29]::INT AS BIGINT) AS end_ms, text
FROM g
"""
