"""Near-duplicate documents by weighted MinHash with darts.

A text is a weighted set: its five-word sequences, each with the number of times it occurs. Every unit
of weight has its own random series of darts with ascending ranks, and each dart names one of the
signature's coordinates. A text throws only the first few darts of its units, enough for every
coordinate to be hit, and keeps the earliest dart at each. Two texts keep the same dart at a coordinate
with a probability equal to their weighted Jaccard similarity, and the work follows the length of the
text, not its length times that of the signature.

Texts that agree in a whole band of coordinates are candidates, whose similarity is then computed
exactly. Exact copies are one text throughout. A band's texts first meet its first and last text only,
which mostly puts them all in one group.

Where it doesn't, as among pages made from one template, texts meet by their rare sequences. Put the
sequences of all texts in one order, rare ones first: two similar texts then share one among the first
ninth of the shorter text and the first fifth of the longer one. Pages whose own words fill that part
never meet. Texts that do are first compared with the one in which the shared sequence comes first, the
likely original of edited copies. Those that this leaves in different groups are compared with all
others, many at a time, and only the groups that this joins leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructType

from coursepulse.llm.components import components
from coursepulse.llm.storage import durable
from coursepulse.llm.textarrays import BLOCK_BYTES, blocks, map_texts, mix, span_hashes, text_bytes
from coursepulse.llm.words import Words, word_digests

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 a pair misses all bands once in 100,000 times.
BANDS = 30
BAND_ROWS = 5

#: Texts of a band that are compared with as many others at a time, and their bytes.
CELL_TEXTS = 1000
CELL_BYTES = 2 << 20

#: Units that no more texts share than this are compared together with others of the same hub.
SMALL_UNIT = 200
#: Texts that have a sequence are counted in one of this many counters. Any counts give the same groups; good
#: ones tell a template's sequences from a page's own.
COUNTERS = 1 << 20

RARE = StructType().add("units", ArrayType(StructType().add("unit", LongType()).add("early", BooleanType()).add("place", DoubleType())))
SKETCH = StructType().add("code", BinaryType()).add("size", LongType()).add("bands", ArrayType(LongType()))
_CODE_BITS = np.uint64(44)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """Text, code and count of the distinct word sequences of each text; a text of fewer words is one sequence."""
    words = Words.of(texts)
    starts, codes = words.grams(SHINGLE_WORDS)
    doc = np.searchsorted(words.offsets, starts, "right") - 1
    sizes = np.diff(words.offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    codes = np.concatenate((codes, span_hashes(words.prefixes, words.offsets[short], words.offsets[short + 1])))
    both = np.concatenate((doc, short)).astype(np.uint64) << _CODE_BITS | codes >> (np.uint64(64) - _CODE_BITS)
    both, counts = np.unique(both, return_counts=True)
    return (both >> _CODE_BITS).astype(np.int64), both & ((np.uint64(1) << _CODE_BITS) - np.uint64(1)), counts, words


def units(doc: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and code of every single occurrence of a sequence: the first, second, ... one have codes of their own."""
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(doc, counts), mix(np.repeat(codes, counts) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def darts(doc: np.ndarray, codes: np.ndarray, counts: np.ndarray, n_docs: int, size: int, reach: float = 3.0) -> np.ndarray:
    """The ids of the earliest darts at each of ``size`` coordinates, one row for each document."""
    first = np.full(n_docs * size, np.iinfo(np.uint64).max, np.uint64)
    limit = (np.log(size) + reach) / np.maximum(np.bincount(doc, counts, n_docs), 1)
    owner, unit = units(doc, codes, counts)
    rank = np.zeros(len(unit))
    while len(unit):
        unit = mix(unit + np.uint64(0xD1B54A32D192ED03))
        rank = rank - np.log(((unit >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / size
        near = rank < limit[owner]
        owner, unit, rank = owner[near], unit[near], rank[near]
        dart = mix(unit ^ np.uint64(0xA0761D6478BD642F))
        order = (rank / limit[owner] * 2.0**32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(first, owner * size + (dart % np.uint64(size)).astype(np.int64), order | dart >> np.uint64(32))
    first = first.reshape(n_docs, size)
    missed = np.zeros(n_docs, bool)
    missed[doc] = True
    missed &= (first == np.iinfo(np.uint64).max).any(1)
    if missed.any():
        again = missed[doc]
        row = np.cumsum(missed) - 1
        first[missed] = darts(row[doc[again]], codes[again], counts[again], missed.sum(), size, 3 * reach)
    return first & np.uint64(0xFFFFFFFF)


def sketch(texts: pa.Array) -> list[pa.Array]:
    """A digest of the whole sequence of words, the size in bytes, and a code for each band of the signature."""
    doc, codes, counts, words = shingles(texts)
    signature = darts(doc, codes, counts, len(texts), BANDS * BAND_ROWS).reshape(len(texts), BANDS, BAND_ROWS)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS))
    for row in range(BAND_ROWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, row])
    return [pa.array(word_digests(texts), pa.binary()), pa.array(np.diff(text_bytes(texts)[1])),
            pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64)))]


def similar(pairs: DataFrame, texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Those of the ``pairs`` of ids ``x``, ``y`` whose texts have a weighted Jaccard similarity of ``least`` or more."""
    both = (pairs.select("x", "y").join(texts.toDF("x", "text_x"), "x").join(texts.toDF("y", "text_y"), "y")
            .select("x", "y", "text_x", "text_y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text_x", BLOCK_BYTES):
                for block in blocks(part, "text_y", BLOCK_BYTES):
                    yield block.select(["x", "y"]).filter(pa.array(similarities(block["text_x"], block["text_y"]) >= least))

    return both.mapInArrow(run, "x long, y long")


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarities of the texts of two columns, row by row; 0 if neither has a word."""
    sides = [shingles(side)[:3] for side in (left, right)]
    keys = [doc.astype(np.uint64) << _CODE_BITS | codes for doc, codes, _ in sides]
    _, a, b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    shared = np.bincount(sides[0][0][a], np.minimum(sides[0][2][a], sides[1][2][b]), len(left))
    total = sum(np.bincount(doc, counts, len(left)) for doc, _, counts in sides)
    return shared / np.maximum(total - shared, 1)


def shared_units(texts: pa.Array, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight that each text of ``rows`` shares with each of ``columns``, and the whole weight of every text."""
    doc, codes, counts, _ = shingles(texts)
    weights = np.bincount(doc, counts, len(texts))
    # The first, second, ... occurrence of a sequence are units of their own, so that shared ones can be counted.
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    unit = np.repeat(np.unique(codes, return_inverse=True)[1], counts) << 32 | nth
    doc, unit = np.repeat(doc, counts), np.unique(unit, return_inverse=True)[1]
    common = np.bincount(unit) > 1
    doc, unit = doc[common[unit]], (np.cumsum(common) - 1)[unit[common[unit]]]
    order = np.argsort(unit, kind="stable")
    doc, unit = doc[order], unit[order]
    shared = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, int(common.sum()), 1024):
        part = slice(*np.searchsorted(unit, (start, start + 1024)))
        has = np.zeros((len(texts), 1024), np.float32)
        has[doc[part], unit[part] - start] = 1
        shared += has[rows] @ has[columns].T
    return shared, weights


def joined_groups(cell: pa.Table) -> pa.Table:
    """Links between the groups of a cell's texts that similar texts join, each to the smallest it is joined with."""
    few = cell["few"].to_numpy()
    rows, columns = np.flatnonzero(few), np.flatnonzero(~few)
    shared, weights = shared_units(cell["text"].combine_chunks(), rows, columns)
    total = weights[rows][:, None] + weights[columns]
    names, group = np.unique(cell["group"].to_numpy(), return_inverse=True)
    row, column = np.nonzero((shared / np.maximum(total - shared, 1) >= SIMILARITY) & (group[rows][:, None] != group[columns]))
    a, b = group[rows[row]], group[columns[column]]
    least, last = np.arange(len(names)), None
    while last is None or (least != last).any():
        last = least.copy()
        both = np.minimum(least[a], least[b])
        np.minimum.at(least, a, both)
        np.minimum.at(least, b, both)
        least = least[least]
    moved = np.flatnonzero(least != np.arange(len(names)))
    return pa.table({"x": names[moved], "y": names[least[moved]]})


def unit_counts(texts: DataFrame) -> np.ndarray:
    """About how many texts have a unit, at the place that its last bits name. The size is fixed at ``COUNTERS``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                _, unit = units(*shingles(block["text"])[:3])
                found += np.bincount((unit % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(found[there])], names=["place", "n"])

    sums = texts.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return counts


def rare_units(texts: pa.Array, counts: np.ndarray) -> list[pa.Array]:
    """The units by which a text meets similar ones, the rarest first.

    ``early`` ones come soon enough to be shared with any longer text, the others with shorter texts
    only. ``place`` is the share of the text's units that are rarer.
    """
    doc, unit = units(*shingles(texts)[:3])
    order = np.lexsort((unit, counts[(unit % np.uint64(len(counts))).astype(np.int64)], doc))
    doc, unit = doc[order], unit[order]
    size = np.bincount(doc, minlength=len(texts))
    nth = np.arange(len(doc)) - (np.cumsum(size) - size)[doc]
    # Of similar texts, the longer one shares at least SIMILARITY of its units, the shorter one more.
    reach = lambda share: (size - np.ceil(share * size - 1e-6))[doc]
    early, kept = nth <= reach(2 * SIMILARITY / (1 + SIMILARITY)), nth <= reach(SIMILARITY)
    found = pa.StructArray.from_arrays([pa.array(unit[kept].view(np.int64)), pa.array(early[kept]), pa.array((nth / size[doc])[kept])],
                                       names=["unit", "early", "place"])
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[kept], np.arange(len(texts) + 1)), pa.int32()), found)]


def meetings(texts: DataFrame) -> DataFrame:
    """Texts of different groups that may be similar, by the ``unit`` that they share.

    Texts that share one rare unit mostly share more. Those of all small units with one hub meet at once,
    under the hub's id, so that they are sent and compared once.

    ``texts`` has ``node``, ``group``, ``size`` and ``text``. Each row of the result has a text's ``node``,
    ``group`` and ``size``, and as ``hub`` the text in which the smallest share of the units is rarer.
    """
    counts = unit_counts(texts)
    rare = (map_texts(texts, lambda block: rare_units(block, counts), RARE, "rare", keep=("node", "group", "size"))
            .select("node", "group", "size", F.inline("rare.units")))
    met = rare.groupBy("unit").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.max("early").alias("early"),
        F.min(F.struct("place", "node", "group")).alias("hub"), F.count(F.lit(1)).alias("n")).where("low < high and early")
    hub = F.struct("hub.node", "hub.group").alias("hub")
    together = F.when(F.col("n") <= SMALL_UNIT, F.col("hub.node")).otherwise(F.col("unit")).alias("together")
    return (rare.select("unit", "node", "group", "size").join(met.select("unit", hub, together), "unit")
            .select(F.col("together").alias("unit"), "node", "group", "size", "hub").distinct())


def crowded_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``x``, ``y`` between groups that have similar texts with one unit.

    ``members`` has the ``unit``, ``node``, ``size`` and ``group`` of texts. Those outside the largest
    group of their unit are dealt into rows, all texts of the unit into columns, and each cell of this
    table is compared in one task. Of units that the same texts share, one is enough.
    """
    blocks_of = lambda n, size: F.ceil(F.greatest(n / CELL_TEXTS, size / CELL_BYTES, F.lit(1))).cast("int")
    groups = members.groupBy("unit", "group").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"),
        *(F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"nodes_{i}") for i in range(2)))
    largest = F.max(F.struct("n", "size", "group"))
    tables = groups.groupBy("unit").agg(
        largest.alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups"),
        *(F.bit_xor(f"nodes_{i}").alias(f"nodes_{i}") for i in range(2))).where("groups > 1")
    tables = tables.groupBy("main", "n", "size", "nodes_0", "nodes_1").agg(F.min("unit").alias("unit")).select(
        "unit", F.col("main.group").alias("main"), blocks_of(F.col("n"), F.col("size")).alias("columns"),
        blocks_of(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("rows"))
    dealt = members.select("unit", "node", "group").join(tables, "unit")
    place = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    few = dealt.where("group <> main").select("unit", "node", "group", F.lit(True).alias("few"), place("rows").alias("row"),
                                             every("columns").alias("column"))
    cells = few.unionByName(dealt.select("unit", "node", "group", F.lit(False).alias("few"), every("rows").alias("row"),
                                         place("columns").alias("column")))
    return (cells.join(texts.select("node", "text"), "node").groupBy("unit", "row", "column")
            .applyInArrow(joined_groups, "x long, y long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest id among a document's near-duplicates, for each row of ``docs``.

    Groups are the connected components of pairs with a similarity of ``SIMILARITY`` or more; copies
    that differ in case or punctuation alone count as equal. A document without words is a group of its
    own, and rows without an id have no group.
    """
    sketches = durable(map_texts(docs.where("doc_id is not null"), sketch, SKETCH, "sketch").select("doc_id", "sketch.*"))
    # Kept apart from the joins with it, so that these can split a text that very many documents have.
    distinct = durable(sketches.where("code is not null").groupBy("code").agg(
        F.min("doc_id").alias("node"), F.first("size").alias("size"), F.first("bands").alias("bands")))
    members = distinct.select("node", F.explode("bands").alias("band"))
    ends = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                       F.count(F.lit(1)).alias("n")).where("low < high")
    met = members.join(ends, "band").select("node", F.explode(F.array("low", "high")).alias("end")).where("node <> end")
    pairs = durable(met.groupBy(F.least("node", "end").alias("x"), F.greatest("node", "end").alias("y"))
                    .agg(F.count(F.lit(1)).alias("shared")))
    ids = pairs.select(F.explode(F.array("x", "y")).alias("doc_id")).distinct()
    texts = durable(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"))

    # Most texts are settled by the earlier text with which they share most bands. Of the other pairs
    # only those that this leaves in different groups have to be compared.
    likely = pairs.groupBy("y").agg(F.max_by("x", F.struct("shared", -F.col("x"))).alias("x")).select("x", "y")
    found = durable(similar(likely, texts))
    root = found.alias("a").join(found.alias("b"), F.col("a.x") == F.col("b.y"), "left").select(
        F.col("a.y").alias("node"), F.coalesce("b.x", "a.x").alias("root")).distinct()
    open_pairs = (pairs.join(likely, ["x", "y"], "left_anti")
                  .join(root.toDF("x", "root_x"), "x", "left").join(root.toDF("y", "root_y"), "y", "left")
                  .where("coalesce(root_x, x) <> coalesce(root_y, y)"))
    groups = components(found.unionByName(similar(open_pairs, texts)))

    # Up to three texts of a band have all met by now.
    grouped = members.join(ends.where("n > 3").select("band"), "band").join(groups, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("group"))
    split = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    crowded = durable(grouped.join(split, "band", "left_semi").select("node", "group").distinct()
                      .join(distinct.select("node", "size"), "node").join(texts.toDF("node", "text"), "node"))
    met = durable(meetings(crowded))
    to_hub = met.where("group <> hub.group").select(
        F.least("node", "hub.node").alias("x"), F.greatest("node", "hub.node").alias("y")).distinct()
    closer = durable(components(similar(to_hub, texts).unionByName(crowded.selectExpr("node as x", "group as y"))).toDF("group", "closer"))
    still = met.join(closer, "group", "left").select("unit", "node", "size", F.coalesce("closer", "group").alias("group"))
    wider = components(crowded_links(still, crowded)).toDF("closer", "wider")
    return (sketches.select("doc_id", "code").join(distinct.select("code", "node"), "code", "left")
            .join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
            .join(closer, "group", "left").withColumn("closer", F.coalesce("closer", "group"))
            .join(wider, "closer", "left")
            .select("doc_id", F.coalesce("wider", "closer", "doc_id").alias("group_id"))
            .unionByName(docs.where("doc_id is null").selectExpr("doc_id", "doc_id as group_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each group of near-duplicates, once. Rows without an id all stay."""
    later = near_duplicates(docs).where("doc_id <> group_id").select("doc_id").distinct()
    return (docs.where("doc_id is not null").join(later, "doc_id", "left_anti").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")).select(*docs.columns))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet")).withColumn("kept", F.expr("doc_id <=> group_id"))
