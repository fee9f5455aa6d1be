"""Secret scan: find credentials in texts and tell live-looking ones from widely copied examples.

A credential that many owners have is an example from some manual; one that a single owner has looks
live. So every value found is counted over the whole corpus, by distinct repositories and owners.
Opaque tokens that match no known form are too common to report on their looks alone: they are added
only where the counts show that they belong to few owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.storage import durable

#: A value that at least this many owners have is an example.
EXAMPLE_OWNERS = 3

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans that start together are listed: pattern, group with the value, its least length.
KINDS = {
    "assign": (_ASSIGN, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9a-z+/_=-]*+[A-Z])[A-Za-z0-9+/_=-]{32,}", 0, 32),
}
BASE_KINDS = ("assign", "access", "hex")


def matches(text: Column) -> Column:
    """All matches in ``text`` of all kinds: rank of the kind, place among its matches, characters since the last, length,
    whether the value is long enough, and a digest of the value.

    Matches of one kind don't overlap. Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))

    def of_kind(rank: int, pattern: str, group: int, least: int) -> Column:
        value = lambda match: F.regexp_extract(match, pattern, group) if group else match

        def placed(found: Column) -> Column:
            # What lies between matches is the text split at the pattern. Most texts have no match and are not split.
            between = F.transform(F.when(F.size(found) > 0, F.split(text, pattern, -1)), F.length)
            pairs = F.slice(F.arrays_zip(found.alias("match"), between.alias("before")), F.lit(1), F.size(found))
            return F.transform(pairs, lambda pair, place: F.struct(
                F.lit(rank).alias("rank"), place.alias("place"), pair["before"].alias("before"), F.length(pair["match"]).alias("length"),
                (F.length(value(pair["match"])) >= least).alias("fits"), F.sha2(value(pair["match"]), 256).alias("value")))

        return F.coalesce(F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), placed)[0], F.array())

    return F.concat(*[of_kind(rank, *kind) for rank, kind in enumerate(KINDS.values())])


def ownership(found: DataFrame, repository: str, owner: str) -> DataFrame:
    """Distinct repositories and owners of each ``value``; a null owner or repository counts as one more.

    Repeats are removed before every shuffle, so a value that is everywhere costs each task a few rows.
    """
    return (found.select("value", F.col(owner).alias("o"), F.col(repository).alias("r")).distinct()
            .groupBy("value", "o").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("value").agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners")))


def scan(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), repository: str = "doc_id", owner: str = "source",
         example_owners: int = EXAMPLE_OWNERS, result: str = "secrets") -> DataFrame:
    """The columns ``keep`` of each row and its spans in order, each with ``owners`` and whether it is an ``example``.

    Spans of the known forms are always there. Opaque tokens are there if fewer than
    ``example_owners`` owners have them and they overlap no known form. The texts are read once; what
    was found in them is kept in the shared folder for the counts, with hashes in place of the values.
    """
    rows = durable(docs.select(*keep, F.col(repository).alias("__repository"), F.col(owner).alias("__owner"),
                               matches(F.col("text")).alias("__found"))).withColumn("__row", F.monotonically_increasing_id())
    each = rows.select("__row", "__repository", "__owner", F.explode("__found").alias("match")).select(
        "__row", "__repository", "__owner", "match.*")
    of_kind = Window.partitionBy("__row", "rank").orderBy("place")
    end = F.sum(F.col("before") + F.col("length")).over(of_kind).cast("int")
    each = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where("fits")
    counted = each.join(ownership(each, "__repository", "__owner"), "value")

    known = F.col("rank") != list(KINDS).index("opaque")
    # Both frames start at the first row of their order, so that they grow row by row.
    of_text, backwards = (Window.partitionBy("__row").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
                          for order in (("start", "rank"), (F.desc("start"), F.desc("rank"))))
    before = F.max(F.when(known, F.col("end"))).over(of_text)
    after = F.min(F.when(known, F.col("start"))).over(backwards)
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    example = F.col("owners") >= example_owners
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1)
    judged = counted.withColumn("apart", apart).where(known | (F.col("apart") & ~example)).groupBy("__row").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "end", kind.alias("kind"), "owners", "repositories",
                                             example.alias("example")))).alias("__judged"))
    return rows.join(judged, "__row", "left").select(*keep, F.coalesce("__judged", F.array()).alias(result))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``<secret>``, or ``<example secret>`` if widely copied.

    Overlapping spans become one, marked as the first. The text is cut at the spans' borders, so the rest stays
    as it is; ``n_chars`` follows the new text if the column is there.
    """
    columns = docs.columns
    docs = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    spans = scan(docs, keep=("__key",)).where(F.size("secrets") > 0).groupBy("__key").agg(F.first("secrets").alias("secrets"))
    spans = spans.select("__key", F.explode("secrets").alias("span")).select("__key", "span.*")
    of_text = Window.partitionBy("__key").orderBy("start", "rank")
    done = F.coalesce(F.max("end").over(of_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    mark = F.when(F.col("example"), F.lit("<example secret>")).otherwise(F.lit("<secret>"))
    # A cut takes the text since the end of all spans before it, and a mark where a new span starts.
    cuts = spans.select("__key", done.alias("done"), "start", "rank", "end", mark.alias("mark")).where("start >= done or end > done")
    cuts = cuts.groupBy("__key").agg(F.max("end").alias("__end"), F.array_sort(F.collect_list(F.when(
        F.col("start") >= F.col("done"), F.struct("start", "rank", "done", "mark")))).alias("__cuts"))
    docs = docs.join(cuts, "__key", "left")

    joined = lambda chars, start, end: F.array_join(F.slice(chars, start + 1, end - start), "")
    # The characters are bound to a name, so that the text is taken apart once and not for every cut.
    clean = F.transform(F.array(F.split("text", "")), lambda chars: F.concat(
        F.array_join(F.transform("__cuts", lambda cut: F.concat(joined(chars, cut.done, cut.start), cut.mark)), ""),
        joined(chars, F.col("__end"), F.size(chars))))[0]
    docs = docs.withColumn("text", F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.when(F.col("__cuts").isNull(), F.col("n_chars"))
                               .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return docs.select(*columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every document, and how many look live."""
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    found = scan(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(
        "doc_id", *(count(lambda s: s.kind == kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(F.filter("secrets", lambda s: s.kind != "opaque")), 256).alias("base_sha256"),
        listed("secrets").alias("spans"), count(lambda s: ~s.example).alias("n_live"),
        count(lambda s: s.example).alias("n_examples"))
