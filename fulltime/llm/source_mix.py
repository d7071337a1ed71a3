"""Mixing sources to target weights by Pareto order sampling.

Sources share a budget of words by weight; a source that would exceed ``max_copies`` times its own
size stops there and the others share the rest. Within a source, every document first gets the
whole copies that its target makes certain. The remaining words come from one more copy of some
documents: each has an inclusion chance, and documents enter in the order of random odds divided by
inclusion odds until the source's target is reached.

Ranking a source would put all its rows in one task. Instead, the words at each of many rank
intervals are summed, which finds the interval where the target is reached; only the documents of
that interval are ranked one by one. The outcome is one cut per source, and a document compares its
own rank with the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fulltime.operators.materialize import materialize

WEIGHTS = (5, 2, 1)
INTERVALS = 4096


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_copies: int, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, preferred, target) from one row per source.

    Sources in code-point order, null last, take the weights in turn. The level at which words per
    weight add up to the budget is found by going through the sources in the order in which they
    reach their limit. The input has a row per source, so windows over all of it are small.
    """
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    by_name, by_limit = W.orderBy(F.col("source").asc_nulls_last()), W.orderBy("limit_ratio", "place")
    ranked = sources.withColumn("place", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    ).withColumn("most", max_copies * F.col("source_size")).withColumn(
        "limit_ratio", F.col("most") / F.col("weight"))
    levels = ranked.withColumn("level", (
        F.sum("source_size").over(everything)
        - F.coalesce(F.sum("most").over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    ) / F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing)))
    found = F.min(F.when(F.col("level") <= F.col("limit_ratio"), F.struct("limit_ratio", "place", "level")))
    return levels.withColumn("found", found.over(everything)).select(
        "source", "source_size", "preferred",
        F.least(F.col("most").cast("double"), F.coalesce(F.col("found.level"), F.lit(0.0)) * F.col("weight")
                ).alias("target"))


def sized_documents(docs: DataFrame, preference: Column, seed: int) -> DataFrame:
    """The few columns that sampling needs: id, source, words, preference and a reproducible random draw."""
    text = F.coalesce("text", F.lit(""))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), text), 12) + F.lit(0.5)) / F.lit(2.0**52)
    return docs.withColumn("size", count_words(F.col("text"))).select(
        "doc_id", "source", "size", preference.cast("double").alias("preference"), draw.alias("draw"))


def source_words() -> Column:
    """The size of a document's source as a divisor: 1 for a source without words."""
    return F.greatest(F.col("source_size"), F.lit(1))


def rank() -> Column:
    """A document's place in its source's order, between 0 and 1: random odds over inclusion odds.

    The inclusion chance is the source's share of documents still wanted, scaled by preference.
    """
    wanted = F.col("target") / source_words()
    chance = F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), (
        wanted - F.floor(wanted)) * F.col("preference") * source_words() / F.greatest(F.col("preferred"), F.lit(1.0))))
    odds = F.col("draw") / (1 - F.col("draw")) / (chance / (1 - chance))
    return odds / (1 + odds)


def source_cuts(sized: DataFrame, max_copies: int) -> DataFrame:
    """One row per source: its size and target, whole copies, and the rank at which the extra copies end."""
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("preferred"))
    targets = materialize(source_targets(sources, max_copies), "targets")
    placed = sized.where("size > 0").alias("d").join(
        targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))
    ).select("t.source", "doc_id", "size", "target", "source_size", rank().alias("rank")).withColumn(
        "interval", F.floor(F.col("rank") * INTERVALS))
    extra = F.col("target") - F.floor(F.col("target") / source_words()) * F.col("source_size")
    running = W.partitionBy("source").orderBy("interval").rowsBetween(W.unboundedPreceding, 0)
    sums = placed.groupBy("source", "interval").agg(
        F.sum("size").alias("words"), F.first(extra).alias("extra")
    ).withColumn("through", F.sum("words").over(running))
    # the interval in which the words wanted run out; all documents before it are in
    last = materialize(sums.where((F.col("through") >= F.col("extra")) & (F.col("through") - F.col("words")
                                                                          < F.col("extra"))).select(
        "source", "interval", "extra", (F.col("through") - F.col("words")).alias("before")), "intervals")
    inside = placed.alias("p").join(last.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")) & (
        F.col("p.interval") == F.col("l.interval"))).select("p.source", "rank", "doc_id", "size", "extra", "before")
    ordered = W.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(W.unboundedPreceding, 0)
    taken = inside.withColumn("after", F.col("before") + F.sum("size").over(ordered)).where(
        F.col("after") <= F.col("extra"))
    cuts = taken.groupBy("source").agg(F.max(F.struct("rank", "doc_id")).alias("cut"), F.sum("size").alias("words"))
    cuts = materialize(targets.alias("t").join(
        last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left").join(
        cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left").select(
        "t.*", (F.col("l.interval") / INTERVALS).alias("start"), F.col("c.cut.rank").alias("cut_rank"),
        F.col("c.cut.doc_id").alias("cut_id"),
        (F.col("l.extra") - F.col("l.before") - F.coalesce("c.words", F.lit(0))).alias("missing")), "cuts")
    # the last place goes to the document whose size comes nearest to the words still missing
    waiting = placed.select("source", "doc_id", "size", "rank").alias("p").join(
        cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source"))).where(
        (F.col("rank") > F.coalesce("cut_rank", "start")) & (F.abs(F.col("missing") - F.col("size")) < F.col("missing")))
    closing = waiting.groupBy("p.source").agg(F.min(F.struct(
        F.abs(F.col("missing") - F.col("size")), "rank", "doc_id")).alias("last"))
    return materialize(cuts.alias("c").join(closing.alias("e"), F.col("c.source").eqNullSafe(F.col("e.source")), "left")
                       .select("c.*", F.col("e.last.rank").alias("last_rank"), F.col("e.last.doc_id").alias("last_id")),
                       "closed")


def copies() -> Column:
    """How many times the mix holds a document, given its source's cut."""
    before = F.col("rank") < F.col("start")
    up_to_cut = (F.col("rank") < F.col("cut_rank")) | (
        (F.col("rank") == F.col("cut_rank")) & F.coalesce(F.col("doc_id") <= F.col("cut_id"), F.lit(True)))
    closing = (F.col("rank") == F.col("last_rank")) & F.col("doc_id").eqNullSafe(F.col("last_id"))
    return F.when(F.col("size") > 0, F.floor(F.col("target") / source_words()).cast("int") + F.when(
        F.coalesce(before, F.lit(False)) | F.coalesce(up_to_cut, F.lit(False)) | F.coalesce(closing, F.lit(False)), 1).otherwise(0)).otherwise(0)


def default_preference() -> Column:
    """Longer documents are somewhat likelier to get the extra copy."""
    return F.log10(F.col("size") + 10)


def mix_plan(docs: DataFrame, max_copies: int = 3, seed: int = 1) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every row of ``docs``.

    ``size`` counts words and ``taken`` the words that the mix holds, copies included: at most
    ``max_copies`` times the size. Rows without words take nothing; a null source is a source of
    its own; identical rows are treated alike, as in every rerun. Only ``doc_id``, ``source`` and
    ``text`` are read.
    """
    sized = materialize(sized_documents(docs, default_preference(), seed), "sized")
    cuts = source_cuts(sized, max_copies)
    return sized.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source"))).select(
        "d.*", "source_size", "target", "start", "cut_rank", "cut_id", "last_rank", "last_id", rank().alias("rank")
    ).select("doc_id", "source", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))


def mix_documents(docs: DataFrame, max_copies: int = 3, seed: int = 1) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the plan of ``mix_plan`` takes it.

    Texts are not shuffled: the cuts have one row per source and join where the documents are.
    """
    sized = materialize(sized_documents(docs, default_preference(), seed), "sized")
    cuts = source_cuts(sized, max_copies).withColumnRenamed("source", "cut_source")
    own = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    marked = own.select("row", F.inline(F.array(F.struct(
        F.col("doc_id"), F.col("source"), count_words(F.col("text")).alias("size"),
        F.coalesce("text", F.lit("")).alias("text")))))
    marked = marked.withColumns({
        "preference": default_preference().cast("double"),
        "draw": (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 12) + F.lit(0.5))
        / F.lit(2.0**52)})
    placed = marked.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).withColumn("rank", rank())
    times = placed.select("row", copies().alias("times")).where("times > 0")
    return times.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
