"""Mixing sources to target weights, with thresholds on a row hash instead of a sort.

Each source gets a target in words. Whole multiples of a source are taken in full; the
remaining fraction is the rows whose hash lies below a threshold. The threshold is found
with histograms: sum the words by source and hash bucket, find the bucket where the budget
runs out, and refine only that bucket. What is then still open is smaller than one document,
and goes to smaller documents further on by the same search. Where all documents that fit are
taken and words are still missing, those documents are taken once more. Documents that hold a
good part of their source's target are few, and are chosen first: no later search could make
up for one. Rows are never sorted,
a hot source is summed before it is shuffled, and the same rows always give the same mix.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.text import fresh, stored, word_count

#: A hash has LEVELS digits of BITS bits; each level of the search settles one digit.
BITS, LEVELS = 16, 3
#: Above every hash.
END = 1 << (BITS * LEVELS)
#: Searches for each budget, at least: the first fills it, the others fill what large documents left open.
FILLS = 3
#: The searches go on while a source lacks more than this share of its target and has documents to take.
CLOSE = 0.001
#: A document with more than this share of its source's target is a long one.
LONG = 0.05
#: Orders in which long documents may be taken.
ORDERS = 8
#: At most so many copies of each document.
MAX_REPEATS = 2.0


def row_hash(*columns: str) -> Column:
    return F.xxhash64(*columns).bitwiseAND(END - 1)


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words, and a hash of id and text for each document."""
    return docs.select("doc_id", "source", word_count("text").alias("size"), row_hash("doc_id", "text").alias("hash"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """The weights in turn for the rows of ``sources`` by code point, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int")))


def targets(sources: DataFrame, share: float, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to rows (source, source_size, weight): words to take from each source.

    The targets add up to ``share`` of all words and follow the weights, which are positive.
    None exceeds ``max_repeats`` times its source; what that cuts off goes to the others by
    weight. So a target is ``min(cap, level * weight)``, and the level is the largest average
    that remains after setting aside the sources with the smallest cap per unit of weight.
    """
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("level", left / weight)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .drop("cap", "level")
    )


def find_threshold(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """The hash below which a source's rows fit its budget.

    ``rows`` has source, hash and size; ``budgets`` has source and budget. Returns source,
    budget, threshold and used (the size of the rows below the threshold). The threshold is END
    where all rows fit; a source without rows is left out. Rows with the same hash stay together.
    """
    state = budgets.select("source", "budget", F.lit(0).cast("long").alias("threshold"), F.lit(0.0).alias("used"))
    for level in range(LEVELS):
        shift = BITS * (LEVELS - 1 - level)
        inside = F.shiftright("hash", shift + BITS) == F.shiftright("threshold", shift + BITS)
        known = state.withColumnRenamed("source", "of")
        sums = (
            rows.join(known, rows["source"].eqNullSafe(known["of"]) & inside)
            .groupBy("source", "budget", "threshold", "used", F.shiftright("hash", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"))
        )
        running = F.col("used") + F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        fits = F.col("running") <= F.col("budget")
        found = sums.withColumn("running", running).groupBy("source", "budget", "threshold", "used").agg(
            F.min(F.when(~fits, F.col("bucket"))).alias("over"), F.max(F.when(fits, F.col("running"))).alias("sum")
        )
        past = F.shiftleft(F.shiftright("threshold", shift + BITS) + 1, shift + BITS)
        found = found.select(
            "source", "budget",
            F.coalesce(F.shiftleft("over", shift), past).alias("threshold"),
            F.coalesce("sum", "used").cast("double").alias("used"),
        )
        # Where all rows fit, no bucket is open, and the next levels have nothing to refine.
        state = stored(found.unionByName(state.where(F.col("threshold") == END)), "mix-threshold")
    return state


def long_documents(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Which long documents each source takes: those up to the place ``long_below`` of the order ``long_order``.

    ``long_size`` is their words in all. They are taken in the order of a hash, of which there are
    several. Of all orders and places to stop, the best leaves an amount that short documents can
    fill, and among those the one closest to the long documents' fair share. A source has few of
    them: at most 1 / LONG for every time its target fits in it.
    """
    known = plan.where("budget > 0").select(F.col("source").alias("of"), "source_size", "budget", "rounds", "longest")
    long = rows.join(known, rows["source"].eqNullSafe(known["of"])).where("size > longest")
    source = ["source", "source_size", "budget", "rounds"]
    each = long.groupBy(*source, "hash").agg(F.sum("size").alias("size")).withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))))
    each = each.select(*source, "order", place_in_order(F.col("order")).alias("place"), "size")
    none = each.groupBy(*source, "order").agg(F.lit(-1).cast("long").alias("place"), F.lit(0).cast("long").alias("size"))
    own = Window.partitionBy("source", "order")
    stops = each.unionByName(none).withColumns({"taken": F.sum("size").over(own.orderBy("place")), "all_long": F.sum("size").over(own)})
    left = F.col("budget") - F.col("taken")
    missed = F.greatest(left - (F.col("source_size") - F.col("all_long")) * F.col("rounds"), -left, F.lit(0.0))
    fair = F.abs(F.col("taken") - F.col("budget") * F.col("all_long") / F.col("source_size"))
    best = F.min(F.struct(missed.alias("missed"), fair.alias("fair"), "order", "place", "taken")).alias("best")
    return stops.groupBy("source").agg(best).select(
        F.col("source").alias("of"), F.col("best.order").alias("long_order"), F.col("best.place").alias("long_below"), F.col("best.taken").alias("long_size")
    )


def place_in_order(order: Column) -> Column:
    return F.xxhash64("hash", order).bitwiseAND(END - 1)


def plan_mix(rows: DataFrame, share: float, weights: tuple[float, ...], max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source: its size, target, full copies, and the thresholds of the rest.

    ``rows`` is what ``sized`` returns, best stored, since it is read several times.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = targets(cycled_weights(sources, weights), share, max_repeats).withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    )
    budget = F.col("target") - F.col("copies") * F.col("source_size")
    plan = stored(
        plan.withColumns({
            "budget": budget, "longest": LONG * F.col("target"), "from": F.lit(0).cast("long"), "rounds": F.ceil(F.lit(float(max_repeats))) - F.col("copies"),
            "fills": F.array().cast("array<struct<largest:double,from:bigint,below:bigint>>"),
        }),
        "mix-plan",
    )
    long = long_documents(rows, plan)
    left = F.greatest(F.col("budget") - F.coalesce("long_size", F.lit(0)), F.lit(0.0))
    plan = stored(
        plan.join(long, plan["source"].eqNullSafe(long["of"]), "left").withColumns({"budget": left, "long_below": F.coalesce("long_below", F.lit(-1)), "long_order": F.coalesce("long_order", F.lit(0))})
        .withColumn("largest", F.least("budget", "longest")).drop("of", "long_size"),
        "mix-plan",
    )
    for search in count(1):
        known = plan.where("rounds > 0 and budget > 0").select(F.col("source").alias("of"), "largest", "from")
        open_rows = rows.join(known, rows["source"].eqNullSafe(known["of"])).where((F.col("size") <= F.col("largest")) & (F.col("hash") >= F.col("from")))
        found = find_threshold(open_rows.select("source", "hash", "size"), plan.select("source", "budget"))
        found = found.select(F.col("source").alias("of"), "threshold", "used")
        plan = stored(plan.join(found, plan["source"].eqNullSafe(found["of"]), "left").withColumns(after_fill()).drop("of", "threshold", "used"), "mix-plan")
        if search >= FILLS and plan.where((F.col("rounds") > 0) & lacking(F.col("budget"))).isEmpty():
            return plan


def lacking(budget: Column) -> Column:
    return budget > CLOSE * F.col("target")


def after_fill() -> dict[str, Column]:
    """The state of a source after a search that found ``threshold`` and ``used``.

    The next search starts behind the document that did not fit. After the last document a new
    round starts, which takes further copies, if enough words are missing. Where not even one
    document was taken, repeated rows that fit only one by one stood in the way, and the next
    search looks for documents of half the size.
    """
    threshold, left = F.col("threshold"), F.col("budget") - F.coalesce("used", F.lit(0.0))
    ended = threshold.isNull() | (threshold == END)
    step = F.struct("largest", "from", threshold.alias("below"))
    return {
        "fills": F.when(threshold.isNull(), F.col("fills")).otherwise(F.array_append("fills", step)),
        "budget": left,
        "largest": F.when(~ended & (F.col("used") == 0), F.col("largest") / 2).otherwise(F.least(left, "longest")),
        "from": F.when(ended, 0).otherwise(threshold + 1),
        "rounds": F.when(~ended, F.col("rounds")).when(lacking(left), F.col("rounds") - 1).otherwise(0),
    }


def filled() -> Column:
    """How many of its source's fills take a row; a long one is taken by its hash alone."""
    long = (place_in_order(F.col("long_order")) <= F.col("long_below")).cast("int")
    return F.when(F.col("size") > F.col("longest"), long).otherwise(F.size(F.filter("fills", lambda f: (F.col("size") <= f["largest"]) & (F.col("hash") >= f["from"]) & (F.col("hash") < f["below"]))))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds source_size, target and copies (0 or more) to rows with source, size and hash."""
    known = plan.select(F.col("source").alias("of"), "source_size", "target", F.col("copies").alias("full"), "fills", "longest", "long_order", "long_below")
    return (
        rows.join(known, rows["source"].eqNullSafe(known["of"]))
        .withColumn("copies", F.col("full") + filled()).drop("of", "full", "fills", "longest", "long_order", "long_below")
    )


def mixed(docs: DataFrame, share: float, weights: tuple[float, ...]) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns they had.

    Rows without words cost nothing and are taken like any other row of their source. Rows
    that repeat an id and a text are taken or left together.
    """
    plan = plan_mix(stored(sized(docs), "mix-sizes"), share, weights)
    row = fresh(docs, "mixed_row")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(row), "source", word_count("text").alias("size"), row_hash("doc_id", "text").alias("hash"))
    taken = with_copies(rows, plan).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(f"{row}.*")
