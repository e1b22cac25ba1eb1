"""Mixing sources to target weights along a curriculum.

Each source has a schedule: its weight at given times from 0 (start of
training) to 1 (end). The integral of the schedule is the source's share of
the words to take; the integral up to a time says how many of them are due by
then. Inverting that demand turns a document's place within its source into a
training position, and sorting by position gives the order of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = "[^ \\t\\n\\x0B\\f\\r]+"
GAP = "[ \\t\\n\\x0B\\f\\r]+"

# Documents of a source whose places are summed up by one task.
DOCS_PER_RANGE = 50_000


def measure(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``key, source, size``: each row's number of words; a null text has none."""
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size"))


def demand(schedules: DataFrame) -> DataFrame:
    """``source, weight, stretches``: the integral of each source's schedule.

    ``schedules`` has ``source, time, weight`` with times from 0 to 1; the
    weight changes evenly from one time to the next. ``stretches`` lists
    where each change begins, its slope and the integral ``due`` before it;
    ``weight`` is the integral of the whole schedule.
    """
    along = Window.partitionBy("source").orderBy("time")
    steps = schedules.select("source", "time", "weight", F.lead("time").over(along).alias("until"), F.lead("weight").over(along).alias("then"))
    steps = steps.where("until > time").withColumn("area", F.expr("(until - time) * (weight + then) / 2"))
    due = F.coalesce(F.sum("area").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    stretch = F.struct("time", due.alias("due"), "weight", F.expr("(then - weight) / (until - time)").alias("slope"))
    steps = steps.select("source", "area", stretch.alias("stretch"))
    return steps.groupBy("source").agg(F.sum("area").alias("weight"), F.array_sort(F.collect_list("stretch")).alias("stretches"))


def _time_due(area: Column, stretches: Column) -> Column:
    # The area under the schedule is a quadratic in time from where the last stretch begins.
    at = F.element_at(F.filter(stretches, lambda s: s["due"] <= area), -1)
    rest, weight, slope = area - at["due"], at["weight"], at["slope"]
    # This form of the root also holds for a slope of 0.
    return at["time"] + F.coalesce(2 * rest / F.nullif(weight + F.sqrt(F.greatest(F.lit(0.0), weight * weight + 2 * slope * rest)), F.lit(0.0)), F.lit(0.0))


def share_out(sources: DataFrame, words: float, repeats: float) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: each source's part of ``words``.

    Parts follow the weights but end at ``repeats`` times the source's size;
    what is too much goes to the others by weight until no part is above.
    Only sums come to the driver; a round ends when no further source is full.
    """
    limit = F.col("source_size") * repeats
    full = F.lit(False)
    level, filled = 0.0, -1
    while True:
        state = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
            F.count(F.when(full, 1))).first()
        if state[2] == filled or not state[1]:
            break
        filled, level = state[2], max(level, (words - (state[0] or 0.0)) / state[1])
        full = F.col("weight") * level >= limit
    return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * level))


def plan(sizes: DataFrame, schedules: DataFrame, share: float = 1.5, repeats: int = 2, seed: int = 7) -> DataFrame:
    """``key, source, size, source_size, target, taken, positions`` for every row of ``sizes``.

    ``sizes`` comes from :func:`measure`. The mix takes ``share`` times all
    words, and of each source its target: its documents in an order drawn
    from ``seed``, over and over up to ``repeats`` times, the last one in
    part. ``taken`` counts the words taken of a document; ``positions`` has
    the time and the words of each taking. The rows come sorted by range of
    their first position, those not taken last. A source without a
    schedule, or with all weights 0, is not taken; a null source is a source
    like any other. Equal keys in one source are drawn next to each other.
    """
    sizes = sizes.withColumn("draw", F.xxhash64("key", "source", F.lit(seed))).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = _join(totals, demand(schedules), "left").fillna({"weight": 0.0}).checkpoint()
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = share_out(sources, words * share, repeats)
    # Ranges of the drawn order, more for a larger source, so that a source
    # holding most documents is summed up by many tasks.
    ranges = F.ceil(F.col("docs") / DOCS_PER_RANGE)
    drawn = _join(sizes, sources, "inner").withColumn("range", F.floor((F.col("draw") / 2.0**64 + 0.5) * ranges))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = drawn.groupBy("source", "range").agg(F.sum("size").alias("words")).select(
        "source", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "range").orderBy("draw", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = drawn.withColumn("in_range", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = _join(placed, starts, "inner", "range").withColumn("start", F.col("start") + F.col("in_range"))
    takings = F.transform(F.array(*(F.lit(n) for n in range(repeats))), lambda n: F.struct(
        (F.col("start") + n * F.col("source_size")).alias("at"),
        F.least(F.col("size"), F.round("target").cast("long") - F.col("start") - n * F.col("source_size")).alias("words")))
    positions = F.transform(F.filter(takings, lambda x: x["words"] > 0), lambda x: F.struct(
        _time_due(x["at"] / F.col("target") * F.col("weight"), F.col("stretches")).alias("position"), x["words"].alias("words")))
    planned = placed.select("key", "source", "size", "source_size", "target", positions.alias("positions"))
    taken = F.aggregate("positions", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    return planned.withColumn("taken", taken).orderBy(F.get("positions", F.lit(0))["position"].asc_nulls_last(), "key")


def _join(left: DataFrame, right: DataFrame, how: str, *more: str) -> DataFrame:
    # Null is a source like any other.
    names = ["source", *more]
    other = right.select(*(F.col(c).alias(f"_{c}" if c in names else c) for c in right.columns))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]
    return left.join(other, same, how).drop(*(f"_{c}" for c in names))


def arrange(docs: DataFrame, planned: DataFrame, key: str = "doc_id", text: str = "text", whole: bool = False) -> DataFrame:
    """The rows of ``docs`` in training order, once for each taking.

    A document taken in part ends after that many words or, with ``whole``,
    stays complete, which takes each source past its target by less than one
    document. ``key`` must be unique in ``docs``.
    """
    takings = planned.select(F.col("key").alias("_key"), "size", F.inline("positions").alias("_position", "_words"))
    # Word n+1 and what follows is the last element of a split into n+1 words.
    body = F.ltrim(F.col("text_"), F.lit(" \t\n\x0b\f\r"))
    rest = F.element_at(F.split(body, GAP, F.col("_words").cast("int") + 1), -1)
    cut = F.when(F.lit(not whole) & (F.col("_words") < F.col("size_")), F.left(F.col("text_"), F.length("text_") - F.length(rest))).otherwise(F.col("text_"))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("_id"), F.col(text).alias("text_"))
    taken = rows.join(takings.withColumnRenamed("size", "size_"), F.col("_id") == F.col("_key"))
    taken = taken.withColumn("row", F.col("row").withField(f"`{text}`", cut))
    return taken.select("row", "_position").orderBy("_position", f"row.{key}").select("row.*")
