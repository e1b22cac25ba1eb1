"""A stored Katz backoff model that scores texts it was not learned from.

The same model as :mod:`cinerank.llm.katz`, which learns and scores in one go and
keeps nothing. Here all counts and weights are kept as tables, so that new texts can
be scored at any time without the training texts::

    model/sequences/length=<n>   context, token, count, probability
    model/contexts/length=<n>    context, weight, total

``probability`` is that of a token after its context, as far as the two were seen
together. For other tokens a context has a ``weight``: the factor for their
probability after one token less. All probabilities after a context add up to 1.
Tokens and contexts are known by 64-bit hashes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.katz import DISCOUNTED, ORDER, discounts
from cinerank.sources.sinks import Output

# What stands before and after the words of a text.
_START, _END = 1, 2

_SEQUENCES = "context long, token long, count long, probability double, length int"
_CONTEXTS = "context long, weight double, total long, length int"


def _tokens(docs: DataFrame, text: str, *more: Column) -> DataFrame:
    """One row for each token, with its context for each length of sequence."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    ends = [F.lit(n).cast("long") for n in (*[_START] * (ORDER - 1), _END)]
    padded = F.concat(F.array(*ends[:-1]), F.transform(words, lambda w: F.xxhash64(w)), F.array(ends[-1]))
    rows = docs.select(*more, padded.alias("_tokens"))
    size = F.size("_tokens") - (ORDER - 1)
    # Each token beside those before it, the nearest first.
    near = [f"_before{n}" for n in range(1, ORDER)]
    beside = F.arrays_zip(*(F.slice("_tokens", F.lit(ORDER - n), size) for n in range(ORDER)))
    rows = rows.select(*rows.columns[:-1], F.inline(beside).alias("token", *near))
    contexts = [F.lit(0).cast("long"), *(F.xxhash64(*near[:n]) for n in range(1, ORDER))]
    return rows.select(*rows.columns[: -len(near)], *(c.alias(f"context{n}") for n, c in enumerate(contexts, 1)))


def _kept() -> Column:
    """What Good-Turing discounting leaves of a count; ``part`` holds the share of each small one."""
    return F.col("count") * F.when(F.col("count") <= DISCOUNTED, F.get("part", F.col("count").cast("int"))).otherwise(1.0)


def learn(docs: DataFrame, folder: str, text: str = "text") -> None:
    """Learn from the whole texts of all rows and write the model to ``folder``, which must not exist.

    Tokens are words in lower case and one end for each text; a null text is empty.
    """
    spark = docs.sparkSession
    every = [f"context{n}" for n in range(1, ORDER + 1)]
    counts = _tokens(docs, text).groupBy(*every, "token").agg(F.count("*").alias("count")).checkpoint()
    shorter = None
    with Output(spark, folder) as out:
        for length, context in enumerate(every, 1):
            if shorter is None:
                found = counts.groupBy(F.col(context).alias("context"), "token").agg(F.sum("count").alias("count")).withColumn("lower", F.lit(0.0))
            else:
                before = every[length - 2]
                found = counts.groupBy(F.col(context).alias("context"), before, "token").agg(F.sum("count").alias("count"))
                lower = shorter.select(F.col("context").alias(before), "token", F.col("probability").alias("lower"))
                found = found.join(lower, [before, "token"]).drop(before)
            found = found.checkpoint()
            spectrum = found.agg(*(F.count_if(F.col("count") == r) for r in range(1, DISCOUNTED + 2))).first()
            found = found.withColumn("part", F.array(*(F.lit(float(p)) for p in discounts(list(spectrum)))))
            # Half a count is left to the others where discounting leaves less.
            among = F.greatest(F.col("total"), F.col("kept") + 0.5)
            contexts = found.groupBy("context").agg(F.sum("count").alias("total"), F.sum(_kept()).alias("kept"), F.sum("lower").alias("seen"))
            weight = (1 - F.col("kept") / among) / F.greatest(1 - F.col("seen"), F.lit(1e-12))
            contexts = contexts.select("context", weight.alias("weight"), "total", among.alias("among")).checkpoint()
            shorter = found.join(_small_if_single(contexts, length), "context").select(
                "context", "token", "count", (_kept() / F.col("among")).alias("probability")).checkpoint()
            out.write_parquet(shorter, f"sequences/length={length}")
            out.write_parquet(contexts.drop("among"), f"contexts/length={length}")


def _small_if_single(contexts: DataFrame, length: int) -> DataFrame:
    # Single tokens all have the same empty context, so that its one row goes to them.
    return F.broadcast(contexts) if length == 1 else contexts


def score(spark: SparkSession, folder: str, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, n_known, score`` of every document by the model in ``folder``.

    ``score`` is the base-10 logarithm of the text's probability and ``n_known``
    counts the tokens seen in training. Rows that share a key count as one text in
    their sums; null keys are left out. A model learned from no text gives every
    token a probability of 1.
    """
    sequences = spark.read.schema(_SEQUENCES).parquet(f"{folder}/sequences")
    contexts = spark.read.schema(_CONTEXTS).parquet(f"{folder}/contexts")
    every = [f"context{n}" for n in range(1, ORDER + 1)]
    asked = _tokens(docs.where(F.col(key).isNotNull()), text, F.col(key).alias("_key"))
    asked = asked.groupBy("_key", *every, "token").agg(F.count("*").alias("n")).withColumns({"p": F.lit(1.0), "known": F.lit(False)})
    for length, context in enumerate(every, 1):
        seen = sequences.where(F.col("length") == length).select(F.col("context").alias(context), "token", "probability")
        weights = contexts.where(F.col("length") == length).select(F.col("context").alias(context), "weight")
        asked = asked.join(seen, [context, "token"], "left").join(_small_if_single(weights, length), context, "left")
        p = F.coalesce("probability", F.coalesce("weight", F.lit(1.0)) * F.col("p"))
        known = F.col("probability").isNotNull() if length == 1 else F.col("known")
        asked = asked.select("_key", "token", "n", *every, p.alias("p"), known.alias("known"))
    return asked.groupBy(F.col("_key").alias(key)).agg(
        F.sum("n").alias("n_tokens"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("n") * F.log10("p")).alias("score"))
