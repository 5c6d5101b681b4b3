"""Mixing sources to target weights: each source gives its share of the words.

Word counts are summed per source; the sums (one row per source) give each
source a target and so a repetition rate. A document is then taken
floor(rate) times, and once more if a number hashed from its id and text
falls below the rate's fraction, so reruns agree and no draw needs a shuffle.
Small sources could miss their target by chance; so several seeds are tried at
once, and each source keeps the one that comes nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tryline.sources.sinks import materialize

#: So many sources at most are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 20_000
#: A run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column = "text") -> Column:
    """Number of words that white space separates; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """One row per source: of_source, source_size and target, in words.

    Sources in code-point order, NULL last, take the weights in turn and share
    ``total`` times all words by weight. No target exceeds ``most`` times its
    source's size; what that cuts off is shared again by weight. In the end
    every source below its bound gets the same number of words per unit of
    weight, which is found from running sums over the sources sorted by their
    bound per unit of weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_bound = Window.orderBy("bound_per_weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    bounded = F.sum("bound").over(by_bound) - F.col("bound")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_bound) + F.col("weight")
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .select("*", weight.alias("weight"), (F.col("source_size") * most).alias("bound"))
        .withColumn("bound_per_weight", F.col("bound") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * total - bounded) / open_weight)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("bound_per_weight"), F.col("level"))).over(everything))
        .select(F.col("source").alias("of_source"), "source_size", F.coalesce(F.least("bound", F.col("level") * F.col("weight")), "bound").alias("target"))
    )


def draw(seed: int | Column, document: str = "_hash") -> Column:
    """A number in [0, 1) hashed from a seed and the document's hash."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    return F.shiftrightunsigned(F.xxhash64(seed.cast("int"), document), 11) / F.lit(float(1 << 53))


def copies(draw: Column) -> Column:
    """How often a document is taken at its source's ``rate``."""
    return (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int")


def nearest_seeds(sized: DataFrame, targets: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """``targets`` with the seed of each source whose words come nearest to its target, found in one aggregation."""
    taken = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).groupBy("of_source", "source_size", "target", "rate").agg(
        *[F.sum(F.col("size") * copies(draw(s))).alias(f"taken{i}") for i, s in enumerate(seeds)])
    missed = [F.struct(F.abs(F.col(f"taken{i}") - F.col("target")).alias("by"), F.lit(i).alias("i"), F.lit(s).alias("seed")) for i, s in enumerate(seeds)]
    return taken.select("of_source", "source_size", "target", "rate", F.array_min(F.array(*missed))["seed"].alias("seed"))


def repetitions(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5,
                most: float = 2.0, seeds: Sequence[int] = range(32)) -> DataFrame:
    """``docs`` with size, source_size, target (its source's) and copies, how often the mix takes the document.

    A NULL or empty text has size 0 and is taken like any other; a source of
    no words at all has target 0 and is left out. NULL sources form one
    source. Identical rows share their draw. Columns of ``docs`` named like a
    result are replaced; an empty table gives an empty one.
    """
    sized = docs.drop("of_source", "source_size", "target", "rate", "seed", "copies").withColumns(
        {"size": word_count(), "_hash": F.xxhash64("doc_id", "text")})
    sizes = materialize(sized.select("source", "size", "_hash"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialize(source_targets(sizes, weights, total, most).withColumn("rate", rate))
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(materialize(nearest_seeds(sizes, F.broadcast(targets), seeds)))
    else:
        targets = nearest_seeds(sizes, targets, seeds)
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
        .withColumn("copies", copies(draw(F.col("seed")))).drop("_hash", "rate", "seed")
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with ``copy`` counting from 1."""
    taken = repetitions(docs, **settings).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")
