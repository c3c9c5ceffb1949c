"""Mixing sources to target weights by entropy balancing.

Every source gets a share of all words. Among all ways to repeat or thin out its
documents that reach this share, entropy balancing takes the one closest to the
documents as they are: rates ``exp(multiplier * size)``, cut at the largest number
of repeats allowed. One multiplier per source solves the convex dual; Newton
steps find it from sums over the documents, and the rates are then rounded to
whole copies that keep each source's total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.llm.storage import stored
from spendgrid.operators.joins import small_side
from spendgrid.operators.limits import with_position

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
#: Newton steps stop when every source's words are this close to its target, relatively.
CLOSE = 1e-4
MAX_STEPS = 40
#: Bins of one pass of the rounding; each pass narrows the cut by this factor.
BINS = 1024

WORD = r"[^\x20\x09-\x0D]+"


def word_sizes(docs: DataFrame, *others: Column) -> DataFrame:
    """``doc_id``, ``source``, ``size``, the number of words of the text (null: 0), and ``others``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return docs.select("doc_id", "source", size.alias("size"), *others)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share all words among the sources by repeating ``weights``, in code point order, null last.

    No source gets more than ``max_repeats`` times its own words; what is above
    goes to the others by weight. Columns: ``source``, ``source_size``, ``target``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_position(totals, [F.col("source").isNull(), F.col("source")])
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", pick.alias("weight"))
    most, level = F.col("source_size") * max_repeats, 0.0
    while True:
        above = F.lit(level) * F.col("weight") > most
        r = ranked.agg(F.sum("source_size").alias("words"), F.sum(F.when(above, most)).alias("full"),
                       F.sum(F.when(~above, F.col("weight"))).alias("open")).first()
        higher = ((r["words"] or 0) - (r["full"] or 0)) / r["open"] if r["open"] else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return ranked.select("source", "source_size", F.least(F.lit(level) * F.col("weight"), most.cast("double")).alias("target"))


def _rate(max_repeats: int):
    tilted = F.exp(F.least(F.col("multiplier") * F.col("size") / F.col("mean_size"), F.lit(50.0)))
    return (F.when(F.col("target") >= F.col("source_size") * max_repeats * (1 - 1e-9), F.lit(float(max_repeats)))
            .when(F.col("target") <= 0, F.lit(0.0))
            .otherwise(F.least(tilted, F.lit(float(max_repeats)))))


def balanced_sources(sizes: DataFrame, targets: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``targets`` (with an ``id``) and each source's ``multiplier``, found by guarded Newton steps.

    Documents of equal size have equal rates, so the steps run over the counts of
    each (source, size), not over the documents.
    """
    counts = stored(
        sizes.join(small_side(targets), sizes["source"].eqNullSafe(targets["source"]))
        .where("size > 0").groupBy("id", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    means = counts.groupBy("id").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"))
    state = stored(targets.join(means, "id", "left").select(
        "id", "source", "source_size", "target", F.coalesce("mean_size", F.lit(1.0)).alias("mean_size"),
        F.lit(0.0).alias("multiplier"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"), F.lit(1.0).alias("off")), "balance")
    rate = _rate(max_repeats)
    words = F.col("n") * F.col("size") * rate
    slope = F.when(rate < max_repeats, words * F.col("size") / F.col("mean_size")).otherwise(0.0)
    for _ in range(MAX_STEPS):
        sums = counts.join(small_side(state), "id").groupBy("id").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        step = F.col("multiplier") + F.try_divide(F.col("target") - F.col("words"), F.col("slope"))
        low = F.when(F.col("words") < F.col("target"), F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("words") >= F.col("target"), F.col("multiplier")).otherwise(F.col("high"))
        inside = (step > F.col("new_low")) & (step < F.col("new_high"))
        off = F.coalesce(F.abs(F.try_divide(F.col("words"), F.col("target")) - 1), F.lit(0.0))
        state = stored(
            state.join(sums, "id", "left").withColumns({"new_low": low, "new_high": high, "now_off": off})
            .withColumn("multiplier", F.when((F.col("now_off") <= CLOSE) | F.col("words").isNull(), F.col("multiplier"))
                        .when(inside, step).otherwise((F.col("new_low") + F.col("new_high")) / 2))
            .select("id", "source", "source_size", "target", "mean_size", "multiplier",
                    F.col("new_low").alias("low"), F.col("new_high").alias("high"), F.col("now_off").alias("off")), "balance")
        if (state.agg(F.max("off")).first()[0] or 0) <= CLOSE:
            break
    return state


def _cuts(spare: DataFrame, needed: DataFrame) -> DataFrame:
    """Per ``id``, the ``cut`` below which the documents' words add up to ``needed``.

    ``spare`` has ``id``, ``place`` in [0, 1) and ``size``. Each pass adds up the words
    in bins and goes on within the bin where the sum is reached.
    """
    state = needed.select("id", F.lit(0.0).alias("cut"), F.lit(1.0).alias("width"), "needed")
    for _ in range(3):
        state = stored(state, "cuts")
        bin_width = F.col("width") / BINS
        inside = spare.join(small_side(state), "id").where(
            (F.col("place") >= F.col("cut")) & (F.col("place") < F.col("cut") + F.col("width")))
        bins = inside.groupBy("id", F.floor((F.col("place") - F.col("cut")) / bin_width).alias("bin")).agg(
            F.sum("size").alias("words"), F.max("needed").alias("needed"))
        upto = bins.withColumn("upto", F.sum("words").over(Window.partitionBy("id").orderBy("bin")))  # at most BINS rows each
        whole = upto.groupBy("id").agg(
            F.min(F.when(F.col("upto") > F.col("needed"), F.col("bin"))).alias("stop"),
            F.max(F.when(F.col("upto") <= F.col("needed"), F.col("upto"))).alias("taken"),
            F.min(F.when(F.col("upto") > F.col("needed"), F.col("words"))).alias("next"))
        state = state.join(whole, "id", "left").select(
            "id", (F.col("cut") + F.coalesce("stop", F.lit(BINS)) * bin_width).alias("cut"), bin_width.alias("width"),
            (F.col("needed") - F.coalesce("taken", F.lit(0))).alias("needed"), "next").drop("next")
    state = stored(state, "cuts")
    last = spare.join(small_side(state), "id").where(
        (F.col("place") >= F.col("cut")) & (F.col("place") < F.col("cut") + F.col("width"))).groupBy("id").agg(F.sum("size").alias("words"))
    nearer = F.col("words") < 2 * F.col("needed")  # with the last bin, the sum misses the target by less
    return state.join(last, "id", "left").select("id", (F.col("cut") + F.when(nearer, F.col("width")).otherwise(0.0)).alias("cut"))


def _placed(sizes: DataFrame, state: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """``sizes`` with each row's rate, the whole copies in it and its place in the order of further ones."""
    state = state.withColumnRenamed("source", "balanced")
    rates = sizes.join(small_side(state), F.col("source").eqNullSafe(F.col("balanced"))).select(
        "id", *sizes.columns, "source_size", "target", _rate(max_repeats).alias("rate"))
    whole = F.floor("rate")
    draw = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    order = draw / F.greatest(F.col("rate") - whole, F.lit(1e-9))  # likelier documents come first
    return rates.withColumns({"whole": whole, "place": F.when(F.col("rate") < max_repeats, order / (1 + order)).otherwise(2.0)})


def _copied(placed: DataFrame, cuts: DataFrame) -> DataFrame:
    copies = (F.col("whole") + (F.col("place") < F.coalesce("cut", F.lit(0.0))).cast("int")).cast("int")
    return placed.join(small_side(cuts), "id", "left").withColumn("copies", copies)


def _balance(docs: DataFrame, weights: Sequence[float], max_repeats: int, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The placed sizes of all documents, the balanced sources and their cuts."""
    sizes = stored(word_sizes(docs), "sizes")
    targets = stored(source_targets(sizes, weights, max_repeats).withColumn("id", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())), "targets")
    state = balanced_sources(sizes, targets, max_repeats)
    placed = stored(_placed(sizes, state, max_repeats, seed), "rates")
    needed = placed.groupBy("id").agg((F.max("target") - F.sum(F.col("whole") * F.col("size"))).alias("needed"))
    return placed, state, _cuts(placed.where("size > 0 and place < 1").select("id", "place", "size"), needed)


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixture`` says for it; rows without a ``doc_id`` or with a repeated one as well."""
    _, state, cuts = _balance(docs, weights, max_repeats, seed)
    rows = _copied(_placed(word_sizes(docs, F.struct("*").alias("row")), state, max_repeats, seed), cuts)
    return rows.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (words of its
    source in the mix), ``rate`` (before rounding) and ``copies`` (0 to ``max_repeats``).
    Null is a source of its own; a text without words has size 0 and is kept once if
    its rate allows. The same rows give the same copies on every run; repeated
    rows of a document fare alike. An empty table gives no rows.
    """
    placed, _, cuts = _balance(docs, weights, max_repeats, seed)
    return _copied(placed, cuts).select("doc_id", "source", "size", "source_size", "target", "rate", "copies")
