"""URL filter: rules first, then a character language-model ratio.

Hosts and paths that the rules accept and reject train two character models of
variable order. A URL that no rule fits gets the mean difference of their log
likelihoods per character, and a cut calibrated on URLs held back from training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.llm.storage import stored

#: (host, path, verdict): a rule fits the host and its subdomains where the path begins alike.
Rule = tuple[str, str, str]

#: Characters that the models look back, at most.
ORDER = 4
#: One in so many judged URLs calibrates the cut instead of training.
HELD_BACK = 5
_START, _END = "\x02", "\x03"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """After the first "://" up to "/", "?", "#" or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """After the host up to "?", "#" or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _longest_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for where, begin, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == where) | F.endswith("host", F.lit(f".{where}"))) & F.startswith("path", F.lit(begin))
        name, verdict = F.when(fits, where + begin).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def _grams(df: DataFrame) -> DataFrame:
    """One row for each character of host and path and one for the end, with the characters before it."""
    padded = F.concat(F.lit(_START * ORDER), "host", "path", F.lit(_END))
    places = F.sequence(F.lit(1), F.length(padded) - ORDER)
    return df.select("*", F.explode(F.transform(places, lambda k: F.substr(padded, k, F.lit(ORDER + 1)))).alias("gram"))


def _ratios(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """Difference of the log likelihoods of each asked gram's last character after the others.

    From no context to the longest, each order's counts are smoothed by the order below
    (Witten-Bell): a context weighs as much as it has been seen, less what was new after it.
    """
    out = asked.select("gram", F.lit(1 / 256).alias("p_allow"), F.lit(1 / 256).alias("p_block"))
    for k in range(ORDER + 1):
        seen = counts.groupBy(F.right("gram", F.lit(k + 1)).alias("own")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = F.substr("own", F.lit(1), F.lit(k))
        after = seen.groupBy(context.alias("context")).agg(*[
            f(kind).alias(f"{name}_{kind}") for kind in ("allow", "block") for name, f in (("n", F.sum), ("new", lambda c: F.count_if(F.col(c) > 0)))])
        out = out.withColumns({"own": F.right("gram", F.lit(k + 1)), "context": F.substr(F.right("gram", F.lit(k + 1)), F.lit(1), F.lit(k))})
        out = out.join(seen, "own", "left").join(after, "context", "left")
        smoothed = {kind: F.when(F.col(f"n_{kind}") > 0, (F.coalesce(kind, F.lit(0)) + F.col(f"new_{kind}") * F.col(f"p_{kind}"))
                                 / (F.col(f"n_{kind}") + F.col(f"new_{kind}"))).otherwise(F.col(f"p_{kind}")) for kind in ("allow", "block")}
        out = out.select("gram", *[p.alias(f"p_{kind}") for kind, p in smoothed.items()])
    return out.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def _cut(scored: DataFrame) -> float:
    """The mean ratio that best parts accepted from rejected URLs, both counting alike; 0 without both."""
    bins = scored.groupBy(F.round("ratio", 2).alias("bin")).agg(
        F.count_if(F.col("judged") == "allow").alias("allow"), F.count_if(F.col("judged") == "block").alias("block"))
    order, every = Window.orderBy("bin"), Window.partitionBy()  # hundreds of bins at most
    right = (F.sum("block").over(order) / F.sum("block").over(every)) - (F.sum("allow").over(order) / F.sum("allow").over(every))
    between = (F.col("bin") + F.coalesce(F.lead("bin").over(order), F.col("bin"))) / 2  # the middle of the gap after the bin
    best = bins.withColumns({"right": F.when((F.sum("block").over(every) > 0) & (F.sum("allow").over(every) > 0), right), "cut": between})
    found = best.where("right is not null").agg(F.max_by("cut", F.struct("right", "bin"))).first()[0]
    return 0.0 if found is None else found


def judge(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` (``page_id``, ``url``) with ``host``, ``path``, ``rule``, ``ratio`` and ``verdict``.

    The longest rule that fits decides; ``ratio`` is null then. Other URLs are allowed
    if their mean log-likelihood ratio is above the cut. A null URL, or one without
    "://", has an empty host and path and is judged as an empty address. Repeated
    addresses train the models once. Without accepted or rejected addresses the
    models say nothing and the verdict is "allow".
    """
    parsed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule, says = _longest_rule(rules)
    parsed = stored(parsed.withColumns({"rule": rule, "judged": says}), "urls")
    addresses = parsed.groupBy("host", "path").agg(F.first("judged").alias("judged"))
    held_back = F.pmod(F.xxhash64("host", "path"), F.lit(HELD_BACK)) == 0
    counts = stored(_grams(addresses.where(F.col("judged").isNotNull() & ~held_back)).groupBy("gram").agg(
        F.count_if(F.col("judged") == "allow").alias("allow"), F.count_if(F.col("judged") == "block").alias("block")), "grams")
    asked = stored(_grams(addresses.where(F.col("judged").isNull() | held_back)), "asked")
    ratios = stored(_ratios(counts, asked.select("gram").distinct()), "ratios")
    scored = stored(asked.join(ratios, "gram").groupBy("host", "path").agg(F.first("judged").alias("judged"), F.avg("ratio").alias("ratio")), "scored")
    cut = _cut(scored.where("judged is not null"))
    one_sided = counts.agg(F.sum("allow") > 0, F.sum("block") > 0).first()
    passes = F.col("ratio") > cut if all(one_sided) else F.lit(True)
    open_ones = scored.where("judged is null").select("host", "path", "ratio")
    return parsed.join(open_ones, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("judged", F.when(passes, "allow").otherwise("block")).alias("verdict"), "ratio")
