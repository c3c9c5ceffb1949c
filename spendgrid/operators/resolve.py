"""Resolution of loose service and instance-type names to catalog entries, and request validation.

A lookup key is the raw text with surrounding white space removed, in lower
case. The first hit wins: an exact catalog name, a synonym, an ambiguous
concept word (every entry of that concept, AWS before Azure), then the best
fuzzy name or synonym scoring at least 0.75.

Catalogs are tiny, fixed tables: they are turned into one alias table (one
row per key) and broadcast after a size check. Only distinct keys that no
alias matches go through the Python fuzzy scorer, and their answers are
joined back, so the scorer's work grows with the number of distinct
misspellings, not with the number of rows. Rows of one common misspelling are
dealt over several tasks for that join, and rows that need no answer over all.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions.fuzzy import fuzzy_best
from spendgrid.functions.text import is_blank, lookup_key, option_label
from spendgrid.operators.joins import BROADCAST_MAX_ROWS

FUZZY_CUTOFF = 0.75


# Names that one key is compared with in one go; a larger catalog is split into more lists.
TARGETS_AT_ONCE = 1000
# Tasks that the rows of one misspelling are dealt over.
KEY_PARTS = 32


@dataclass(frozen=True)
class Catalog:
    """A catalog as (name, provider, group, synonyms) plus its ambiguous group words."""

    entries: DataFrame   # name, provider, grp, synonyms
    terms: DataFrame     # term, grp

    @classmethod
    def services(cls, service_catalog: DataFrame, concept_terms: DataFrame) -> "Catalog":
        return cls(
            service_catalog.select(F.col("service_name").alias("name"), "provider",
                                   F.col("concept").alias("grp"), "synonyms"),
            concept_terms.where(F.col("kind") == "service").select("term", F.col("concept").alias("grp")),
        )

    @classmethod
    def instance_types(cls, instance_catalog: DataFrame, concept_terms: DataFrame) -> "Catalog":
        return cls(
            instance_catalog.select(F.col("type_name").alias("name"), "provider",
                                    F.col("tier").alias("grp"), "synonyms"),
            concept_terms.where(F.col("kind") == "instance_type").select("term", F.col("concept").alias("grp")),
        )

    @cached_property
    def lookup_rows(self) -> int:
        """Upper bound on alias and fuzzy-target rows (names + synonyms + words), from one small job."""
        per_entry = self.entries.select((F.lit(1) + F.size("synonyms")).alias("n"))
        per_term = self.terms.select(F.lit(1).alias("n"))
        return per_entry.unionByName(per_term).agg(F.sum("n")).first()[0] or 0

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast a table derived from this catalog when the catalog's bound allows it."""
        return F.broadcast(df) if self.lookup_rows <= BROADCAST_MAX_ROWS else df

    def fuzzy_shards(self) -> tuple[DataFrame, int]:
        """The fuzzy targets in lists of about TARGETS_AT_ONCE (``shard``, ``targets``), and how many lists."""
        shards = 1 + self.lookup_rows // TARGETS_AT_ONCE
        shard = F.pmod(F.xxhash64("target"), F.lit(shards)).cast("int").alias("shard")
        return self.fuzzy_targets().groupBy(shard).agg(F.collect_list("target").alias("targets")), shards

    def aliases(self) -> DataFrame:
        """One row per lookup key with its best tier's confidence, group and candidates."""
        e = self.entries
        one = [F.array("name").alias("candidates"), F.array("provider").alias("candidate_providers")]
        exact = e.select(F.lower("name").alias("alias"), F.lit(1).alias("tier"), F.lit("exact").alias("confidence"),
                         "grp", *one)
        syn = e.select(F.explode("synonyms").alias("alias"), "name", "provider", "grp").select(
            F.lower("alias").alias("alias"), F.lit(2).alias("tier"), F.lit("synonym").alias("confidence"), "grp", *one)
        members = e.groupBy("grp").agg(F.sort_array(F.collect_list(F.struct("provider", "name"))).alias("m"))
        words = self.terms.join(members, "grp", "left").select(
            F.lower("term").alias("alias"), F.lit(3).alias("tier"), F.lit("synonym").alias("confidence"), "grp",
            F.coalesce(F.transform("m", lambda x: x["name"]), F.array().cast("array<string>")).alias("candidates"),
            F.coalesce(F.transform("m", lambda x: x["provider"]), F.array().cast("array<string>")).alias("candidate_providers"),
        )
        hits = exact.unionByName(syn).unionByName(words)
        best = hits.groupBy("alias").agg(F.min(F.struct("tier", "confidence", "grp", "candidates",
                                                        "candidate_providers")).alias("b"))
        return best.select("alias", "b.confidence", "b.grp", "b.candidates", "b.candidate_providers")

    def fuzzy_targets(self) -> DataFrame:
        """Lower-cased names and synonyms (never group words), each with the entry it points to."""
        e = self.entries
        names = e.select(F.lower("name").alias("target"), "name", "provider", "grp")
        syns = e.select(F.explode("synonyms").alias("target"), "name", "provider", "grp").select(
            F.lower("target").alias("target"), "name", "provider", "grp")
        both = names.unionByName(syns)
        return both.groupBy("target").agg(F.min(F.struct("name", "provider", "grp")).alias("e")).select(
            "target", "e.name", "e.provider", "e.grp")


def fuzzy_match(keys: DataFrame, catalog: Catalog) -> DataFrame:
    """Best fuzzy target of each distinct key: key, best, score, and the entry when score >= 0.75.

    ``keys`` has one column ``key``; it is deduplicated before scoring.
    """
    distinct = keys.select("key").distinct()
    lists, shards = catalog.fuzzy_shards()
    asked = distinct.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    scored = (
        asked.join(catalog.small(lists), "shard", "left").select("key", fuzzy_best(F.col("key"), F.col("targets")).alias("m"))
        .groupBy("key").agg(F.max(F.struct("m.score", "m.best")).alias("m"))
        .select("key", F.col("m.best").alias("best"), F.col("m.score").alias("score"))
    )
    targets = catalog.small(catalog.fuzzy_targets())
    return scored.join(targets, scored["best"] == targets["target"], "left").select(
        "key", "best", "score",
        *[F.when(F.col("score") >= FUZZY_CUTOFF, F.col(c)).alias(f"fuzzy_{c}") for c in ("name", "provider", "grp")])


def _with_fuzzy(rows: DataFrame, matches: DataFrame, missed: Column) -> DataFrame:
    """``rows`` with the fuzzy match of ``_key`` where ``missed`` holds, without gathering equal keys in one task."""
    place = F.xxhash64(*rows.columns)
    dealt = rows.withColumns({
        "_missed": F.when(missed, F.col("_key")),
        "_part": F.when(missed, F.pmod(place, F.lit(KEY_PARTS).cast("bigint"))).otherwise(place),
    })
    parts = F.sequence(F.lit(0).cast("bigint"), F.lit(KEY_PARTS - 1).cast("bigint"))
    answers = matches.select(F.col("key").alias("_missed"), "fuzzy_name", "fuzzy_provider", "fuzzy_grp",
                             F.explode(parts).alias("_part"))
    return dealt.join(answers, ["_missed", "_part"], "left").drop("_missed", "_part")


def resolve(df: DataFrame, raw: str, catalog: Catalog, fuzzy: bool = True) -> DataFrame:
    """Add resolution columns for the text column ``raw``; one output row per input row.

    Adds matched, confidence, grp, candidates and candidate_providers.
    """
    keyed = df.withColumn("_key", lookup_key(F.col(raw)))
    aliases = catalog.small(catalog.aliases())
    hit = keyed.join(aliases, keyed["_key"] == aliases["alias"], "left").drop("alias")
    blank = is_blank(F.col(raw))
    if fuzzy:
        missed = F.col("confidence").isNull() & ~blank
        misses = hit.where(missed).select(F.col("_key").alias("key"))
        matches = fuzzy_match(misses, catalog).where(F.col("fuzzy_name").isNotNull())
        hit = _with_fuzzy(hit, matches, missed)
        use_fuzzy = F.col("confidence").isNull() & F.col("fuzzy_name").isNotNull()
        hit = hit.withColumns({
            "confidence": F.when(use_fuzzy, F.lit("fuzzy")).otherwise(F.col("confidence")),
            "grp": F.when(use_fuzzy, F.col("fuzzy_grp")).otherwise(F.col("grp")),
            "candidates": F.when(use_fuzzy, F.array("fuzzy_name")).otherwise(F.col("candidates")),
            "candidate_providers": F.when(use_fuzzy, F.array("fuzzy_provider")).otherwise(F.col("candidate_providers")),
        }).drop("fuzzy_name", "fuzzy_provider", "fuzzy_grp")
    none = F.array().cast("array<string>")
    matched = F.col("confidence").isNotNull() & ~blank
    return hit.withColumns({
        "matched": matched,
        "confidence": F.when(matched, F.col("confidence")),
        "grp": F.when(matched, F.col("grp")),
        "candidates": F.when(matched, F.col("candidates")).otherwise(none),
        "candidate_providers": F.when(matched, F.col("candidate_providers")).otherwise(none),
    }).drop("_key")


def pick_for_provider(candidates: Column, providers: Column, provider: Column) -> Column:
    """The candidate whose provider equals ``provider`` exactly, or null."""
    pairs = F.arrays_zip(candidates.alias("c"), providers.alias("p"))
    return F.try_element_at(F.filter(pairs, lambda x: x["p"] == provider), F.lit(1))["c"]


def options(candidates: Column, providers: Column) -> Column:
    """One choice label per candidate, in candidate order."""
    pairs = F.arrays_zip(candidates.alias("c"), providers.alias("p"))
    return F.transform(pairs, lambda x: option_label(x["p"], x["c"]))


def empty() -> Column:
    """An empty list of strings."""
    return F.array().cast("array<string>")


def settle(df: DataFrame, raw: str, known: Column, prefix: str) -> DataFrame:
    """Settle a resolved name against a known provider, or let its candidates settle the provider.

    Expects the columns added by ``resolve``. Adds ``<prefix>_outcome``
    (resolved, unmatched, mismatch or clarification_needed), ``<prefix>_provider``,
    ``<prefix>_name`` and ``<prefix>_options``.
    """
    cands, provs = F.col("candidates"), F.col("candidate_providers")
    chosen = pick_for_provider(cands, provs, known)
    n = F.size(cands)
    outcome = (
        F.when(~F.col("matched"), F.lit("unmatched"))
        .when(known.isNotNull(), F.when(chosen.isNotNull(), F.lit("resolved")).otherwise(F.lit("mismatch")))
        .when(n == 1, F.lit("resolved"))
        .when(n > 1, F.lit("clarification_needed"))
        .otherwise(F.lit("unmatched"))
    )
    name = F.when(known.isNotNull(), chosen).otherwise(F.when(n == 1, F.try_element_at(cands, F.lit(1))))
    provider = F.when(known.isNotNull(), known).otherwise(F.when(n == 1, F.try_element_at(provs, F.lit(1))))
    out = df.withColumn(f"{prefix}_outcome", outcome)
    resolved = F.col(f"{prefix}_outcome") == "resolved"
    return out.withColumns({
        f"{prefix}_provider": provider,
        f"{prefix}_name": F.when(resolved, name),
        f"{prefix}_options": F.when(F.col(f"{prefix}_outcome") == "clarification_needed", options(cands, provs)).otherwise(empty()),
    })
