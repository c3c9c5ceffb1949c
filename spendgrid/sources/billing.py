"""Cleaning of raw billing export rows into the curated one-row-per-resource-day table.

Raw exports repeat rows, restate costs in later files, misroute rows into
the other cloud's folder and carry blank rows. ``clean_billing`` keeps one
typed row per (provider, resource_id, date): the one from the latest export,
then the greatest cost, then the greatest export file name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions.text import normalize_status as normalize_status_word
from spendgrid.schema import CLEAN_COLUMNS, COST, DAY_KEY, KEY, PROVIDER_EXPORT_PREFIX, RAW_BILLING_SCHEMA

# Order that decides which copy of a resource-day wins (greatest first), then
# the remaining columns in table order for copies that tie on all three.
WINNER_ORDER = ["exported_at", "cost_usd", "export_file"]
TIE_BREAK = [c for c in CLEAN_COLUMNS if c not in DAY_KEY and c not in WINNER_ORDER]
RAW_COLUMNS = [f.name for f in RAW_BILLING_SCHEMA.fields]


def provider_matches_export() -> Column:
    """The provider label is exactly the one whose export folder the row came from."""
    cond = F.lit(False)
    for provider, prefix in PROVIDER_EXPORT_PREFIX.items():
        cond = cond | ((F.col("provider") == F.lit(provider)) & F.startswith(F.col("export_file"), F.lit(prefix)))
    return F.coalesce(cond, F.lit(False))


def usable() -> Column:
    """Rows that may enter the curated table."""
    return F.col("date").isNotNull() & F.col("resource_id").isNotNull() & provider_matches_export()


def rejection_reason() -> Column:
    """First reason a raw row cannot enter the curated table, or null."""
    return (
        F.when(F.col("date").isNull(), F.lit("missing_date"))
        .when(F.col("resource_id").isNull(), F.lit("missing_resource_id"))
        .when(~provider_matches_export(), F.lit("provider_mismatch"))
    )


def typed_rows(raw: DataFrame) -> DataFrame:
    """Usable raw rows with the curated types: calendar date, mapped status, decimal cost."""
    typed = {
        "date": F.to_date(F.col("date")),
        "status": normalize_status_word(F.col("status")),
        "cost_usd": F.col("cost_usd").cast(COST),
    }
    return raw.where(usable()).withColumns({c: e for c, e in typed.items() if c in raw.columns})


def raw_in_days(start, end) -> Column:
    """Raw rows whose timestamp falls on a day in [start, end]; a plain range on the stored column,
    so it reaches the Parquet reader (row-group skipping, partition pruning)."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.date_add(F.lit(end), 1).cast("timestamp_ntz")
    return (F.col("date") >= lo) & (F.col("date") < hi)


def clean_billing(raw: DataFrame, columns: Iterable[str] | None = None, days=None) -> DataFrame:
    """One curated row per (provider, resource_id, date).

    Rows without date or resource id, or whose provider label does not match
    its export folder, are dropped. Of the copies of a key the winner has
    the greatest ``exported_at``, then ``cost_usd`` (null lowest), then
    ``export_file``; the remaining columns, in table order, break any further
    tie. The winner is thus a function of whole rows: every query sees the
    same row for a key whichever columns it carries, exact repeats collapse
    and input order does not matter.

    ``columns`` limits the carried columns (the key is always kept).
    ``days`` = (start, end) keeps only those calendar days; the date is part
    of the key, so this is the same as filtering the result, but it is
    applied at the scan.

    Plan: one shuffle by resource (see ``pick_winners``), which also serves
    what is later grouped by resource.
    """
    wanted = set(CLEAN_COLUMNS if columns is None else columns) | set(DAY_KEY)
    out_cols = [c for c in CLEAN_COLUMNS if c in wanted]
    if days is not None:
        raw = raw.where(raw_in_days(*days))
    # A winner's value in a column depends on no column later in the tie-break order.
    last = max((k for k, c in enumerate(TIE_BREAK) if c in wanted), default=-1)
    ties = TIE_BREAK[:last + 1]
    needed = {*DAY_KEY, *WINNER_ORDER, *ties}
    return pick_winners(typed_rows(raw.select(*[c for c in RAW_COLUMNS if c in needed])), ties).select(*out_cols)


def pick_winners(typed: DataFrame, ties: Sequence[str] = TIE_BREAK, key: Sequence[str] = DAY_KEY,
                 together: Sequence[str] = KEY) -> DataFrame:
    """The winning copy of every ``key`` (a resource-day) among typed curated rows.

    Rows are dealt out by ``together``, which is part of the key, before they are
    sorted. Few rows have copies, so sorting them where they are read would drop
    hardly any, and a task would hold a whole file split instead of a small
    shuffle partition. Later steps grouped by ``together`` need no shuffle.
    """
    order = [F.col(c).desc_nulls_last() for c in [*WINNER_ORDER, *ties]]
    best = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return typed.repartition(*together).withColumn("_rank", best).where(F.col("_rank") == 1).drop("_rank")


def quarantine_billing_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot enter the curated table, each with its reason.

    Rows that merely lose to a later copy of their key are not listed; a
    rejected row that occurs twice is listed twice.
    """
    return (
        raw.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("resource_id", "provider", "date", "export_file", "exported_at", "reason")
    )


def normalize_status(raw: DataFrame) -> DataFrame:
    """Raw rows with a key, their raw status word and its running/stopped meaning."""
    return raw.where(F.col("resource_id").isNotNull() & F.col("date").isNotNull()).select(
        "resource_id", "date", "export_file",
        F.col("status").alias("status_raw"),
        normalize_status_word(F.col("status")).alias("status"),
    )
