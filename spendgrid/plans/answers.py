"""Answers to logged cost questions: the names are checked, then the cost trend they ask for is looked up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.operators.costs import trend_headlines
from spendgrid.operators.joins import small_side
from spendgrid.plans.common import Billing
from spendgrid.plans.names import request_checks, verdicts
from spendgrid.schema import PROVIDER_EXPORT_PREFIX
from spendgrid.session import ensure_checkpoint_dir

ASKED = ["provider", "service", "instance_type"]


def answered(checked: DataFrame, headlines: DataFrame) -> DataFrame:
    """Requests with a verdict, each joined to the headline of the trend it asks for.

    ``outcome`` is why there is no answer: the verdict if it isn't ``accepted``, ``unknown_provider`` for a
    cloud without billing exports, ``no_data`` (amounts 0) if no billing row matches; null for an answer.
    """
    known = F.col("provider").isNull() | F.col("provider").isin(*PROVIDER_EXPORT_PREFIX)
    refused = F.when(F.col("verdict") != "accepted", F.col("verdict")).when(~known, F.lit("unknown_provider"))
    r, h = checked.withColumn("refused", refused).alias("r"), small_side(headlines).alias("h")
    same = F.col("r.refused").isNull()
    for c in ASKED:
        same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"h.{c}")) & (F.col(f"r.{c}").isNull() == F.col(f"h.open_{c}"))
    found = F.col("h.total_usd").isNotNull()
    zero = F.when(F.col("r.refused").isNull(), F.lit(0))
    return r.join(h, same, "left").select(
        "r.request_id", F.when(~found, F.coalesce("r.refused", F.lit("no_data"))).alias("outcome"), *[f"r.{c}" for c in ASKED], "r.options",
        F.coalesce("h.total_usd", zero).cast("decimal(28,2)").alias("total_usd"),
        F.coalesce("h.avg_daily_usd", zero).cast("decimal(28,2)").alias("avg_daily_usd"),
        F.coalesce("h.pct_change", zero).cast("double").alias("pct_change"))


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged cost question with the headline of its trend over the last 30 days of data, or why there is none.

    All trends come from one pass over the billing rows of the window, however many questions there are.
    """
    ensure_checkpoint_dir(spark)
    b = Billing(spark, data_dir)
    window = b.bounds.trend_window()
    headlines = trend_headlines(b.clean("service", "instance_type", "cost_usd", days=window), ASKED)
    return answered(verdicts(request_checks(b)), headlines.checkpoint())
