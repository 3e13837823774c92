"""The risk that an active user stays away for the coming week."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.plans.workspace import checkpointed

LOOKBACK_DAYS, AHEAD_DAYS = 28, 7
FEATURES = ("days_away", "active_week_1", "active_week_2", "active_earlier")


@dataclass(frozen=True)
class ChurnError:
    """The model's error on users that it did not learn from.

    ``ranked_right`` is the share of pairs of one lost and one kept user in which the
    lost one scores higher. ``squared_error`` compares with ``constant_error``, that
    of giving every user the share that was lost.
    """

    users: int
    ranked_right: float
    squared_error: float
    constant_error: float


def _days_before(at: dt.datetime) -> Column:
    """Whole days from an event to ``at``: 0 for the last 24 hours before it, negative from ``at`` on."""
    return F.floor((F.lit(int(at.timestamp()) * 1_000_000) - 1 - F.unix_micros("event_ts")) / F.lit(86_400_000_000)).cast("int")


def user_habits(active_days: DataFrame, skip: int = 0) -> DataFrame:
    """:data:`FEATURES` of each user with an active day among the 28 that end ``skip`` days ago, and ``lost``.

    ``active_days`` has one row per user and day (``ago``, counted backwards from 0).
    ``lost`` is 1 when the user has no event in the seven days that follow; it means
    something only where ``skip`` is at least 7.
    """
    ago = F.col("ago") - skip
    inside = ago.between(0, LOOKBACK_DAYS - 1)
    users = active_days.where(ago.between(-AHEAD_DAYS, LOOKBACK_DAYS - 1)).groupBy("user_id").agg(
        F.min(F.when(inside, ago)).alias("last"),
        F.count_if(ago.between(0, 6)).cast("double").alias("active_week_1"),
        F.count_if(ago.between(7, 13)).cast("double").alias("active_week_2"),
        F.log1p(F.count_if(ago.between(14, LOOKBACK_DAYS - 1))).alias("active_earlier"),
        (F.count_if(ago < 0) == 0).cast("double").alias("lost"),
    )
    return users.where("last IS NOT NULL").withColumn("days_away", F.log1p("last"))


def _measure(model: Model, rows: DataFrame) -> ChurnError:
    scored = model.transform(rows).withColumn("p", vector_to_array("probability")[1])
    sums = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("lost").alias("share"), F.avg(F.pow(F.col("p") - F.col("lost"), 2)).alias("error")).first()
    if not sums["n"]:
        return ChurnError(0, 0.5, 0.0, 0.0)
    ranked = BinaryClassificationEvaluator(labelCol="lost", numBins=0).evaluate(scored) if 0 < sums["share"] < 1 else 0.5
    return ChurnError(sums["n"], ranked, sums["error"], sums["share"] * (1 - sums["share"]))


def churn_scores(events: DataFrame, at: dt.datetime) -> tuple[DataFrame, ChurnError]:
    """``user_id, churn_probability`` of users active in the 28 days before ``at``, and the measured error.

    The model learns from the same users' past: their habits up to a week before
    ``at``, and whether they came back in that week. Events from ``at`` on are never
    read. A fifth of the users, chosen by a hash of their id, is kept out of the
    learning and gives the error. Where the past week holds only lost or only kept
    users, or none, every score is the smoothed share of lost ones.
    """
    days = events.select("user_id", _days_before(at).alias("ago")).where(F.col("ago").between(0, LOOKBACK_DAYS + AHEAD_DAYS - 1))
    active = checkpointed(days.distinct())
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    past = vectors.transform(user_habits(active, AHEAD_DAYS)).select("user_id", "features", "lost")
    current = vectors.transform(user_habits(active)).select("user_id", "features")
    held_out = F.pmod(F.crc32(F.col("user_id").cast("string").cast("binary")), F.lit(5)) == 0

    learned = past.where(~held_out)
    seen = learned.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("lost"), F.lit(0.0)).alias("lost")).first()
    if not 0 < seen["lost"] < seen["n"]:
        share = (seen["lost"] + 1) / (seen["n"] + 2)
        error = past.where(held_out).agg(F.count(F.lit(1)), F.avg(F.pow(F.col("lost") - share, 2)), F.avg("lost")).first()
        lost = error[2] or 0.0
        return current.select("user_id", F.lit(share).alias("churn_probability")), ChurnError(error[0], 0.5, error[1] or 0.0, lost * (1 - lost))
    model = LogisticRegression(labelCol="lost", regParam=0.001, maxIter=50).fit(learned)
    scores = model.transform(current).select("user_id", vector_to_array("probability")[1].alias("churn_probability"))
    return scores, _measure(model, past.where(held_out))
