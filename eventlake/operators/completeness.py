"""Finding data that never arrived, and figures that changed after they were first reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.contract import V1, Contract
from eventlake.functions.timefmt import utc_date
from eventlake.operators.clean import SURVIVOR_ORDER, is_valid, standardize, with_event_date

USUAL_DAYS = 7


def missing_data_report(events: DataFrame) -> DataFrame:
    """Each day's events per platform and event name beside their usual number.

    ``usual_events`` is the median over the seven calendar days before, where a day
    without such events counts as 0; ``share`` is NULL when it is 0. Covered are the
    days from the eighth day of the table to its last. A platform that falls
    silent keeps its rows, with 0 events, for as long as its usual number is above 0.
    """
    counts = events.groupBy("event_date", "platform", "event_name").agg(F.count(F.lit(1)).alias("n"))
    # From here on there are only a few rows per day.
    whole = Window.partitionBy()
    span = counts.withColumns({"first_day": F.min("event_date").over(whole), "last_day": F.max("event_date").over(whole)})
    # Each count takes part in its own day and in the seven that follow.
    spread = span.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(USUAL_DAYS))))
    own, before = F.when(F.col("ago") == 0, F.col("n")), F.when(F.col("ago") > 0, F.col("n"))
    days = spread.groupBy(F.date_add("event_date", F.col("ago")).alias("event_date"), "platform", "event_name").agg(
        F.coalesce(F.max(own), F.lit(0)).alias("events"),
        F.sort_array(F.collect_list(before), asc=False).alias("before"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    # Days without events are not listed; they would stand at the end.
    usual = F.coalesce(F.get("before", F.lit(USUAL_DAYS // 2)), F.lit(0))
    covered = F.col("event_date").between(F.date_add("first_day", USUAL_DAYS), F.col("last_day"))
    return (
        days.withColumn("usual_events", usual)
        .where(covered & ((F.col("events") > 0) | (F.col("usual_events") > 0)))
        .select(
            "event_date", "platform", "event_name", "events", "usual_events",
            F.when(F.col("usual_events") > 0, F.col("events") / F.col("usual_events")).alias("share"),
        )
    )


def daily_figures_restated(raw: DataFrame, contract: Contract = V1) -> DataFrame:
    """How each day's active users and events changed with every day of arrivals.

    One row per ``event_date`` and UTC arrival day ``as_of_date`` after which ``dau`` or
    ``events`` of the clean table differ from the arrival day before. Figures can fall,
    when a later copy of an event wins and moves it to another day. Rows without
    a receipt time never arrived and are left out.

    Nothing is cleaned again for each day: every event adds one where its winning
    copy first stands and takes one off where a better copy moves it away.
    """
    valid = with_event_date(standardize(raw, contract).where(is_valid(contract) & F.col("received_at").isNotNull()))
    # Copies alike up to the user do not differ in any figure, so later tie-breakers can be left out.
    rank = F.struct(*SURVIVOR_ORDER[: SURVIVOR_ORDER.index("user_id") + 1])
    best = valid.groupBy("event_id", utc_date("received_at").alias("as_of_date")).agg(F.min(rank).alias("best"))
    arrivals = Window.partitionBy("event_id").orderBy("as_of_date")
    winners = best.withColumns(
        {
            "now": F.min("best").over(arrivals.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "before": F.min("best").over(arrivals.rowsBetween(Window.unboundedPreceding, -1)),
        }
    ).where(~F.col("now").eqNullSafe(F.col("before")))

    def change(copy: str, n: int):
        return F.struct(F.col(f"{copy}.event_date").alias("event_date"), F.col(f"{copy}.user_id").alias("user_id"), F.lit(n).cast("long").alias("n"))

    moves = winners.select("as_of_date", F.inline(F.array(change("now", 1), change("before", -1)))).where("event_date IS NOT NULL")
    per_user = moves.groupBy("event_date", "user_id", "as_of_date").agg(F.sum("n").alias("n"))
    user_days = Window.partitionBy("event_date", "user_id").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = per_user.withColumn("held", F.sum("n").over(user_days))
    came_or_left = (F.col("held") > 0).cast("int") - (F.col("held") - F.col("n") > 0).cast("int")
    days = held.groupBy("event_date", "as_of_date").agg(F.sum(came_or_left).alias("dau"), F.sum("n").alias("events"))
    so_far = Window.partitionBy("event_date").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.where("dau <> 0 OR events <> 0").select(
        "event_date", "as_of_date", F.sum("dau").over(so_far).alias("dau"), F.sum("events").over(so_far).alias("events")
    )
