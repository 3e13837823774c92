"""User reports: activity, signups, conversion, retention, profiles and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.timefmt import utc_date
from eventlake.operators.payload import payload_field_columns, with_payload_fields


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users, events and distinct sessions per UTC event day."""
    return events.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("dau"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
    )


def platform_mix_by_day(events: DataFrame) -> DataFrame:
    """Events and distinct users per day and platform."""
    return events.groupBy("event_date", "platform").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def rolling_active_users(events: DataFrame, week: int = 7, month: int = 28) -> DataFrame:
    """Daily, weekly and monthly active users on windows ending each active day.

    A user counts from an active day until the window has passed it, or until
    the user's next active day takes over. Each (user, day) therefore adds one
    on its day and takes one off at the end, and running sums over the days
    give the counts: what is shuffled last is a few rows per day, not per user.
    """
    pairs = events.select("user_id", "event_date").distinct()
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))

    def change(day, dau: int, wau: int, mau: int):
        counts = zip(("dau", "wau", "mau"), (dau, wau, mau))
        return F.struct(day.alias("event_date"), *[F.lit(n).cast("long").alias(name) for name, n in counts])

    ends = [F.least(F.date_add("event_date", days), "following") for days in (week, month)]
    changes = pairs.withColumn("following", following).select(
        F.inline(F.array(change(F.col("event_date"), 1, 1, 1), change(ends[0], 0, -1, 0), change(ends[1], 0, 0, -1)))
    )
    days = changes.groupBy("event_date").agg(*[F.sum(c).alias(c) for c in ("dau", "wau", "mau")])
    so_far = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("event_date", "dau", *[F.sum(c).over(so_far).alias(c) for c in ("wau", "mau")]).where("dau > 0")


def first_signup(events: DataFrame) -> DataFrame:
    """Each user's first signup (earliest by event_ts, then event_id) and signup count."""
    sig = with_payload_fields(events.where(F.col("event_name") == "signup"), ("method",))
    order = F.struct("event_ts", "event_id")
    first = F.min_by(F.struct("event_id", "event_ts", "platform", "method"), order)
    agg = sig.groupBy("user_id").agg(first.alias("f"), F.count(F.lit(1)).alias("signups"))
    return agg.select("user_id", "f.event_id", "f.event_ts", "f.platform", "f.method", "signups")


def signup_methods_daily(first_signups: DataFrame) -> DataFrame:
    """New users per UTC signup day and method."""
    return first_signups.groupBy(utc_date("event_ts").alias("signup_date"), "method").agg(
        F.count(F.lit(1)).alias("new_users")
    )


def signup_to_purchase_conversion(events: DataFrame, first_signups: DataFrame, days: int = 7) -> DataFrame:
    """Share of each signup cohort that purchases within ``days`` x 24 hours of signing up."""
    cohort = first_signups.select("user_id", F.col("event_ts").alias("signup_ts"), utc_date("event_ts").alias("cohort_date"))
    purchases = events.where(F.col("event_name") == "purchase").select("user_id", F.col("event_ts").alias("p_ts"))
    dt = F.unix_micros("p_ts") - F.unix_micros("signup_ts")
    converted = (
        purchases.join(cohort, "user_id")
        .where((dt >= 0) & (dt <= F.lit(days * 86400 * 1_000_000)))
        .select("user_id")
        .distinct()
        .withColumn("converted", F.lit(True))
    )
    out = cohort.join(converted, "user_id", "left").groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("signups"), F.count_if(F.col("converted")).alias("purchasers_7d")
    )
    return out.withColumn("conversion", F.col("purchasers_7d") / F.col("signups"))


def retention_by_cohort(events: DataFrame, first_signups: DataFrame, max_offset: int = 28) -> DataFrame:
    """Day-N retention (N = 0..max_offset) of users grouped by first-signup day."""
    cohort = first_signups.select("user_id", utc_date("event_ts").alias("cohort_date"))
    sizes = cohort.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = events.select("user_id", "event_date").distinct()
    off = F.datediff("event_date", "cohort_date")
    ret = (
        active.join(cohort, "user_id")
        .withColumn("day_offset", off)
        .where((F.col("day_offset") >= 0) & (F.col("day_offset") <= max_offset))
        .groupBy("cohort_date", "day_offset")
        .agg(F.count_distinct("user_id").alias("retained"))
    )
    return ret.join(sizes, "cohort_date").select(
        "cohort_date",
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_size",
        "retained",
        (F.col("retained") / F.col("cohort_size")).alias("rate"),
    )


def user_activity_profile(events: DataFrame) -> DataFrame:
    """One row per user: first/last activity, active days, sessions, events, platforms, USD revenue.

    Events are first combined per (user, day, session, platform) with plain
    hash aggregation; the distinct counts and the platform set are then taken
    over those far fewer rows.
    """
    fields = payload_field_columns()
    # The payload is parsed for purchases only; CASE WHEN evaluates lazily per row.
    usd = F.when(F.col("event_name") == "purchase", F.when(fields["currency"] == "USD", fields["amount"]))
    parts = events.groupBy("user_id", "event_date", "session_id", "platform").agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.sum(usd).alias("usd"),
    )
    return parts.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("events").cast("long").alias("events"),
        F.array_sort(F.collect_set("platform")).alias("platforms"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("revenue_usd"),
    )


def user_first_purchase(events: DataFrame, first_signups: DataFrame) -> DataFrame:
    """Each buyer's first purchase and the seconds since the first signup (NULL without one)."""
    p = with_payload_fields(events.where(F.col("event_name") == "purchase"), ("plan", "amount", "currency"))
    order = F.struct("event_ts", "event_id")
    first = p.groupBy("user_id").agg(
        F.min_by(F.struct("event_id", "event_ts", "plan", "amount", "currency"), order).alias("f")
    ).select("user_id", "f.*")
    sig = first_signups.select("user_id", F.col("event_ts").alias("signup_ts"))
    return first.join(sig, "user_id", "left").select(
        "user_id",
        "event_id",
        "event_ts",
        "plan",
        "amount",
        "currency",
        (F.unix_seconds("event_ts") - F.unix_seconds("signup_ts")).alias("seconds_from_signup"),
    )


def top_users_by_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most events (ties by user_id) and their share of all events.

    The ranking is a distributed top-k (each task keeps its best ``k``); the
    total is a scalar subquery summing the same per-user counts, so no stage
    gathers all users in one task and the input is aggregated once.
    """
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = per_user.select(F.sum("events")).scalar()
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        "events",
        (F.col("events") / total).alias("share"),
    )


def weekly_retention_by_cohort(events: DataFrame, first_signups: DataFrame) -> DataFrame:
    """Week-N retention (N = 0, 1, ...) by the ISO week (Monday) of the first signup.

    A user counts as retained in week N when any event falls 7N..7N+6 days
    after the cohort week's Monday. Works on distinct (user, day) pairs.
    """
    cohort = first_signups.select(
        "user_id", F.to_date(F.date_trunc("week", utc_date("event_ts").cast("timestamp_ntz"))).alias("cohort_week")
    )
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = events.select("user_id", "event_date").distinct()
    week = F.floor(F.datediff("event_date", "cohort_week") / F.lit(7)).cast("int")
    ret = (
        active.join(cohort, "user_id")
        .withColumn("week_offset", week)
        .where(F.col("week_offset") >= 0)
        .groupBy("cohort_week", "week_offset")
        .agg(F.count_distinct("user_id").alias("retained"))
    )
    return ret.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "retained", (F.col("retained") / F.col("cohort_size")).alias("rate")
    )


def weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """Each ISO week's active users split into new, retained and resurrected, and its churn.

    Works on distinct (user, week) pairs. A user who skips the next week is
    counted there as churned, so only per-week sums are left to combine. Weeks
    without events between the first and the last are filled in.
    """
    week = F.date_sub("event_date", F.weekday("event_date"))
    by_week = Window.partitionBy("user_id").orderBy("week_start")
    active = events.select("user_id", week.alias("week_start")).distinct().withColumns(
        {
            "since_last": F.datediff("week_start", F.lag("week_start").over(by_week)),
            "until_next": F.datediff(F.lead("week_start").over(by_week), "week_start"),
        }
    )
    leaves = F.coalesce(F.col("until_next") > 7, F.lit(True))
    sums = active.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("since_last").isNull()).alias("new_users"),
        F.count_if(F.col("since_last") == 7).alias("retained_users"),
        F.count_if(F.col("since_last") > 7).alias("resurrected_users"),
        F.count_if(leaves).alias("churned_users"),
    )
    counts = ("active_users", "new_users", "retained_users", "resurrected_users")
    # Each week gives its own counts and, one week later, the users it lost.
    own = F.struct("week_start", *counts, F.lit(0).cast("long").alias("churned_users"))
    lost = F.struct(
        F.date_add("week_start", 7).alias("week_start"), *[F.lit(0).cast("long").alias(c) for c in counts], "churned_users"
    )
    names = (*counts, "churned_users")
    weeks = sums.select(F.inline(F.array(own, lost))).groupBy("week_start").agg(*[F.sum(c).alias(c) for c in names])
    # One row per week is left. The latest holds only the losses of the last active week.
    following = F.lead("week_start").over(Window.orderBy("week_start"))
    filled = weeks.withColumn("following", following).where("following IS NOT NULL").select(
        F.explode(F.expr("sequence(week_start, date_sub(following, 7), interval 7 days)")).alias("week"), "week_start", *names
    )
    own_week = F.col("week") == F.col("week_start")
    return filled.select(F.col("week").alias("week_start"), *[F.when(own_week, F.col(c)).otherwise(0).alias(c) for c in names])
