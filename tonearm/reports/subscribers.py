"""Subscription metrics over time, derived from the user dimension's history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.times import month_start
from tonearm.operators.timeline import Timeline
from tonearm.operators.versions import START_DATE
from tonearm.star import PLAYS, USERS, Star


def plan_transitions(star: Star) -> DataFrame:
    """Count plan changes and distinct users by month, previous plan and new plan."""
    versions = star.versions(USERS, "subscription_type")
    # Wrap the plan in a struct to distinguish a null plan from a missing previous version.
    plan = F.struct("subscription_type")
    lagged = (
        Timeline.of(versions, [USERS.key], [START_DATE])
        .with_previous("before", plan)
        .rows()
    )
    return (
        lagged.filter(F.col("before") != plan)
        .groupBy(
            month_start(F.col(START_DATE)).alias("month_start"),
            F.col("before.subscription_type").alias("from_plan"),
            F.col("subscription_type").alias("to_plan"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def monthly_subscribers(star: Star) -> DataFrame:
    """Count users per country and plan at the end of every month in which any account changed.

    To avoid cross joining users with months, each change counts as -1 for the old group and +1 for
    the new one. Running sums of these deltas give the group sizes. Each window partition holds at
    most one row per month.
    """
    group_cols = ["country", "subscription_type"]
    versions = star.versions(USERS, *group_cols).withColumn(
        "since", month_start(F.col(START_DATE))
    )
    month_end_states = versions.groupBy("user_id", "since").agg(
        F.max_by(F.struct(*group_cols), START_DATE).alias("joined")
    )
    deltas = (
        month_end_states.withColumn(
            "left", F.lag("joined").over(Window.partitionBy("user_id").orderBy("since"))
        )
        .withColumn("is_new", F.col("left").isNull())
        .unpivot(["since", "is_new"], ["joined", "left"], "move", "group")
        .filter(F.col("group").isNotNull())
        .groupBy("since", *(F.col("group")[name].alias(name) for name in group_cols))
        .agg(
            F.sum(F.when(F.col("move") == "joined", 1).otherwise(-1)).alias("net"),
            F.count_if("is_new").alias("new_users"),
        )
    )
    group_window = Window.partitionBy(*group_cols).orderBy("since")
    group_sizes = deltas.withColumns(
        {
            "users": F.sum("net").over(group_window),
            "until": F.lead("since").over(group_window),
        }
    )
    reported_months = versions.agg(F.collect_set("since")).scalar()
    since, until = F.col("since"), F.col("until")
    covered_months = F.filter(
        "months", lambda month: (month >= since) & (until.isNull() | (month < until))
    )
    new_users = F.when(F.col("month_start") == since, F.col("new_users")).otherwise(0)
    return (
        group_sizes.filter(F.col("users") > 0)
        .withColumn("months", reported_months)
        .withColumn("month_start", F.explode(covered_months))
        .select("month_start", *group_cols, "users", new_users.alias("new_users"))
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly listener retention for cohorts of users first seen in the same month."""
    cohort_month = month_start(F.min(USERS.sequence)).alias("cohort_month")
    user_cohorts = star.changes(USERS).groupBy(USERS.key).agg(cohort_month)
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users")
    )
    plays = star.current(PLAYS, PLAYS.sequence, USERS.key)
    # Deduplicate to one row per user and month so that highly active users do not skew the join.
    active_months = plays.select(
        USERS.key, month_start(F.col(PLAYS.sequence)).alias("month")
    ).distinct()
    return (
        active_months.join(user_cohorts, USERS.key)
        .withColumn("month_no", F.months_between("month", "cohort_month").cast("int"))
        .filter("month_no >= 0")
        .groupBy("cohort_month", "month_no")
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "month_no", "cohort_users", "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )
