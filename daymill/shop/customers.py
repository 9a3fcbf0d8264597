"""Customer analytics: cohort retention and RFM (recency, frequency, monetary value) scoring."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymill.operators.ranking import quantile_cuts
from daymill.shop.events import is_purchase, with_event_date
from daymill.workspace import checkpoint


def _filter_identified_events(events: DataFrame) -> DataFrame:
    return with_event_date(events).filter(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention for each cohort of users first seen in the same week.

    Weeks start on Monday. Events are pre-aggregated to one row per user and week, so bots do not become hot keys.
    """
    user_weeks = (
        _filter_identified_events(events)
        .groupBy("user_id", F.trunc("event_date", "week").alias("week"))
        .agg(F.max(is_purchase()).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    cohort_weeks = user_weeks.groupBy(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
    )
    # All of a cohort's users are active in its first week, so the maximum is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        cohort_weeks.agg(
            F.count("*").alias("active_users"), F.count_if("bought").alias("buyers")
        )
        .select(
            "cohort_week",
            "week_no",
            cohort_users.alias("cohort_users"),
            "active_users",
            "buyers",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def value_scores(events: DataFrame, grades: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``grades`` on recency, frequency and spend.

    Scores bucket the fraction of buyers ranked strictly lower into equal-width bins, so ties get the same score.
    Only the quantile boundaries are computed, which avoids sorting or reshuffling the buyer rows.
    """
    spend = F.zeroifnull(F.sum(F.col("price").cast("decimal(26, 2)")))
    buyers = checkpoint(
        _filter_identified_events(events.filter(is_purchase()))
        .groupBy("user_id")
        .agg(
            F.unix_date(F.max("event_date")).alias("last_day"),
            F.count("*").alias("purchases"),
            spend.alias("spend"),
        )
    )
    boundaries = quantile_cuts(buyers, ["last_day", "purchases", "spend"], grades)

    def score_metric(metric: str) -> Column:
        return sum(
            (
                (F.col(metric) > boundary).cast("int")
                for boundary in boundaries[metric][:-1]
            ),
            F.lit(1),
        )

    return buyers.select(
        "user_id",
        (int(max(boundaries["last_day"], default=0)) - F.col("last_day")).alias(
            "recency_days"
        ),
        "purchases",
        F.col("spend").cast("double"),
        score_metric("last_day").alias("recency_score"),
        score_metric("purchases").alias("frequency_score"),
        score_metric("spend").alias("spend_score"),
    )
