"""Hourly demand forecasting per top-level category, based on the preceding weeks.

A forecast is the product of the shop's predicted daily total, the category's share of that total, and the hour's
share of the category's daily demand. Each factor is estimated from far more events than any single hour contains,
which is why it outperforms a seasonal naive forecast that repeats the previous week.
"""

from datetime import date, datetime, time, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.functions.times import add_hours, hour_start, timestamp_ntz_literal
from daymill.operators.joins import null_safe_join
from daymill.shop.events import before, category_level
from daymill.workspace import checkpoint

HALF_LIFE_DAYS = 42

# Smoothing strength: above this many events, a category's hourly profile outweighs the shop-wide prior.
PATTERN_PRIOR_EVENTS = 20_000

# Both are on the scale of log daily totals. The first is the prior scale of a weekday effect, or of the trend over
# one half-life. The second is the lower bound on the noise estimate.
_TYPICAL_EFFECT, _LEAST_NOISE = 0.15, 0.002
# A day whose residual is this many standard deviations gets half weight.
_HALF_WEIGHT_SIGMAS = 3
_MAD_TO_SIGMA = 1.4826
_REFITS = 10


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]


def _fit_daily_totals(
    totals: dict[date, int], forecast_dates: list[date], half_life_days: float
) -> tuple[list[float], list[float]]:
    """Return the weight of each historical day and the predicted total for each forecast date.

    Fits a linear trend and weekday effects to the log daily totals using iteratively reweighted ridge regression.
    Older days and outliers, such as sales or outages, are downweighted.
    """
    if not totals:
        return [], [0.0] * len(forecast_dates)
    latest_date = max(totals)
    log_totals = np.log(list(totals.values()))

    def build_design_matrix(days: list[date], origin: date) -> np.ndarray:
        return np.array(
            [
                [1, (day - origin).days / half_life_days, *np.eye(7)[day.weekday()]]
                for day in days
            ]
        )

    design_matrix = build_design_matrix(list(totals), latest_date)
    weekdays = np.array([day.weekday() for day in totals])
    recency_weights = 2 ** design_matrix[:, 1]
    weekday_medians = {
        day: _weighted_median(
            log_totals[weekdays == day], recency_weights[weekdays == day]
        )
        for day in set(weekdays)
    }
    residuals = log_totals - [weekday_medians[day] for day in weekdays]
    for _ in range(_REFITS):
        sigma = max(
            _MAD_TO_SIGMA * _weighted_median(np.abs(residuals), recency_weights),
            _LEAST_NOISE,
        )
        weights = recency_weights / (
            1 + (residuals / (_HALF_WEIGHT_SIGMAS * sigma)) ** 2
        )
        ridge_penalty = np.diag(
            [0] + [(sigma / _TYPICAL_EFFECT) ** 2] * (design_matrix.shape[1] - 1)
        )
        coefficients = np.linalg.solve(
            design_matrix.T * weights @ design_matrix + ridge_penalty,
            design_matrix.T * weights @ log_totals,
        )
        residuals = log_totals - design_matrix @ coefficients

    # The trend is not extrapolated across a gap in the history. A weekday with no events in 2+ weeks counts as closed.
    predicted_totals = np.exp(
        build_design_matrix(forecast_dates, forecast_dates[0] - timedelta(days=1))
        @ coefficients
    )
    is_open = [
        day.weekday() in weekday_medians
        or latest_date - min(totals) < timedelta(weeks=2)
        for day in forecast_dates
    ]
    return weights.tolist(), (predicted_totals * is_open).tolist()


def _hourly_shares(history: DataFrame, day_weights: dict[date, float]) -> DataFrame:
    """Return each ``cat_1`` with ``shares``, its fraction of the shop's daily total for each of the 24 hours."""
    # There is only one row per calendar day, so this is safe to broadcast.
    weights = F.broadcast(
        create_literal_df(
            history.sparkSession, day_weights.items(), "day date, weight double"
        )
    )
    weighted_count = (F.col("actual") * F.col("weight")).alias("events")
    by_hour = history.join(weights, "day").select(
        "cat_1", F.hour("hour_id").alias("hour"), weighted_count
    )
    hourly_totals = F.array(
        *(
            F.expr(f"coalesce(sum(events) FILTER (WHERE hour = {hour}), 0)")
            for hour in range(24)
        )
    )
    shop_hourly_totals = by_hour.agg(hourly_totals).first()[0]
    shop_total = sum(shop_hourly_totals) or 1
    shop_profile = F.lit([count / shop_total for count in shop_hourly_totals])

    category_total = F.col("own_events")
    shares = F.zip_with(
        "events",
        shop_profile,
        lambda observed, prior: category_total
        / shop_total
        * (observed + PATTERN_PRIOR_EVENTS * prior)
        / (category_total + PATTERN_PRIOR_EVENTS),
    )
    categories = by_hour.groupBy("cat_1").agg(
        hourly_totals.alias("events"), F.sum("events").alias("own_events")
    )
    return categories.select("cat_1", shares.alias("shares"))


def forecast_hourly_demand(
    events: DataFrame,
    first_day: date,
    days: int = 7,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return an hourly ``forecast`` for ``days`` days from ``first_day``, for each category seen before that date.

    The model is fitted on all earlier events, with day weights that halve for every ``half_life_days`` of age.
    Events in the forecast period, if any, are only counted in ``actual`` for comparison.
    """
    start = datetime.combine(first_day, time.min)
    hourly_counts = checkpoint(
        before(events, start + timedelta(days=days))
        .groupBy(category_level(1), hour_start(F.col("event_time")).alias("hour_id"))
        .agg(F.count("*").alias("actual"))
    )
    history = hourly_counts.withColumn("day", F.col("hour_id").cast("date")).filter(
        F.col("day") < first_day
    )
    totals = dict(sorted(history.groupBy("day").agg(F.sum("actual")).collect()))
    weights, predicted_totals = _fit_daily_totals(
        totals,
        [first_day + timedelta(days=offset) for offset in range(days)],
        half_life_days,
    )

    forecast = (
        _hourly_shares(history, dict(zip(totals, weights, strict=True)))
        .select("cat_1", F.posexplode("shares").alias("hour", "share"))
        .select("*", F.posexplode(F.lit(predicted_totals)).alias("ahead", "total"))
        .select(
            "cat_1",
            add_hours(
                timestamp_ntz_literal(start), F.col("ahead") * 24 + F.col("hour")
            ).alias("hour_id"),
            F.round(F.col("total") * F.col("share"), 6).alias("forecast"),
        )
    )
    actuals = hourly_counts.filter(F.col("hour_id") >= timestamp_ntz_literal(start))
    return null_safe_join(forecast, actuals, ["cat_1", "hour_id"], "left").select(
        "cat_1", "hour_id", F.zeroifnull("actual").alias("actual"), "forecast"
    )
