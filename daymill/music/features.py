"""Normalize audio features by release year so that tracks from different eras are comparable.

Means are computed over distinct credit rows, so a duet counts twice and duplicate rows count once. Means and ratios
are rounded to two decimal places, and ratios are computed from the rounded mean.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymill.functions.numbers import exact_mean, fixed_point_mean
from daymill.music.catalogue import AUDIO_FEATURES
from daymill.operators.ranking import top_n_per_group

DECIMAL_PLACES = 2


def yearly_means(
    credits: DataFrame, features: Sequence[str] = AUDIO_FEATURES
) -> DataFrame:
    """Compute ``<feature>_mean`` for each release year, including the null year."""
    means = [
        F.round(exact_mean(F.col(name)), DECIMAL_PLACES)
        .cast("double")
        .alias(f"{name}_mean")
        for name in features
    ]
    return credits.distinct().groupBy("release_year").agg(*means)


def relative_to_year(
    credits: DataFrame, features: Sequence[str] = AUDIO_FEATURES
) -> DataFrame:
    """Return distinct credits with their yearly means and each feature's ratio to its mean, ``norm_<feature>_mean``.

    Credits without a release year are dropped. The ratio is null when the mean is null or 0.
    """
    dated_credits = credits.filter(F.col("release_year").isNotNull())
    ratios = {
        f"norm_{feature}_mean": F.round(
            F.try_divide(feature, f"{feature}_mean"), DECIMAL_PLACES
        )
        for feature in features
    }
    # Broadcast the yearly means (at most 10,000 rows) so that a skewed year does not end up in a single task.
    return (
        dated_credits.distinct()
        .join(F.broadcast(yearly_means(dated_credits, features)), "release_year")
        .withColumns(ratios)
    )


def top_artists_per_feature(
    credits: DataFrame, features: Sequence[str] = AUDIO_FEATURES, n: int = 3
) -> DataFrame:
    """Return the top ``n`` artists per feature by mean ratio (``val``). Ties are broken by name, ascending."""
    ratio_cols = [f"norm_{feature}_mean" for feature in features]
    artist_scores = (
        relative_to_year(credits, features)
        .groupBy("name_artist")
        .agg(
            *(
                fixed_point_mean(F.col(name), DECIMAL_PLACES).alias(name)
                for name in ratio_cols
            )
        )
        .unpivot("name_artist", ratio_cols, "characteristic", "val")
        .filter(F.col("val").isNotNull())
    )
    return (
        top_n_per_group(
            artist_scores, ["characteristic"], [F.desc("val"), "name_artist"], n
        )
        .select("characteristic", "name_artist", F.col("val").cast("double"), "rank")
        .orderBy("characteristic", "rank")
    )


def correlations(
    tracks: DataFrame, measures: Sequence[str] = ("popularity", *AUDIO_FEATURES)
) -> DataFrame:
    """Compute the pairwise Pearson ``correlation`` of measures over distinct tracks, per release year and for ``all``.

    Each pair uses the ``track_count`` tracks where both measures are non-null. The correlation is null if either
    measure is constant across those tracks.
    """
    periods = F.array_compact(
        F.array(F.lit("all"), F.lpad(F.col("release_year").cast("string"), 4, "0"))
    )
    pairs = list(combinations(measures, 2))
    stack_args = ", ".join(
        f"{pair_index}, double(`{a}`), double(`{b}`)"
        for pair_index, (a, b) in enumerate(pairs)
    )
    a = F.when(F.col("b").isNotNull(), F.col("a"))
    b = F.when(F.col("a").isNotNull(), F.col("b"))
    # Floating-point error can give a constant column a tiny nonzero variance, so compare min and max instead.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    measure_a, measure_b = (
        F.lit(list(names))[F.col("pair")] for names in zip(*pairs, strict=True)
    )
    return (
        tracks.drop("array_artist")
        .distinct()
        .withColumn("period", F.explode(periods))
        .selectExpr("period", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .groupBy("period", "pair")
        .agg(
            F.count(a).alias("track_count"),
            F.when(both_vary, F.round(pearson, 6)).alias("correlation"),
        )
        .select(
            "period",
            measure_a.alias("measure_a"),
            measure_b.alias("measure_b"),
            "track_count",
            "correlation",
        )
    )
