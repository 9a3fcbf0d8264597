"""Random sampling and bucketing that are deterministic across runs and task retries."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.operators.ranking import top_n_per_group
from daymill.workspace import checkpoint

_FRACTION_STEPS = 1 << 53


def with_random_key(rows: DataFrame, name: str, seed: int = 0) -> DataFrame:
    """Add a deterministic 64-bit random key that differs even between duplicate rows.

    ``rand`` depends on how rows are partitioned, so a retried task can generate different values, and a shuffle
    on them can then lose or duplicate rows. This hashes each row with its position in its Parquet file instead.
    Rows from any other source are checkpointed first to make their order stable.
    """
    try:
        meta = rows.metadataColumn("_metadata")
        return rows.withColumn(
            name,
            F.xxhash64(
                F.lit(seed), meta["file_name"], meta["row_index"], *rows.columns
            ),
        )
    except AnalysisException:
        return checkpoint(rows).withColumn(
            name, F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
        )


def is_sampled(random_key: Column, fraction: float, sample_name: str) -> Column:
    """Return a predicate that is true with probability ``fraction``. Samples with different names are independent."""
    return F.pmod(
        F.xxhash64(random_key, F.lit(sample_name)), F.lit(_FRACTION_STEPS)
    ) < int(fraction * _FRACTION_STEPS)


def sample_per_group(rows: DataFrame, by: str, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows from each group without replacement, keeping all rows of smaller groups.

    ``weight`` is the number of input rows that each sampled row represents. Null keys form their own group.
    """
    sample = top_n_per_group(
        with_random_key(rows, "_key", seed), [by], ["_key"], size, rank="_place"
    )
    weights = rows.groupBy(F.col(by).alias("_group")).agg(
        F.greatest(F.count("*") / size, F.lit(1.0)).alias("weight")
    )
    return sample.join(weights, F.col(by).eqNullSafe(F.col("_group"))).select(
        *rows.columns, "weight"
    )


def with_random_bucket(
    rows: DataFrame, name: str, num_buckets: int, seed: int = 0
) -> DataFrame:
    """Assign rows uniformly to buckets 0 to ``num_buckets - 1``, regardless of data skew."""
    return with_random_key(rows, name, seed).withColumn(
        name, F.pmod(name, F.lit(num_buckets)).cast("int")
    )
