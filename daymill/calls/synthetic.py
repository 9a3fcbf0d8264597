"""Synthetic call data with a realistic regional distribution, for testing the load jobs at any scale."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.calls.landing import FILE_HEADER
from daymill.filesystem import list_path_suffixes, rename_file
from daymill.workspace import unique_name

# Each region's percentage of all calls.
REGION_WEIGHTS = {"MSK": 50, "SPB": 30, "KHB": 10, "POV": 4, "SIB": 3, "SOU": 3}

CALL_SECONDS = 1_000


def generate_calls(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    calls_per_day: int = 100_000,
    num_users: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Generate calls with ``user_id``, ``call_region`` and ``call_time`` for each ``date`` in an inclusive range.

    Random values come from a hash of the seed and row ID, so the result is deterministic regardless of partitioning.
    """

    def random_int(field: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), "id"), F.lit(upper_bound))

    weighted_regions = [
        region for region, weight in REGION_WEIGHTS.items() for _ in range(weight)
    ]
    return spark.range(((end_date - start_date).days + 1) * calls_per_day).select(
        F.date_add(
            F.lit(start_date), F.floor(F.col("id") / calls_per_day).cast("int")
        ).alias("date"),
        (random_int("user_id", num_users) + 1).alias("user_id"),
        F.get(
            F.lit(weighted_regions),
            random_int("call_region", len(weighted_regions)).cast("int"),
        ).alias("call_region"),
        random_int("call_time", CALL_SECONDS).cast("int").alias("call_time"),
    )


def write_landing_files(calls: DataFrame, landing_root: str) -> None:
    """Write generated calls as one landing file per date and region. Raise ``FileExistsError`` if a file exists."""
    spark = calls.sparkSession
    padded_time = F.concat(F.lit(" "), F.col("call_time").cast("string"))
    projected_df = calls.select(
        "call_region", "date", "user_id", "call_region", padded_time
    )
    output_df = projected_df.toDF("region", "date", *FILE_HEADER.split(","))
    # Spark cannot set output file names, so write to a staging directory that loads ignore, then rename the files.
    staging_dir = f"{landing_root}/{unique_name('_generated')}"
    writer = output_df.repartition("region", "date").write.partitionBy("region", "date")
    writer.csv(staging_dir, header=True, ignoreLeadingWhiteSpace=False)
    for path in list_path_suffixes(spark.read.text(staging_dir), 3):
        region, day = re.match(r"region=(.+)/date=(.+)/", path).groups()
        rename_file(
            spark, f"{staging_dir}/{path}", f"{landing_root}/{region}/{day}.csv"
        )
