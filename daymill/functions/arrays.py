"""Column expressions for arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def longest_run(values: Column) -> Column:
    """Return the length of the longest run of consecutive integers in an array, or 0 if the array is empty.

    Element order, duplicates and nulls are ignored.
    """

    def make_state(previous: Column, length: Column, max_length: Column) -> Column:
        return F.struct(
            previous.cast("bigint").alias("previous"),
            length.alias("length"),
            max_length.alias("best"),
        )

    def update_state(acc: Column, value: Column) -> Column:
        length = F.when(value == acc["previous"] + 1, acc["length"] + 1).otherwise(1)
        return make_state(value, length, F.greatest(acc["best"], length))

    sorted_values = F.sort_array(F.array_distinct(F.array_compact(values)))
    return F.aggregate(
        sorted_values,
        make_state(F.lit(None), F.lit(0), F.lit(0)),
        update_state,
        lambda acc: acc["best"],
    )
