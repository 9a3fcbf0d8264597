"""Parse ``explain()`` output to verify a job's pruning, join strategies and shuffles."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def plan_text(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def operators(df: DataFrame) -> list[str]:
    """Return the plan's operator names from the scans upwards, such as ``Exchange`` or ``SortMergeJoin``."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text(df), re.MULTILINE)


def scan_details(df: DataFrame, label: str) -> list[str]:
    """Return each scan's value for ``label``, such as ``PartitionFilters``, ``PushedFilters`` or ``ReadSchema``."""
    return re.findall(rf"^{label}: (.*)$", plan_text(df), re.MULTILINE)
