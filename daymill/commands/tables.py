"""General-purpose jobs for loading, listing, profiling and compacting tables."""

from daymill.sources.compaction import compact_table
from daymill.sources.csv_files import load_csv
from daymill.sources.profiling import list_tables, profile_database
from daymill.sources.tables import register_parquet

JOBS = (load_csv, register_parquet, list_tables, profile_database, compact_table)
