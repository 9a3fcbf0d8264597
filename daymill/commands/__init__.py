"""CLI job registry, with one module per command group.

Each module's ``JOBS`` lists library functions exposed directly, or thin wrappers that adapt CLI arguments for them.
"""

from daymill.commands import calls, music, shop, skew, stream, tables

GROUPS = {
    "shop": shop,
    "music": music,
    "skew": skew,
    "calls": calls,
    "stream": stream,
    "tables": tables,
}
