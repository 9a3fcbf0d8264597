"""Corpus preparation for language model training: filtering, deduplication, mixing, packing and auditing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read only the columns
they document, so other columns may have any name. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
