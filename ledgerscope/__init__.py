"""Spark-native audit of public payment ledgers.

The package turns yearly payment spreadsheets into one clean, pseudonymized
ledger and offers composable DataFrame operators for rankings, concentration,
anomaly leads, payment delay, before/after comparisons, roster linkage,
cohort statistics and reconciliation against official totals.

Layout:
    functions/  column-level expressions (text folding, money, dates, hashing)
    sources/    readers and parsers of landed files (pages, catalog, workbooks)
    operators/  DataFrame -> DataFrame analytics
    plans/      whole jobs over a folder of tables: loads, checks, editions, reports
    streaming/  incremental ingest of fetched workbook rows
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

# Python functions of this package (pandas UDFs, batch functions) travel to
# executors by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
