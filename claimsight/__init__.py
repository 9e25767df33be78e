"""Spark jobs for quarterly claim-expense filings of health insurers.

The package turns raw ledger archives, directory listings and the insurer
registry into a consolidated claim-expense table, a validated and ranked
expense report, a small warehouse, and a set of analytics and data-quality
reports.  Every job is a plain function that takes a SparkSession and a
folder of input tables and returns a DataFrame, so Catalyst plans each one
end to end.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside Spark tasks (archive readers, writers) travels
# with the task, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
