"""Predefined queries over a landing folder. Each takes ``(spark, folder)`` and returns a DataFrame.

A query builds only what it needs from the landing tables. Queries that persist tables write to a
new warehouse in the cluster's shared folder. To maintain a warehouse across daily runs, call the
jobs in ``plans`` and ``streaming``, or use the command line.

The ``sql`` package contains DuckDB reference implementations that tests compare results against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazeline.queries import audits, batch, live, maps, models, serving, upkeep
