"""Declarative data quality checks. All checks for a table are evaluated in a single pass."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from hazeline.operators.keyed import any_of

log = logging.getLogger(__name__)

CHECK_RESULTS_SCHEMA = {
    "asset": "string",
    "column_name": "string",
    "check_name": "string",
    "violations": "bigint",
    "passed": "boolean",
}


class ChecksFailedError(RuntimeError):
    """Raised when at least one required check has violations."""


@dataclass(frozen=True)
class Check:
    """A named column check. ``offends`` flags invalid values; if unset, uniqueness is checked."""

    column: str
    name: str
    offends: Callable[[Column], Column] | None = None

    @property
    def label(self) -> str:
        """The column name for this check's violation count."""
        return f"{self.column}_{self.name}"

    def violations(self) -> Column:
        """Return an aggregate expression that counts the rows violating this check."""
        values = col(self.column)
        if self.offends:
            return count_if(self.offends(values))
        return count(values) - count_distinct(values)


def not_null(column: str) -> Check:
    """Require non-null values. This is the only check that treats null as a violation."""
    return Check(column, "not_null", lambda value: value.isNull())


def unique(column: str) -> Check:
    """Require unique values; each occurrence after the first is a violation."""
    return Check(column, "unique")


def non_negative(column: str) -> Check:
    """Require values greater than or equal to zero."""
    return Check(column, "non_negative", lambda value: value < 0)


def positive(column: str) -> Check:
    """Require values greater than zero."""
    return Check(column, "positive", lambda value: value <= 0)


def accepted_values(column: str, *accepted: object) -> Check:
    """Require every value to be one of ``accepted``."""
    return Check(column, "accepted_values", lambda value: ~value.isin(*accepted))


def run_checks(df: DataFrame, asset: str, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one result row for each. Failed checks do not raise."""
    return aggregate_check_results(count_violations(df, checks), asset, checks)


def count_violations(df: DataFrame, checks: Sequence[Check], *key: Column) -> DataFrame:
    """Count violations by ``key``, one column per check label. Keys with none may be omitted."""
    if all(check.offends for check in checks):
        # Predicate pushdown skips row groups whose Parquet statistics rule out any violation.
        df = df.filter(any_of(check.offends(col(check.column)) for check in checks))
    return df.groupBy(*key).agg(
        *(check.violations().alias(check.label) for check in checks)
    )


def aggregate_check_results(
    counts: DataFrame, asset: str, checks: Sequence[Check]
) -> DataFrame:
    """Sum the partial violation counts in each label column into one result row per check."""
    totals = [
        struct(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            zeroifnull(F.sum(check.label)).alias("violations"),
        )
        for check in checks
    ]
    aggregated = counts.agg(array(*totals).alias("totals"))
    results = aggregated.select(lit(asset).alias("asset"), inline("totals"))
    return results.withColumn("passed", col("violations") == 0)


def report_failures(results: Iterable[Row], strict: bool = False) -> None:
    """Log each failed check; with ``strict``, raise :class:`ChecksFailedError` if any failed."""
    failures = [
        f"{row.asset}.{row.column_name} fails {row.check_name} in {row.violations} rows"
        for row in results
        if not row.passed
    ]
    for failure in failures:
        log.warning("%s", failure)
    if strict and failures:
        raise ChecksFailedError("; ".join(failures))
