"""Key-based deduplication, joins and upserts."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct


def keep_lowest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` values. Nulls sort first.

    Partial aggregation reduces each key to one row per task before the shuffle, regardless of
    how many duplicates it has. Null keys are grouped like any other value.
    """
    return _keep_extreme(F.min, df, key, order_by)


def keep_highest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values per key; see :func:`keep_lowest`."""
    return _keep_extreme(F.max, df, key, order_by)


def nulls_last(*columns: str) -> list[Column | str]:
    """Return sort expressions that order by the given columns with nulls last."""
    return [expr for name in columns for expr in (isnull(name), name)]


def replace_groups(
    existing: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    affected_keys: DataFrame | None = None,
) -> DataFrame:
    """Replace all ``existing`` rows for the affected keys with ``updates``. Keys must be non-null.

    ``affected_keys`` defaults to the keys in ``updates``. Pass it explicitly if all rows for a key
    may be deleted.
    """
    keys = (updates if affected_keys is None else affected_keys).select(*key)
    return (
        existing.select(*updates.columns)
        .join(keys, list(key), "left_anti")
        .unionByName(updates)
    )


def upsert_highest(
    existing: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, keeping the row with the highest ``order_by`` per key.

    ``existing`` must have one row per key. Rows with no matching update skip the comparison.
    """
    affected_keys = updates.select(*key).distinct()
    versions = existing.join(affected_keys, list(key), "left_semi").unionByName(updates)
    return replace_groups(
        existing, keep_highest(versions, key, order_by), key, affected_keys
    )


def join_old_and_new(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join of two tables with unique keys.

    Returns the key columns and the structs ``old`` and ``new``, each null if its side has no match.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        value_columns = [name for name in df.columns if name not in key]
        prefixed_key = [col(name).alias(f"{side}_{name}") for name in key]
        return df.select(*prefixed_key, struct(*value_columns).alias(side))

    join_condition = all_of(
        col(f"old_{name}").eqNullSafe(col(f"new_{name}")) for name in key
    )
    joined = pack_values(old, "old").join(
        pack_values(new, "new"), join_condition, "full"
    )
    coalesced_key = [coalesce(f"old_{name}", f"new_{name}").alias(name) for name in key]
    return joined.select(*coalesced_key, "old", "new")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return functools.reduce(operator.or_, conditions)


def _keep_extreme(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    key_and_sort_columns = {*key, *(expr for expr in order_by if isinstance(expr, str))}
    row_struct = struct(
        *order_by, *(name for name in df.columns if name not in key_and_sort_columns)
    )
    deduplicated = df.groupBy(*key).agg(agg_func(row_struct).alias("kept"))
    return deduplicated.select(
        *(name if name in key else f"kept.{name}" for name in df.columns)
    )
