"""Merge strategies implemented as joins between an existing table and incoming rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators.combine import join_skewed


def upsert(
    stored: DataFrame, incoming: DataFrame, key: str, updated: Sequence[str]
) -> DataFrame:
    """Insert new keys and overwrite only the `updated` columns of existing keys, even with null.

    Both inputs must have the columns of `stored` and a unique, non-null `key`.
    """
    is_incoming = F.col(f"incoming.{key}").isNotNull()
    is_new = F.col(f"stored.{key}").isNull()

    def merge_column(name: str):
        incoming_value = F.when(
            is_incoming if name in updated else is_new, F.col(f"incoming.{name}")
        )
        return incoming_value.otherwise(F.col(f"stored.{name}")).alias(name)

    join_condition = F.col(f"stored.{key}") == F.col(f"incoming.{key}")
    joined = stored.alias("stored").join(
        incoming.alias("incoming"), join_condition, "full"
    )
    return joined.select([merge_column(name) for name in stored.columns])


def replace_rows(
    stored: DataFrame, deletes: DataFrame, inserts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove stored rows that match `deletes` on `keys`, then append `inserts`."""
    retained = stored.join(deletes.select(*keys), list(keys), "left_anti")
    return retained.select(inserts.columns).unionByName(inserts)


def replace_groups(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Replace all stored rows for each key in `incoming`, leaving other keys unchanged."""
    retained = join_skewed(stored, incoming.select(key).distinct(), key, "left_anti")
    return retained.select(incoming.columns).unionByName(incoming)


def with_merge_action(
    merged: DataFrame, previous: DataFrame, key: str, updated: Sequence[str]
) -> DataFrame:
    """Label each row of a merged table 'inserted', 'updated' or 'unchanged'."""
    values = F.struct(*updated)
    action = (
        F.when(F.col("values_before").isNull(), "inserted")
        .when(F.col("values_before") == values, "unchanged")
        .otherwise("updated")
    )
    previous_values = previous.select(key, values.alias("values_before"))
    return merged.join(previous_values, key, "left").select(
        *merged.columns, action.alias("merge_action")
    )
