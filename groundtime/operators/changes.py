"""Join-based inserts, updates and deletes by key. The ``action`` column records the outcome for each row.

Updates must have one row per key. A null in an update never overwrites an existing value.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from groundtime.operators.joins import flag_members, lookup_join, disable_broadcast

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"

# Maps a struct of update columns to the value to write for each field.
EditReader = Callable[[Column], dict[str, Column]]


def _pack_edits(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack update columns into a struct to avoid name collisions when joining to the target."""
    return updates.select(*keys, struct(*updates.columns).alias("_edit"))


def _get_edited_values(
    updates: DataFrame, other_than: Sequence[str]
) -> dict[str, Column]:
    return {
        name: col(f"_edit.{name}") for name in updates.columns if name not in other_than
    }


def _classify_update(values: dict[str, Column]) -> Column:
    differences = (
        value.isNotNull() & ~equal_null(value, name) for name, value in values.items()
    )
    return when(reduce(or_, differences, lit(False)), UPDATED).otherwise(KEPT)


def _apply_values(
    df: DataFrame, values: dict[str, Column], action: Column
) -> DataFrame:
    merged = {name: coalesce(value, name) for name, value in values.items()}
    return df.withColumns({**merged, "action": action}).drop("_edit")


def flag_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Set ``is_new`` on the first ``source`` row, ordered by unique ``row_id``, for each key not in ``target``.

    Key comparison is null-safe. First rows are found by aggregation and joined back on row ID, so
    duplicates of a hot key are never all shuffled to one task.
    """
    candidates = target.select(*keys).unionByName(
        source.select(*keys, *row_id), allowMissingColumns=True
    )
    # Target rows take precedence because their row ID is null and nulls sort first.
    new_row_ids = (
        candidates.groupBy(*keys)
        .agg(F.min(struct(*row_id)).alias("first"))
        .select("first.*")
        .dropna()
    )
    flagged = source.join(
        new_row_ids.withColumn("is_new", lit(True)), list(row_id), "left"
    )
    return flagged.withColumn("is_new", isnotnull("is_new"))


def patch_by_id(
    target: DataFrame, patches: DataFrame, key: str, read_edit: EditReader | None = None
) -> DataFrame:
    """Return all target rows with matching patches applied. Patches with an unknown ID are ignored."""
    values = (
        read_edit(col("_edit"))
        if read_edit
        else _get_edited_values(patches, other_than=[key])
    )
    joined = target.join(disable_broadcast(_pack_edits(patches, [key])), key, "left")
    return _apply_values(joined, values, _classify_update(values))


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target``, updating matched rows and inserting rows with new keys."""
    joined = target.withColumn("_stored", lit(True)).join(
        _pack_edits(updates, [key]), key, "full"
    )
    values = _get_edited_values(updates, other_than=[key])
    action = when(isnull("_stored"), INSERTED).otherwise(_classify_update(values))
    return _apply_values(joined, values, action).drop("_stored")


def delete_by_key(
    target: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is not in ``deletes``."""
    return lookup_join(
        target, deletes.select(*keys).distinct(), keys, "left_anti"
    ).select(target.columns)


def replace_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing matched rows entirely."""
    return delete_by_key(target, source, keys).unionByName(source)


def filter_by_parents(
    children: DataFrame, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose parent is in ``parents``."""
    return lookup_join(
        children, parents.select(parent_key), [parent_key], "left_semi"
    ).select(children.columns)


def reconcile_children(
    target: DataFrame,
    updates: DataFrame,
    parents: DataFrame,
    parent_key: str,
    name_col: str,
    child_id: str,
) -> DataFrame:
    """Sync the children of the distinct ``parents`` with ``updates``, matching on ``parent_key`` and ``name_col``.

    Unmatched target children are deleted, matched children are patched, and unmatched updates are
    inserted. Children of other parents are kept, and updates for other parents are ignored. An update whose
    optional ``renewed`` column is true replaces its matching rows instead of patching them.
    """
    keys = [parent_key, name_col]
    is_replacement = col("renewed") if "renewed" in updates.columns else lit(False)
    values = _get_edited_values(updates, other_than=[*keys, "renewed"])
    parents = disable_broadcast(parents)
    updates = filter_by_parents(updates, parents, parent_key)

    parents_in_scope = parents.select(parent_key, lit(True).alias("_listed"))
    joined = lookup_join(
        target, parents_in_scope, [parent_key], spread_nulls_by=[child_id]
    )
    patches = disable_broadcast(_pack_edits(updates.filter(~is_replacement), keys))
    joined = lookup_join(joined, patches, keys, spread_nulls_by=[child_id])
    is_stale = col("_listed") & isnull("_edit")
    existing = _apply_values(
        joined, values, when(is_stale, DELETED).otherwise(_classify_update(values))
    )

    inserts = flag_members(updates, disable_broadcast(target), keys, "_exists").filter(
        is_replacement | ~col("_exists")
    )
    inserts = inserts.withColumn("action", lit(INSERTED))
    return existing.unionByName(inserts, allowMissingColumns=True).select(
        *target.columns, "action"
    )
