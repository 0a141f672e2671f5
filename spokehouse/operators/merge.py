"""Upserts and table diffs, expressed as *signed change rows*.

A change row has the table's columns plus ``change_sign``. An insert is one row with sign 1; an update
is a pre-image with sign -1 and a post-image with sign 1. The same rows are used to update the table,
write the change log and refresh the summaries, which keeps all three consistent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from spokehouse.model.star import SIGN_COLUMN

# Predicate on the old and new row structs that determines whether a matched row is updated.
UpdateCondition = Callable[[Column, Column], Column]


def never(old: Column, new: Column) -> Column:
    return lit(False)


def always(old: Column, new: Column) -> Column:
    return lit(True)


def if_changed(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def if_newer(version_column: str) -> UpdateCondition:
    """Return a condition that updates a row only if the new row has a greater ``version_column``."""
    return lambda old, new: new[version_column] > old[version_column]


def _as_struct(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    return df.select(*keys, struct(*df.columns).alias(alias))


def _to_signed_changes(joined_df: DataFrame, replace: UpdateCondition) -> DataFrame:
    """Convert pairs of ``_old`` and ``_new`` structs to signed change rows. Either may be null."""
    old, new = col("_old"), col("_new")
    change_structs = array(
        old.withField(SIGN_COLUMN, lit(-1)), new.withField(SIGN_COLUMN, lit(1))
    )
    changed_df = joined_df.filter(old.isNull() | replace(old, new))
    return changed_df.select(inline(change_structs)).filter(isnotnull(SIGN_COLUMN))


def _join_old_and_new(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    new_columns = (
        col(name if name in source.columns else f"_old.{name}").alias(name)
        for name in target.columns
    )
    joined_df = source.join(_as_struct(target, keys, "_old"), list(keys), how)
    return joined_df.select("_old", struct(*new_columns).alias("_new"))


def compute_upsert_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    replace: UpdateCondition = if_changed,
) -> DataFrame:
    """Compute the changes that upsert ``source``, which must have one row per key, into ``target``.

    Columns missing from the source keep their target values on update and are null on insert.
    """
    if replace is never:
        _, unmatched_df = split_matched_unmatched(source, target, keys)
        inserts_df = target.limit(0).unionByName(unmatched_df, allowMissingColumns=True)
        return inserts_df.select(*target.columns, lit(1).alias(SIGN_COLUMN))
    return _to_signed_changes(_join_old_and_new(target, source, keys, "left"), replace)


def compute_update_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    replace: UpdateCondition = if_changed,
) -> DataFrame:
    """Like :func:`compute_upsert_changes`, but without inserts. A key may match any number of target rows."""
    return _to_signed_changes(_join_old_and_new(target, source, keys, "inner"), replace)


def diff_tables(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the changes between two table snapshots. A delete is a single row with sign -1."""
    old_df = _as_struct(before, keys, "_old")
    new_df = _as_struct(after.select(*before.columns), keys, "_new")
    return _to_signed_changes(old_df.join(new_df, list(keys), "full"), if_changed)


def get_added_rows(changes: DataFrame) -> DataFrame:
    """Return the inserted rows and update post-images, without the sign column."""
    return changes.filter(f"{SIGN_COLUMN} > 0").drop(SIGN_COLUMN)


def get_removed_rows(changes: DataFrame) -> DataFrame:
    """Return the deleted rows and update pre-images, without the sign column."""
    return changes.filter(f"{SIGN_COLUMN} < 0").drop(SIGN_COLUMN)


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with the changes applied. ``keys`` must uniquely identify a row."""
    unchanged_df = target.join(
        get_removed_rows(changes).select(*keys), list(keys), "left_anti"
    )
    return unchanged_df.unionByName(get_added_rows(changes)).select(*target.columns)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    replace: UpdateCondition = if_changed,
) -> tuple[DataFrame, DataFrame]:
    """Upsert ``source`` into ``target`` and return the merged table and the changes."""
    changes = compute_upsert_changes(target, source, keys, replace)
    return apply_changes(target, changes, keys), changes


def split_matched_unmatched(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``source`` into rows with and without a matching key in ``target``.

    If the target can contain duplicate keys, pass its distinct keys.
    """
    target_keys_df = target.select(*keys)
    return source.join(target_keys_df, list(keys), "left_semi"), source.join(
        target_keys_df, list(keys), "left_anti"
    )


def with_merge_action(
    after: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row ``inserted``, ``updated`` or ``unchanged``, comparing only the columns in ``before``."""
    action = (
        when(isnull("_old"), "inserted")
        .when(if_changed(col("_old"), struct(*before.columns)), "updated")
        .otherwise("unchanged")
    )
    joined_df = after.join(_as_struct(before, keys, "_old"), list(keys), "left")
    return joined_df.select(*after.columns, action.alias("action"))
