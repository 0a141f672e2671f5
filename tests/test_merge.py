"""Test upserts and table diffs, which represent changes as signed rows (+1 added, -1 removed)."""

import pytest

from spokehouse.operators import merge
from tests.support import make_df, collect_sorted_rows

SCHEMA = "id long, version long, note string"
STORED = [(1, 1, "same"), (2, 1, None), (3, 5, "newer"), (4, 1, "untouched")]
INCOMING = [(1, 1, "same"), (2, 2, "filled"), (3, 4, "older"), (5, 1, None)]


@pytest.mark.parametrize(
    "rule, replaced",
    [
        (merge.never, []),
        (merge.always, [1, 2, 3]),
        (merge.if_changed, [2, 3]),
        (merge.if_newer("version"), [2]),
    ],
)
def test_upsert_updates_matched_rows_according_to_rule(spark, rule, replaced):
    merged_df, changes_df = merge.upsert(
        make_df(spark, SCHEMA, STORED), make_df(spark, SCHEMA, INCOMING), ["id"], rule
    )
    added_rows = [row for row in INCOMING if row[0] in (*replaced, 5)]
    assert collect_sorted_rows(merge.get_added_rows(changes_df)) == added_rows
    assert collect_sorted_rows(merge.get_removed_rows(changes_df)) == [
        row for row in STORED if row[0] in replaced
    ]
    assert collect_sorted_rows(merged_df) == sorted(
        added_rows + [row for row in STORED if row[0] not in replaced]
    )


@pytest.mark.parametrize(
    "rule, note", [(merge.if_changed, "edited"), (merge.never, "newer")]
)
def test_upsert_preserves_columns_missing_from_source(spark, rule, note):
    source_df = make_df(spark, "id long, note string", [(3, "edited"), (9, "new")])
    merged_df, _ = merge.upsert(
        make_df(spark, SCHEMA, STORED[2:3]), source_df, ["id"], rule
    )
    assert collect_sorted_rows(merged_df) == [(3, 5, note), (9, None, "new")]


def test_applying_diff_reproduces_new_snapshot(spark):
    before_df = make_df(spark, SCHEMA, STORED)
    after_df = make_df(spark, SCHEMA, INCOMING)
    changes_df = merge.diff_tables(before_df, after_df, ["id"])
    assert collect_sorted_rows(changes_df, "id", "change_sign") == [
        (2, -1),
        (2, 1),
        (3, -1),
        (3, 1),
        (4, -1),
        (5, 1),
    ]
    assert (
        collect_sorted_rows(merge.apply_changes(before_df, changes_df, ["id"]))
        == INCOMING
    )


def test_splits_rows_into_matched_and_unmatched(spark):
    matched_df, unmatched_df = merge.split_matched_unmatched(
        make_df(spark, SCHEMA, INCOMING), make_df(spark, SCHEMA, STORED), ["id"]
    )
    assert (collect_sorted_rows(matched_df), collect_sorted_rows(unmatched_df)) == (
        INCOMING[:3],
        INCOMING[3:],
    )
