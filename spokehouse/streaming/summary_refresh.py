"""Incrementally refresh a summary table from a change log stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.operators.star import StarSchema
from spokehouse.plans.refresh import Summary, write_delta
from spokehouse.sources.store import TableStore
from spokehouse.streaming.runner import publish_each_batch


def follow_changes(
    changes: DataFrame, store: TableStore, summary: Summary, star: StarSchema
) -> DataStreamWriter:
    """Apply signed change log entries to a summary whose aggregate state is already initialized.

    ``star`` is used only to look up names. Addition is commutative, so a retraction may arrive
    before the entry that it cancels.
    """
    write_batch = partial(write_delta, store, summary, star=star)
    return publish_each_batch(
        changes, store, summary.table.name, summary.tally.delta, write_batch
    )
