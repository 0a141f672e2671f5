"""End-to-end ELT: stage, clean and load yearly directories of CSV files or ZIP archives into the star schema."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import SparkSession

from spokehouse.model.staging import STAGING_TRIP, STAGING_TYPED
from spokehouse.plans.load import load_batch
from spokehouse.plans.profiles import REPAIR_PROFILE, STRICT_PROFILE, LoadProfile
from spokehouse.plans.refresh import TOTALS_SUMMARIES, Summary, refresh_summaries
from spokehouse.plans.staging import (
    Extract,
    write_archive_extract,
    write_cleaned,
    write_extract,
)
from spokehouse.runtime.parallel import run_concurrently
from spokehouse.runtime.scratch import scratch_scope
from spokehouse.sources.store import PendingSnapshot, TableStore


def run_elt(
    spark: SparkSession,
    source: str,
    years: Sequence[int],
    location: str,
    profile: LoadProfile = REPAIR_PROFILE,
    after_each: Callable[[TableStore], None] | None = None,
    extract: Extract = write_extract,
) -> TableStore:
    """Load the ``source/<year>/`` directories, in the order given, into the warehouse at ``location``.

    The warehouse need not exist yet, and a year with no records leaves the star schema unchanged.
    While one year loads, the next is extracted and cleaned concurrently. Each year's staging files
    are removed once it is loaded. To resume after an interruption, rerun the unfinished years.
    """
    store = TableStore(spark, location)

    def stage_year(year: int) -> list[PendingSnapshot]:
        with scratch_scope(spark):
            raw_snapshot, *reject_snapshots = extract(
                store, source, [year], profile.layout
            )
            return [
                raw_snapshot,
                *reject_snapshots,
                *write_cleaned(store, store.read(raw_snapshot), profile.screen),
            ]

    def load_year(year: int) -> None:
        if store.folders(STAGING_TRIP):
            load_batch(store, store.read(STAGING_TYPED), year, profile)
        store.discard(STAGING_TRIP, STAGING_TYPED)
        if after_each:
            after_each(store)

    if years:
        store.publish(*stage_year(years[0]))
        for year, next_year in pairwise(years):
            _, next_snapshots = run_concurrently(
                spark, [partial(load_year, year), partial(stage_year, next_year)]
            )
            store.publish(*next_snapshots)
        load_year(years[-1])
    return store


def backfill(
    spark: SparkSession,
    source: str,
    years: Sequence[int],
    location: str,
    profile: LoadProfile = STRICT_PROFILE,
    summaries: Sequence[Summary] = TOTALS_SUMMARIES,
) -> TableStore:
    """Run :func:`run_elt` with a full refresh of the summaries after each year."""
    rebuild_summaries = partial(refresh_summaries, chosen=summaries, incremental=())
    return run_elt(
        spark, source, years, location, profile, after_each=rebuild_summaries
    )


def load_archives(
    spark: SparkSession,
    source: str,
    years: Sequence[int],
    location: str,
    profile: LoadProfile = REPAIR_PROFILE,
    file_pattern: str = "*.zip",
) -> TableStore:
    """Run :func:`run_elt` on yearly directories of ZIP archives without unpacking them first."""
    extract = partial(write_archive_extract, file_pattern=file_pattern)
    return run_elt(spark, source, years, location, profile, extract=extract)
