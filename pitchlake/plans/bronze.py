"""Load a raw folder into the four bronze tables, each partitioned by competition.

All competitions in a load share each scan and each write. A load overwrites the partitions of its
competitions, so it is idempotent. The tables are its only state, so an interrupted load is recovered by
rerunning it.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pitchlake.functions.text import ALLOW_DUPLICATE_JSON_KEYS
from pitchlake.operators.keyed import union_by_name
from pitchlake.plans import quarantine
from pitchlake.plans.bronze_feeds import inspect_feeds
from pitchlake.plans.bronze_matches import load_matches
from pitchlake.plans.bronze_tables import MATCHES_TABLE, get_competition_ids
from pitchlake.runtime import default_settings, run_jobs_concurrently
from pitchlake.sources.raw_folder import LandingZone
from pitchlake.sources.schemas import FEEDS
from pitchlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a bronze load.

    Attributes:
        loaded: Competitions whose season files were read.
        skipped: Competitions whose existing matches were not reloaded.
        without_season_files: Competitions for which nothing was loaded.
        feeds_without_files: Feeds whose table was left unchanged.
        mistyped_fields: Fields with a type mismatch. Values are cast where that is lossless; otherwise they are
            stored as null and their raw text is quarantined.
        set_aside: Number of quarantined inputs by reason. Use ``quarantine.read_quarantined_at`` to list them.
    """

    loaded_at: datetime
    loaded: list[int]
    skipped: list[int]
    without_season_files: list[int]
    feeds_without_files: list[str]
    mistyped_fields: list[str]
    set_aside: dict[str, int]

    @property
    def competitions(self) -> list[int]:
        """The competitions whose feeds were loaded."""
        return sorted([*self.loaded, *self.skipped])


def load_bronze(
    warehouse: Warehouse,
    raw_folder: str,
    competitions: Iterable[int] | None = None,
    *,
    force: bool = False,
    feeds: Sequence[str] = FEEDS,
    discover_fields: bool = True,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Load the season files of ``competitions`` (default: all) and the ``feeds`` of the matches they list.

    A competition's existing matches are only reloaded if ``force`` is set; its feeds are reloaded either way.
    If a competition has no season files, or no files for a feed, the corresponding data is left unchanged.
    Table schemas evolve to include every field found in the files, unless ``discover_fields`` is false.
    """
    if unknown_feeds := set(feeds) - set(FEEDS):
        raise ValueError(f"Unknown feeds {sorted(unknown_feeds)}; choose from {FEEDS}")
    landing_zone, loaded_at = LandingZone(
        warehouse.spark, raw_folder
    ), loaded_at or datetime.now(UTC)
    requested_ids = set(
        landing_zone.season_folders().values() if competitions is None else competitions
    )

    matches_table = warehouse.table(MATCHES_TABLE)
    skipped_ids = (
        get_competition_ids(matches_table.read(requested_ids))
        if matches_table.exists() and not force
        else []
    )
    with default_settings(warehouse.spark, ALLOW_DUPLICATE_JSON_KEYS):
        match_result = load_matches(
            warehouse, landing_zone, requested_ids - set(skipped_ids), loaded_at
        )
        available_ids = {*match_result.competitions, *skipped_ids}
        rejected_dfs, batches = [match_result.rejected], []
        if available_ids and feeds:
            unreadable_df, batches = inspect_feeds(
                warehouse,
                landing_zone,
                feeds,
                matches_table.read(available_ids),
                discover_fields,
            )
            rejected_dfs += [
                unreadable_df,
                *(batch.misfits() for batch in batches if batch.reader.mistyped),
            ]
        write_jobs = (partial(batch.store, loaded_at) for batch in batches)
        jobs = [
            partial(
                quarantine.set_aside, warehouse, union_by_name(*rejected_dfs), loaded_at
            ),
            *write_jobs,
        ]
        quarantine_counts, *_ = run_jobs_concurrently(warehouse.spark, jobs)

    report = LoadReport(
        loaded_at=loaded_at,
        loaded=match_result.competitions,
        skipped=skipped_ids,
        without_season_files=sorted(requested_ids - available_ids),
        feeds_without_files=[
            feed for feed in feeds if all(batch.feed != feed for batch in batches)
        ],
        mistyped_fields=[
            f"{batch.feed}.{path}"
            for batch in batches
            for path in batch.reader.mistyped
        ],
        set_aside=quarantine_counts,
    )
    log.info("%s", report)
    return report
