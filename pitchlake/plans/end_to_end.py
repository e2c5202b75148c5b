"""Run the end-to-end pipeline in a single call."""

from collections.abc import Iterable
from dataclasses import dataclass

from pitchlake.analytics.facts import FieldNames
from pitchlake.plans.bronze import LoadReport, load_bronze
from pitchlake.plans.bronze_tables import read_bronze_feeds
from pitchlake.plans.gold import GoldReport, refresh_gold
from pitchlake.plans.silver import RefreshReport, refresh_silver
from pitchlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunReport:
    """Per-layer summary of a pipeline run."""

    bronze: LoadReport
    silver: RefreshReport
    gold: GoldReport | None


def run_pipeline(
    warehouse: Warehouse,
    raw_folder: str,
    competitions: Iterable[int] | None = None,
    *,
    force: bool = False,
    gold: bool = False,
    fields: FieldNames = FieldNames(),
) -> RunReport:
    """Load raw JSON files into bronze, then refresh silver and, optionally, gold.

    Only the bronze partitions of ``competitions`` (default: all) are processed into silver. A rerun adds no rows
    and changes only load timestamps.
    """
    bronze_report = load_bronze(warehouse, raw_folder, competitions, force=force)
    silver_report = refresh_silver(
        warehouse,
        read_bronze_feeds(warehouse, bronze_report.competitions),
        loaded_at=bronze_report.loaded_at,
    )
    gold_report = (
        refresh_gold(warehouse, changed_since=silver_report.loaded_at, fields=fields)
        if gold
        else None
    )
    return RunReport(bronze_report, silver_report, gold_report)
