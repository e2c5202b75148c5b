"""Data quality queries over a directory of feed tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.quality import corrections, feeds, files, latency, links
from pitchlake.sources.feed_tables import read_table
from pitchlake.sources.versions import get_latest_matches
from pitchlake.sources.warehouse import Warehouse


def landed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every landed file and write invalid ones to a quarantine table."""
    return files.validate_files(
        Warehouse.scratch(spark), read_table(spark, data_dir, "landed_files")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in each feed's files to detect added fields, removed fields and type collisions."""
    return files.detect_schema_drift(read_table(spark, data_dir, "landed_files"))


def coordinate_bounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coordinates that fail the pitch bounds check, per match and point source."""
    events, frames = (
        read_table(spark, data_dir, name) for name in ("raw_events", "raw_frames")
    )
    return feeds.check_coordinate_bounds(events, frames)


def match_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds arrived for each match and whether they are consistent with each other."""
    table_names = ("raw_matches", "raw_events", "raw_lineups", "raw_frames")
    return feeds.check_feed_completeness(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def event_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, index gaps, clock reversals and late arrivals in each match's event feed."""
    return feeds.audit_event_sequence(read_table(spark, data_dir, "raw_events"))


def event_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between event time and arrival time for each match."""
    matches, events = (
        read_table(spark, data_dir, name) for name in ("raw_matches", "raw_events")
    )
    return latency.measure_feed_latency(events, get_latest_matches(matches))


def lineup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the starters, invalid entries and invalid position spells in each lineup."""
    return feeds.lineup_audit(read_table(spark, data_dir, "raw_lineups"))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which event attributes are corrected, how often and with what delay."""
    events, event_corrections = (
        read_table(spark, data_dir, name)
        for name in ("raw_events", "event_corrections")
    )
    return corrections.measure_correction_impact(events, event_corrections)


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published score with the goals in the event feed."""
    matches, events = (
        read_table(spark, data_dir, name) for name in ("raw_matches", "raw_events")
    )
    return feeds.reconcile_scores(matches, events)


def related_event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the links between related events, including dangling and one-way links."""
    return links.related_event_links(read_table(spark, data_dir, "raw_events"))


def related_event_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directly or transitively linked events into chains."""
    return links.related_event_chains(read_table(spark, data_dir, "raw_events"))
