"""Match dimension table: one current record per match, partitioned by competition name and season name."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.cleaning import INSERTED_AT, add_audit_columns
from pitchlake.operators.keyed import content_tiebreaker, first_per_key
from pitchlake.plans.bronze_matches import flat_matches
from pitchlake.sources.layout import NULL_PARTITION_VALUE, PartitionLayout
from pitchlake.sources.warehouse import Warehouse

MATCH_DIMENSION_TABLE = "match_dimension"

_NAME_COLUMNS = ("competition_name", "season_name")


def upsert_matches(
    warehouse: Warehouse, records_df: DataFrame, loaded_at: datetime | None = None
) -> datetime:
    """Flatten and upsert the latest record for each match, unless a newer one is stored. Returns the load time.

    A match whose competition or season name changed moves to its new partition. Some file systems reject long names
    or those that are not printable ASCII, so these get a sanitized partition value, and ``read_matches`` restores
    the original.
    """
    loaded_at = loaded_at or datetime.now(UTC)
    score_columns = ["home_score", "away_score"]
    flat_df = flat_matches(
        records_df.withColumn("delivered", F.struct(score_columns)),
        "last_updated",
        "delivered",
    )
    flat_df = flat_df.withColumns(
        {column: F.col("delivered")[column] for column in score_columns}
    ).drop("delivered")
    latest_df = first_per_key(
        flat_df, ["match_id"], [F.desc("last_updated"), content_tiebreaker(flat_df)]
    )
    with_raw_names_df = latest_df.withColumns(
        {f"_{name}": F.nullif(name, F.lit("")) for name in _NAME_COLUMNS}
    )
    sanitized_df = with_raw_names_df.withColumns(
        {name: _to_partition_value(F.col(f"_{name}")) for name in _NAME_COLUMNS}
    )
    warehouse.table(MATCH_DIMENSION_TABLE, PartitionLayout(_NAME_COLUMNS)).upsert(
        add_audit_columns(sanitized_df, MATCH_DIMENSION_TABLE, loaded_at),
        ["match_id"],
        keep=[INSERTED_AT],
        version=["last_updated"],
        known_unique=True,
    )
    return loaded_at


def read_matches(warehouse: Warehouse) -> DataFrame:
    """Read the match dimension with the original competition and season names. Empty names are returned as null."""
    df = warehouse.read(MATCH_DIMENSION_TABLE)
    return df.withColumns({name: F.col(f"_{name}") for name in _NAME_COLUMNS}).drop(
        *(f"_{name}" for name in _NAME_COLUMNS)
    )


def _to_partition_value(name: Column) -> Column:
    """Return ``name`` if it is a safe partition value, otherwise a sanitized prefix with a hash suffix.

    Escaping can triple a name's length, so the 72-character limit keeps the directory name within 255 bytes.
    """
    prefix = F.left(F.regexp_replace(name, r"[^\x20-\x7E]", "_"), F.lit(48))
    sanitized_name = F.concat_ws("~", prefix, F.hex(F.xxhash64(name)))
    return F.when(
        ~name.rlike(r"^[\x20-\x7E]{1,72}\z") | (name == NULL_PARTITION_VALUE),
        sanitized_name,
    ).otherwise(name)
