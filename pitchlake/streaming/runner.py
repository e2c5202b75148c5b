"""Helpers for starting and awaiting streaming queries.

Each query stores its checkpoint in the warehouse it writes to, so progress and data stay together and a
restart resumes from the checkpoint. By default a query processes the available data and stops; with a trigger
interval, such as ``"30 seconds"``, it keeps running.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitchlake.runtime import default_settings
from pitchlake.sources.layout import BY_MATCH
from pitchlake.sources.schemas import FEED_TABLE_SCHEMAS
from pitchlake.sources.warehouse import Warehouse

# State holds one key per event, so keep it off-heap in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` recursively, using the schema of the given feed table."""
    reader = spark.readStream.schema(FEED_TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the named checkpoint if it exists."""
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(warehouse.spark, _STATE_STORE_CONFIG):
        return triggered_writer.option(
            "checkpointLocation", f"{warehouse.root}/_checkpoints/{checkpoint_name}"
        ).start()


def create_batch_writer(
    df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[Warehouse, DataFrame], None],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that calls ``write_batch`` for each non-empty micro-batch.

    A batch may be replayed, so ``write_batch`` must be idempotent. The batch is cached and can be read repeatedly.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            # Count forces a full scan, so every partition of a stateful stream commits its state.
            if batch_df.count():
                warehouse_args = (
                    warehouse.root,
                    warehouse.namespace,
                    warehouse.matches_per_block,
                )
                write_batch(Warehouse(batch_df.sparkSession, *warehouse_args), batch_df)
        finally:
            batch_df.unpersist()

    return df.writeStream.foreachBatch(process_batch)


def start_upsert_stream(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    keys: Sequence[str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a per-match aggregation into ``table_name`` after each micro-batch."""

    def upsert_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        batch_warehouse.table(table_name, BY_MATCH).upsert(
            batch_df, keys, known_unique=True
        )

    warehouse.table(table_name, BY_MATCH).declare(aggregated_df)
    return start(
        create_batch_writer(aggregated_df, warehouse, upsert_batch).outputMode(
            "update"
        ),
        warehouse,
        table_name,
        trigger_interval,
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
