"""Size thresholds at which jobs switch to a more scalable plan. They never affect results.

Each can be overridden per session, for example with ``--conf spark.pitchlake.maxGroupRows=200000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session config with a default value."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows of one group to process in a single task. A long match has about 4,000 events.
MAX_GROUP_ROWS = Limit("spark.pitchlake.maxGroupRows", 50_000)

# Target number of rows to sort per task. The default corresponds to roughly 100 MB of events.
MAX_TASK_ROWS = Limit("spark.pitchlake.maxTaskRows", 200_000)

# Maximum nodes for solving a graph as a dense matrix (2 MB at the default). A team has a few dozen players.
MAX_GRAPH_NODES = Limit("spark.pitchlake.maxGraphNodes", 512)

# Maximum measured size of the data that a job broadcasts to executors.
MAX_BROADCAST_BYTES = Limit("spark.pitchlake.maxBroadcastBytes", 64 * 2**20)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to sort ``row_count`` rows in memory.

    Spark sizes tasks by compressed bytes, but feed records are many times larger once decompressed.
    """
    return row_count // MAX_TASK_ROWS.get(spark) + 1
