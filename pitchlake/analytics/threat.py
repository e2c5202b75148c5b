"""Expected threat (xT): the probability that possession in each part of the pitch leads to a goal.

Implements Singh's model, as described by Van Roy, Robberechts, Decroos and Davis (2020). A cell's xT is the
probability of scoring directly from it, plus each destination cell's xT weighted by its transition probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.analytics.facts import HAS_END, HAS_START, deduplicate_events
from pitchlake.functions.events import CARRY, PASS
from pitchlake.functions.pitch import Grid
from pitchlake.sources.versions import SEASON_KEY, join_listings

THREAT_GRID = Grid(16, 12)
IS_SUCCESSFUL_MOVE = f"(is_completed_pass OR is_carry) AND {HAS_START} AND {HAS_END}"

# Terminal outcomes (anything but a successful move to a cell); these index the last columns of the count matrix.
_GOAL, _MISSED_SHOT, _LOST_BALL = -1, -2, -3


@dataclass(frozen=True)
class ThreatModel:
    """Action counts and expected threat for each cell of ``grid``, indexed by cell number."""

    grid: Grid
    shots: np.ndarray
    goals: np.ndarray
    moves: np.ndarray
    threat: np.ndarray

    @classmethod
    def fit(
        cls, facts: DataFrame, grid: Grid = THREAT_GRID, steps: int = 5
    ) -> "ThreatModel":
        """Estimate the probability of a goal within ``steps`` actions, in a single pass over the events.

        Spark counts action outcomes per start cell. The size of the count matrix depends on the grid rather
        than the number of events, and each step is a matrix-vector product on the driver.
        """
        outcome = (
            F.when(F.col("is_goal"), _GOAL)
            .when(F.col("is_shot"), _MISSED_SHOT)
            .when(F.expr(IS_SUCCESSFUL_MOVE), grid.cell("end_x", "end_y"))
            .otherwise(_LOST_BALL)
        )
        actions = deduplicate_events(
            facts.filter(f"(is_pass OR is_carry OR is_shot) AND {HAS_START}"),
            grid.cell("start_x", "start_y").alias("cell"),
            outcome.alias("result"),
        )
        cells, outcomes, totals = map(
            np.asarray, actions.groupBy("cell", "result").count().toArrow().columns
        )
        counts = np.zeros((grid.size, grid.size + 3), np.int64)
        counts[cells, outcomes] = totals

        attempts = counts.sum(axis=1)
        goals = counts[:, _GOAL]
        transitions = counts[:, : grid.size]
        threat = np.zeros(grid.size)
        for _ in range(steps):
            threat = (goals + transitions @ threat) / np.maximum(attempts, 1)
        shots = goals + counts[:, _MISSED_SHOT]
        return cls(grid, shots, goals, attempts - shots, threat)

    def cells(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per cell."""
        cell_x, cell_y = np.divmod(
            np.arange(self.grid.size, dtype=np.int32), self.grid.rows
        )
        counts = {"shots": self.shots, "goals": self.goals, "moves": self.moves}
        return spark.createDataFrame(
            pa.table({"cell_x": cell_x, "cell_y": cell_y, **counts, "xt": self.threat})
        )

    def threat_at(self, x: str, y: str) -> Column:
        """Look up the xT of the cell containing a point. The values are inlined as an array literal to avoid a join."""
        values = F.expr(
            f"array({', '.join(f'{value!r}D' for value in self.threat.tolist())})"
        )
        return F.get(values, self.grid.cell(x, y))

    def value_moves(self, facts: DataFrame) -> DataFrame:
        """Return every completed pass and carry with the xT it added."""
        moves = deduplicate_events(
            facts.filter(IS_SUCCESSFUL_MOVE),
            "event_type",
            "team_id",
            "player_id",
            self.threat_at("start_x", "start_y").alias("xt_start"),
            self.threat_at("end_x", "end_y").alias("xt_end"),
        )
        return moves.selectExpr("*", "xt_end - xt_start AS xt_added")


def threat_by_player(valued_moves: DataFrame, listings: DataFrame) -> DataFrame:
    """Sum the xT added per player and season, split by passes and carries, from the output of ``value_moves``."""
    return (
        join_listings(valued_moves.filter("player_id IS NOT NULL"), listings)
        .groupBy(*SEASON_KEY, "player_id")
        .agg(
            F.expr("count(*) AS moves"),
            F.expr(f"sum(if(event_type = '{PASS}', xt_added, 0)) AS xt_from_passes"),
            F.expr(f"sum(if(event_type = '{CARRY}', xt_added, 0)) AS xt_from_carries"),
            F.expr("sum(xt_added) AS xt_added"),
        )
    )
