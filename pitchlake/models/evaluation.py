"""Compare predicted probabilities with observed outcomes to evaluate model calibration and player performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_calibration(
    scored_df: DataFrame, label_col: str, probability_col: str, bands: int = 10
) -> DataFrame:
    """Compute the predicted rate, observed rate and log loss for ``bands`` equal-width probability bins.

    Training and holdout rows are reported separately. The model is well calibrated where the two rates agree
    on the holdout set.
    """
    band_start = F.expr(f"floor({probability_col} * {bands}) / {bands} AS band_start")
    return (
        scored_df.filter(F.isnotnull(label_col))
        .groupBy("is_holdout", band_start)
        .agg(
            F.count("*").alias("event_count"),
            F.avg(probability_col).alias("predicted_rate"),
            F.expr(f"avg(double({label_col})) AS observed_rate"),
            F.expr(
                f"-avg(ln(if({label_col}, {probability_col}, 1 - {probability_col}))) AS log_loss"
            ),
        )
    )


def compare_actual_to_expected(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compare each player's successes with the number expected from an average player on the same attempts.

    ``z_score`` is the surplus divided by its standard deviation under the model, so small samples do not stand
    out by chance.
    """
    totals_df = (
        scored_df.filter(f"player_id IS NOT NULL AND {label_col} IS NOT NULL")
        .groupBy("player_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(label_col).alias("successes"),
            F.sum(probability_col).alias("expected_successes"),
            F.expr(f"sqrt(sum({probability_col} * (1 - {probability_col}))) AS spread"),
        )
    )
    surplus_expr = "successes - expected_successes"
    return totals_df.selectExpr(
        "* EXCEPT (spread)",
        f"{surplus_expr} AS surplus",
        f"try_divide({surplus_expr}, spread) AS z_score",
    )
