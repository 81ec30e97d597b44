"""Estimating a server's performance score from its cores, CPU model and server model.

The model is a log-log regression with an intercept per CPU model, a shared slope for core count,
and a correction per server model. Intercepts and corrections are stored as DataFrames, so they
scale to any number of models.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import positive_or_null
from fleetfold.functions.sql import literal
from fleetfold.functions.text import normalize_or_blank
from fleetfold.models import held_out
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.joins import join_key_attributes
from fleetfold.workspace import run_concurrently, materialize

INPUTS = ("cpu_model", "server_model", "log_cores")
# Weight, in rows, of the prior that shrinks the slope towards 1 and the corrections towards 0.
PRIOR_ROWS = 5
# Log estimates are clamped to this magnitude so that exp() stays finite and positive.
LOG_LIMIT = 700


@dataclass(frozen=True)
class ScoreModel:
    """A fitted model. ``level`` is the intercept for unseen CPUs, or None with no training data."""

    slope: float
    level: float | None
    cpu_levels: DataFrame
    corrections: DataFrame

    @classmethod
    def fit(cls, groups: DataFrame) -> "ScoreModel":
        """Fit by least squares on the ``rows`` count and mean ``log_score`` per distinct input."""
        cpu_stats = aggregate(
            groups,
            ["cpu_model"],
            n="sum(rows)",
            x="sum(rows * log_cores)",
            y="sum(rows * log_score)",
            xx="sum(rows * log_cores * log_cores)",
            xy="sum(rows * log_cores * log_score)",
        )
        slope_expr = f"(sum(xy - x * y / n) + {PRIOR_ROWS}) / (sum(xx - x * x / n) + {PRIOR_ROWS})"
        slope, intercept = cpu_stats.selectExpr(
            f"coalesce({slope_expr}, 1)", f"(sum(y) - {slope_expr} * sum(x)) / sum(n)"
        ).first()
        cpu_levels = cpu_stats.selectExpr(
            "cpu_model", f"(y - {literal(slope)} * x) / n AS cpu_level"
        )
        cpu_levels = materialize(cpu_levels)
        residual = f"log_score - cpu_level - {literal(slope)} * log_cores"
        corrections = aggregate(
            join_key_attributes(groups, cpu_levels, ["cpu_model"]),
            ["server_model"],
            correction=f"sum(rows * ({residual})) / (sum(rows) + {PRIOR_ROWS})",
        )
        return cls(slope, intercept, cpu_levels, materialize(corrections))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``log_estimate`` to a DataFrame that has the model's input columns."""
        joined = join_key_attributes(df, self.cpu_levels, ["cpu_model"])
        joined = join_key_attributes(joined, self.corrections, ["server_model"])
        intercept = (
            f"coalesce(cpu_level, {literal(self.level)}) + coalesce(correction, 0)"
        )
        return derive_columns(
            joined, log_estimate=f"{intercept} + {literal(self.slope)} * log_cores"
        )


def estimate_specint(inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return SPECint estimates for rows with a positive core count, and the held-out log RMSE."""
    servers = inventory.filter("num_cores > 0").selectExpr(
        "row_id",
        f"{normalize_or_blank('cpu_model')} AS cpu_model",
        f"{normalize_or_blank('server_model')} AS server_model",
        "ln(num_cores) AS log_cores",
        f"{positive_or_null('specint')} AS known_specint",
        f"{held_out('row_id')} AS held_out",
    )
    groups = materialize(
        aggregate(
            servers.filter("known_specint IS NOT NULL"),
            [*INPUTS, "held_out"],
            rows="count(*)",
            log_score="avg(ln(known_specint))",
            variance="var_pop(ln(known_specint))",
        )
    )
    model, eval_model = run_concurrently(
        inventory.sparkSession, ScoreModel.fit, [groups, groups.filter("NOT held_out")]
    )
    metrics = eval_model.predict(groups.filter("held_out")).selectExpr(
        "coalesce(sum(rows), 0) AS held_out_rows",
        "sqrt(sum(rows * (variance + pow(log_score - log_estimate, 2))) / sum(rows)) AS log_rmse",
    )
    clamped_score = f"exp(sign(log_estimate) * least(abs(log_estimate), {LOG_LIMIT}))"
    estimates = model.predict(servers).selectExpr(
        "row_id", "known_specint", f"{clamped_score} AS predicted_specint"
    )
    return estimates, metrics
