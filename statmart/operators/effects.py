"""Ridge regression with crossed member and group effects, for any number of members and groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from statmart.operators.joins import HotKeys, salted_join
from statmart.sources.scratch import as_one_step, materialize, materialize_with_metrics

_MAX_ITERATIONS = 1_000
_MIN_RELATIVE_ERROR = 1e-13


def fit_crossed_effects(
    cells: DataFrame, penalty: float, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Minimise `sum(weight * (value - member's effect - group's effect) ** 2) + penalty * sum(effect ** 2)`.

    `cells` has one row per (`member`, `group`), with a positive `weight` and a `value`, and is scanned twice. Returns
    a member DataFrame and a group DataFrame, each with the total `weight` and the `effect`, accurate to `tolerance`.

    Member effects have a closed form given the group effects. Eliminating them leaves one equation per group, coupled
    only through members that belong to multiple groups, so only those members' cells are used in the iterative solve.
    """
    weight = col("weight")
    value = col("value")
    damping = col("damping")
    members = cells.groupBy("member").agg(
        (1 / (F.sum(weight) + penalty)).alias("damping"),
        F.sum(weight * value).alias("member_sum"),
        (count("*") > 1).alias("shared"),
    )
    cells = materialize(salted_join(cells, members, ["member"]), partition_by="shared")
    self_coupling = weight * weight * damping
    equations = cells.groupBy("group").agg(
        F.sum(weight).alias("weight"),
        (penalty + F.sum(weight - self_coupling)).alias("diagonal"),
        (
            penalty + F.sum(weight - when(col("shared"), 0).otherwise(self_coupling))
        ).alias("uncoupled"),
        (penalty + penalty * F.sum(weight * damping)).alias("row_sum"),
        F.sum(weight * (value - damping * col("member_sum"))).alias("residual"),
    )
    groups = _solve_conjugate_gradient(
        materialize(equations), cells.filter("shared"), tolerance
    )
    cells_with_effects = salted_join(cells, groups.select("group", "effect"), ["group"])
    members = cells_with_effects.groupBy("member").agg(
        F.sum(weight).alias("weight"),
        F.sum(damping * weight * (value - col("effect"))).alias("effect"),
    )
    return members, groups


@as_one_step
def _solve_conjugate_gradient(
    equations: DataFrame, shared_df: DataFrame, tolerance: float
) -> DataFrame:
    """Solve the group equations by conjugate gradient with a Jacobi (diagonal) preconditioner.

    The matrix has non-positive off-diagonal entries and positive row sums, so each effect's error is bounded by the
    maximum `|residual| / row_sum`. The stopping criterion is therefore a guaranteed error bound.
    """
    hot_groups = HotKeys.find(shared_df, ["group"])
    hot_members = HotKeys.find(shared_df, ["member"])
    weight, residual, direction, matvec = map(
        col, ("weight", "residual", "direction", "image")
    )
    preconditioned = residual / col("diagonal")

    def compute_residual_metrics(state: DataFrame) -> tuple[float, float]:
        return state.agg(
            F.sum(residual * preconditioned), F.max(F.abs(residual) / col("row_sum"))
        ).first()

    def with_matvec(state: DataFrame) -> DataFrame:
        member_sums = hot_groups.join(
            shared_df, state.select("group", "direction")
        ).groupBy("member")
        member_sums = member_sums.agg(
            F.sum(col("damping") * weight * direction).alias("pull")
        )
        coupling = (
            hot_members.join(shared_df, member_sums)
            .groupBy("group")
            .agg(F.sum(weight * col("pull")).alias("coupling"))
        )
        product = col("uncoupled") * direction - coalesce("coupling", lit(0.0))
        return (
            state.join(coupling, "group", "left")
            .withColumn("image", product)
            .drop("coupling")
        )

    state = equations.withColumns({"effect": lit(0.0), "direction": preconditioned})
    rho, error = compute_residual_metrics(state)
    threshold = max(tolerance, (error or 0) * _MIN_RELATIVE_ERROR)
    for _ in range(_MAX_ITERATIONS):
        if (error or 0) <= threshold:
            return state.select("group", "weight", "effect")
        state, metrics = materialize_with_metrics(
            with_matvec(state), curvature=F.sum(direction * matvec)
        )
        step = rho / metrics["curvature"]
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        prev_rho, (rho, error) = rho, compute_residual_metrics(state)
        state = state.withColumn(
            "direction", preconditioned + rho / prev_rho * direction
        )
    raise ArithmeticError(
        f"The effects are still uncertain by {error} after {_MAX_ITERATIONS} iterations"
    )
