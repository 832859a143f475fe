"""K-Means using Lloyd's algorithm, with results that are independent of data partitioning.

Each iteration is a single aggregation over the points that returns one row per cluster. All models being
fitted share that pass, even across different populations. MLlib's K-Means can neither share passes nor, from
Python, accept initial centres.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, sqrt

from tillroll.functions import geometry
from tillroll.operators.clustering import seeding
from tillroll.operators.clustering.packed_points import (
    PackedPoints,
    compute_cluster_totals,
    packed,
)
from tillroll.operators.clustering.points import Points
from tillroll.operators.order_statistics import select_values_at_positions
from tillroll.runtime.concurrency import run_concurrently
from tillroll.sources.tables import create_small_table

MAX_ITERATIONS = 300

# A fit has converged once the sum of squared centre shifts is at most this value.
TOLERANCE = 1e-4

# Shifts below the tolerance can still matter for very tight clusters, so a seeded fit continues while its
# inertia improves by more than this fraction.
_MIN_INERTIA_IMPROVEMENT = 1e-4

# Beyond this many decimals a mean depends on the order in which partial sums were merged.
_ROUNDING_DECIMALS = 12


class KMeansTrial(NamedTuple):
    """Parameters of one model to fit: the number of clusters, the initialization seed and the population."""

    k: int
    seed: int = 42
    population: int = 0


class KMeansFit(NamedTuple):
    """Cluster centres, one per row, with the size, mean and inertia of the points assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertias: np.ndarray

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())

    @property
    def move(self) -> float:
        """The total centre shift: the sum of squared distances from each centre to its cluster mean."""
        return float(np.square(self.means - self.centres).sum())

    @property
    def gain(self) -> float:
        """The reduction in inertia from moving each centre to its cluster mean."""
        return float(self.sizes @ np.square(self.means - self.centres).sum(axis=1))


def assign_for_models(
    df: DataFrame,
    axes: Sequence[str],
    models: Mapping[int, np.ndarray],
    populations: Sequence[int] | None = None,
) -> DataFrame:
    """Return one row per input row and ``model``, with the nearest ``cluster_id`` and its ``squared_distance``.

    Ties go to the lowest id. Both columns are null if a coordinate is null or the model has no centres. If
    ``populations`` is given, model i applies only to rows whose ``population`` is ``populations[i]``.
    """
    # Pass the centres as data so the generated code is identical in every iteration and compiles only once.
    models_by_population = [[] for _ in range(max(populations or [0]) + 1)]
    for model_id, centres in models.items():
        models_by_population[populations[model_id] if populations else 0].append(
            {"model": model_id, "_centres": centres.ravel().tolist()}
        )
    models_expr = f"from_json('{json.dumps(models_by_population)}', 'array<array<struct<model: int, _centres: array<double>>>>')"
    with_centres_df = df.selectExpr(
        "*", f"inline(get({models_expr}, {'population' if populations else 0}))"
    )
    distance_exprs = {
        f"_to_{cluster_id}": geometry.squared_distance(
            axes,
            [
                f"get(_centres, {cluster_id * len(axes) + offset})"
                for offset in range(len(axes))
            ],
        )
        for cluster_id in range(max(2, *map(len, models.values())))
    }
    min_distance_expr = f"least({', '.join(distance_exprs)})"
    when_clauses = " ".join(
        f"WHEN {name} THEN {cluster_id}"
        for cluster_id, name in enumerate(distance_exprs)
    )
    return (
        with_centres_df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in distance_exprs.items())
        )
        .selectExpr("*", f"{min_distance_expr} AS squared_distance")
        .selectExpr(
            f"* EXCEPT (_centres, {', '.join(distance_exprs)})",
            f"CASE squared_distance {when_clauses} END AS cluster_id",
        )
    )


def assign(df: DataFrame, axes: Sequence[str], centres: np.ndarray) -> DataFrame:
    """Add ``cluster_id`` and ``centre_distance`` for a single model."""
    assigned_df = assign_for_models(df, axes, {0: centres})
    return assigned_df.withColumn("centre_distance", sqrt("squared_distance")).drop(
        "model", "squared_distance"
    )


def init_quantile_centres(points: Points, k: int) -> np.ndarray:
    """Return the middle point of each of ``k`` equal-sized customer buckets, ordered by spend and then id."""
    return _init_quantile_centres_by_population(as_single_population(points), [k]).get(
        (0, k), np.empty((0, len(points.axes)))
    )


def as_single_population(points: Points) -> Points:
    return points._replace(table=points.table.withColumn("population", lit(0)))


def fit_from_centres(
    points: Points, centres: np.ndarray, max_iterations: int = MAX_ITERATIONS
) -> np.ndarray:
    """Run Lloyd's algorithm from the given centres and return the final ones. Empty clusters keep their centre."""
    if not len(centres):
        return centres
    with packed(as_single_population(points)) as packed_points:
        for _ in range(max_iterations):
            fit = _run_lloyd_iteration(packed_points, {0: centres})[0]
            centres = fit.means
            if fit.move <= TOLERANCE:
                break
    return centres


def fit_models(
    points: Points, initial_centres: Mapping[int, np.ndarray]
) -> dict[int, KMeansFit]:
    """Fit several models in shared passes. An empty cluster is relocated to the point farthest from any centre."""
    with packed(as_single_population(points)) as packed_points:
        return _fit_until_converged(packed_points, initial_centres)


def fit_trials(
    points: Points, trials: Sequence[KMeansTrial], above_k_only: bool = True
) -> dict[int, KMeansFit]:
    """Fit each trial to the points of its ``population`` and return the fits keyed by trial index.

    Every k is also fitted from the centres of ``init_quantile_centres`` and the fit with the lower inertia is
    kept, so a poor seed never does worse than that baseline. Populations with at most k distinct points are
    skipped, unless ``above_k_only`` is false, in which case each distinct point becomes a centre. Clusters are
    numbered in the order of their centres' coordinates.
    """
    k_values = sorted({trial.k for trial in trials})
    with packed(points) as packed_points:
        summaries, quantile_centres = run_concurrently(
            lambda: seeding.build_grid_summaries(
                points.table, points.axes, max(k_values)
            ),
            lambda: _init_quantile_centres_by_population(points, k_values),
        )
        baseline_keys = [
            (population, k)
            for population, k in quantile_centres
            if k < len(summaries[population].weights)
        ]

        def fit_seeded_models() -> dict[int, KMeansFit]:
            initial_centres = {
                trial_index: seeding.choose_initial_centres(
                    summaries[population], k, seed
                )
                for trial_index, (k, seed, population) in enumerate(trials)
                if (population, k)
                in (baseline_keys if above_k_only else quantile_centres)
            }
            return _fit_until_converged(
                packed_points, initial_centres, [trial.population for trial in trials]
            )

        def fit_baseline_models() -> dict[tuple[int, int], KMeansFit]:
            fits = _fit_until_converged(
                packed_points,
                dict(enumerate(map(quantile_centres.get, baseline_keys))),
                [population for population, _ in baseline_keys],
            )
            return {baseline_keys[model_id]: fit for model_id, fit in fits.items()}

        seeded_fits, baseline_fits = run_concurrently(
            fit_seeded_models, fit_baseline_models
        )
    return {
        trial_index: _select_best_fit(
            fit,
            baseline_fits.get(
                (trials[trial_index].population, trials[trial_index].k), fit
            ),
        )
        for trial_index, fit in seeded_fits.items()
    }


def fit(points: Points, k: int, seed: int = 42) -> np.ndarray:
    """Fit a seeded model and return its centres. With fewer than ``k`` distinct points, each becomes a centre."""
    fits = fit_trials(
        as_single_population(points), [KMeansTrial(k, seed)], above_k_only=False
    )
    return fits[0].centres if fits else np.empty((0, len(points.axes)))


def centres_to_dataframe(
    spark: SparkSession, centres: np.ndarray, axes: Sequence[str]
) -> DataFrame:
    """Return one row per ``cluster_id`` with the coordinates of its centre."""
    schema = ", ".join(["cluster_id int", *(f"{axis} double" for axis in axes)])
    return create_small_table(
        spark,
        [(cluster_id, *centre) for cluster_id, centre in enumerate(centres.tolist())],
        schema,
    )


def _init_quantile_centres_by_population(
    points: Points, k_values: Sequence[int]
) -> dict[tuple[int, int], np.ndarray]:
    """Return quantile centres per population and k from a single ranking by spend, or by the last axis if absent."""
    order_col = "monetary" if "monetary" in points.table.columns else points.axes[-1]
    midpoint_exprs = [
        (k, f"{2 * bucket + 1} * group_size DIV {2 * k}")
        for k in k_values
        for bucket in range(k)
    ]
    midpoints_df = select_values_at_positions(
        points.table,
        [order_col],
        [expr for _, expr in midpoint_exprs],
        ["population"],
        points.axes,
        points.rows,
    )
    initial_centres = {}
    for population, slot, *position in sorted(
        midpoints_df.select("population", "slot", *points.axes).collect()
    ):
        initial_centres.setdefault((population, midpoint_exprs[slot][0]), []).append(
            position
        )
    return {key: np.array(positions) for key, positions in initial_centres.items()}


def _select_best_fit(*fits: KMeansFit) -> KMeansFit:
    """Return the lowest-inertia fit, preferring those without empty clusters, with clusters in coordinate order."""
    best_fit = min(
        fits, key=lambda fit: (not fit.sizes.all(), float(f"{fit.inertia:.9g}"))
    )
    return KMeansFit(*(values[np.lexsort(best_fit.centres.T)] for values in best_fit))


def _fit_until_converged(
    packed_points: PackedPoints,
    initial_centres: Mapping[int, np.ndarray],
    populations: Sequence[int] | None = None,
) -> dict[int, KMeansFit]:
    fits: dict[int, KMeansFit] = {}
    active_models = {
        model_id: centres
        for model_id, centres in initial_centres.items()
        if len(centres)
    }
    for _ in range(MAX_ITERATIONS):
        if not active_models:
            break
        latest_fits = _run_lloyd_iteration(packed_points, active_models, populations)
        active_models = {}
        fits.update(latest_fits)
        for model_id, fit in latest_fits.items():
            if fit.move <= TOLERANCE and not fit.sizes.all():
                active_models[model_id] = _relocate_empty_centres(
                    packed_points.points,
                    populations[model_id] if populations else 0,
                    fit,
                )
            elif (
                fit.move > TOLERANCE
                or fit.gain > _MIN_INERTIA_IMPROVEMENT * fit.inertia
            ):
                active_models[model_id] = fit.means
    return fits


def _run_lloyd_iteration(
    packed_points: PackedPoints,
    models: Mapping[int, np.ndarray],
    populations: Sequence[int] | None = None,
) -> dict[int, KMeansFit]:
    cluster_rows = _aggregate_clusters(packed_points, models, populations).collect()
    fits = {
        model_id: KMeansFit(
            centres, np.zeros(len(centres), int), centres.copy(), np.zeros(len(centres))
        )
        for model_id, centres in models.items()
    }
    for model_id, cluster_id, size, inertia, *axis_sums in cluster_rows:
        fits[model_id].sizes[cluster_id] = size
        fits[model_id].inertias[cluster_id] = inertia
        # Leave a zero-inertia centre unchanged, or rounding would hand its points to an empty duplicate centre.
        if inertia > 0:
            fits[model_id].means[cluster_id] = np.round(
                np.array(axis_sums) / size, _ROUNDING_DECIMALS
            )
    return fits


def _aggregate_clusters(
    packed_points: PackedPoints,
    models: Mapping[int, np.ndarray],
    populations: Sequence[int] | None,
) -> DataFrame:
    """Compute the size, inertia and per-axis coordinate sums for each model and cluster."""
    if packed_points.blocks is None:
        df = packed_points.points.table
        axes = packed_points.points.axes
        grouped = assign_for_models(df, axes, models, populations).groupBy(
            "model", "cluster_id"
        )
        return grouped.agg(
            count("*"),
            *(F.expr(f"sum({name})") for name in ("squared_distance", *axes)),
        )
    models_by_population: dict[int, dict[int, np.ndarray]] = {}
    for model_id, centres in models.items():
        models_by_population.setdefault(
            populations[model_id] if populations else 0, {}
        )[model_id] = centres
    return compute_cluster_totals(packed_points, models_by_population)


def _relocate_empty_centres(
    points: Points, population: int, fit: KMeansFit
) -> np.ndarray:
    axes = points.axes
    assigned_df = assign(
        points.table.filter(col("population") == population),
        axes,
        fit.means[fit.sizes > 0],
    )
    centres = fit.means.copy()
    centres[fit.sizes.argmin()] = (
        assigned_df.orderBy(desc("centre_distance"), *axes).select(*axes).first()
    )
    return centres
