"""Audio feature analysis: track style clustering and popularity regression."""

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, avg, col, expr, get, inline, lit

from tallyhouse.operators.tuning import prevent_filter_pushdown
from tallyhouse.plans.charts.entries import AUDIO_MEASURES
from tallyhouse.sources.scratch import materialize

NUM_STYLES = 6
_SUBCLUSTERS_PER_STYLE = 5
_SEED = 7
# K-means converges when no centroid moves further than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.05
# A stddev-to-mean ratio or correlation eigenvalue this small is treated as floating-point noise.
_RELATIVE_TOLERANCE = 1e-11


def build_track_profiles(entries: DataFrame) -> DataFrame:
    """Average the audio measures per track, skipping entries with any null measure."""
    complete_entries = _drop_incomplete_entries(entries, "track_id")
    # Skip averaging for constant values, so that identical tracks get exactly equal means.
    means = [
        expr(f"if(min({m}) = max({m}), min({m}), avg({m})) AS {m}")
        for m in AUDIO_MEASURES
    ]
    return complete_entries.groupBy("track_id").agg(
        F.count("*").alias("entries"), *means
    )


def assign_style_clusters(
    profiles: DataFrame, num_styles: int = NUM_STYLES
) -> DataFrame:
    """Cluster tracks on standardized measures, adding a ``cluster`` from 0 to ``num_styles - 1``.

    K-means with a small k often places two centroids in one style. To avoid this, it runs once
    with a larger k and the subclusters are merged by Ward linkage, with no extra pass on the data.
    """
    profiles = materialize(profiles)
    stats = profiles.selectExpr(
        "count(*) AS tracks",
        f"array({', '.join(f'avg({m})' for m in AUDIO_MEASURES)}) AS means",
        f"array({', '.join(f'stddev_pop({m})' for m in AUDIO_MEASURES)}) AS spreads",
    ).first()
    if not stats.tracks:
        return profiles.withColumn("cluster", lit(0))
    z_scores = [
        (
            (col(name) - mean) / stddev
            if stddev > _RELATIVE_TOLERANCE * abs(mean)
            else lit(0.0)
        )
        for name, mean, stddev in zip(AUDIO_MEASURES, stats.means, stats.spreads)
    ]
    features = profiles.withColumn("features", array_to_vector(array(*z_scores)))
    model = KMeans(
        k=num_styles * _SUBCLUSTERS_PER_STYLE, initSteps=num_styles - 1, seed=_SEED
    )
    model = model.setTol(_CONVERGENCE_TOLERANCE).setMaxIter(2**31 - 1).fit(features)
    style_ids = _merge_clusters(
        model.clusterCenters(), model.summary.clusterSizes, num_styles
    )
    cluster = get(lit(style_ids), col("prediction")).alias("cluster")
    return model.transform(features).select(*profiles.columns, cluster)


def _merge_clusters(
    centroids: list[np.ndarray], sizes: list[int], num_styles: int
) -> list[int]:
    """Map each subcluster to one of at most ``num_styles`` style ids using Ward linkage."""
    clusters = {
        (i,): (centroid, size)
        for i, (centroid, size) in enumerate(zip(centroids, sizes))
        if size
    }

    def ward_cost(pair: tuple) -> float:
        (centroid_a, size_a), (centroid_b, size_b) = map(clusters.get, pair)
        return (
            size_a
            * size_b
            / (size_a + size_b)
            * float(np.sum((centroid_a - centroid_b) ** 2))
        )

    while len(clusters) > num_styles:
        a, b = min(combinations(clusters, 2), key=ward_cost)
        pair_centroids, weights = zip(clusters.pop(a), clusters.pop(b))
        clusters[a + b] = np.average(pair_centroids, axis=0, weights=weights), sum(
            weights
        )
    style_by_subcluster = {
        i: style for style, members in enumerate(clusters) for i in members
    }
    return [style_by_subcluster.get(i, 0) for i in range(len(centroids))]


def style_centres(clustered_profiles: DataFrame) -> DataFrame:
    """Return each cluster's track count and its centroid in the original, unscaled units."""
    means = [avg(name).alias(name) for name in AUDIO_MEASURES]
    return clustered_profiles.groupBy("cluster").agg(
        F.count("*").alias("tracks"), *means
    )


def fit_popularity_regression(entries: DataFrame) -> DataFrame:
    """Regress popularity on the audio measures (OLS); coefficients are null if not unique.

    A single aggregation computes the Gram matrix, leaving ten normal equations to solve.
    Columns are first shifted by the values of one row to avoid catastrophic cancellation.
    """
    columns = [*AUDIO_MEASURES, "song_popularity"]
    complete_entries = _drop_incomplete_entries(entries, "song_popularity").select(
        columns
    )
    offsets = np.array(complete_entries.first() or [0] * len(columns), dtype=float)
    shifted_cols = [
        col(name) - offset for name, offset in zip(columns, offsets.tolist())
    ]
    names = ["one", *columns]
    upper_indices = np.triu_indices(len(names))
    product_sums = [
        f"coalesce(sum({names[i]} * {names[j]}), 0)" for i, j in zip(*upper_indices)
    ]
    gram = np.zeros((len(names), len(names)))
    design_matrix = complete_entries.select(lit(1.0), *shifted_cols).toDF(*names)
    gram[upper_indices] = gram.T[upper_indices] = design_matrix.selectExpr(
        product_sums
    ).first()

    terms = ["intercept", *AUDIO_MEASURES]
    count = int(gram[0, 0])
    coefficients = None
    if count >= len(terms):
        means = gram[0, 1:] / count
        covariance = gram[1:, 1:] / count - np.outer(means, means)
        coefficients = _solve_least_squares(offsets + means, covariance)
    term_coefficients = arrays_zip(
        lit(terms).alias("term"),
        lit(coefficients or [None] * len(terms))
        .cast("array<double>")
        .alias("coefficient"),
    )
    row_count = lit(count).cast("bigint").alias("row_count")
    return entries.sparkSession.range(1, numPartitions=1).select(
        inline(term_coefficients), row_count
    )


def _solve_least_squares(
    means: np.ndarray, covariance: np.ndarray
) -> list[float] | None:
    """Solve for the last variable's intercept and slopes using the correlation matrix."""
    variance = np.diag(covariance)[:-1]
    if not np.isfinite(covariance).all() or (variance <= 0).any():
        return None
    stddev = np.sqrt(variance)
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _RELATIVE_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddev) / stddev
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def _drop_incomplete_entries(entries: DataFrame, extra_col: str) -> DataFrame:
    required_cols = [extra_col, *AUDIO_MEASURES]
    return prevent_filter_pushdown(
        entries.select(required_cols), required_cols
    ).na.drop()
