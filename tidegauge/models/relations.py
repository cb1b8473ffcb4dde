"""k-means clustering and PCA component weights for country pairs in the worldwide feed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, read_table
from tidegauge.models.passes import sum_batch_statistics
from tidegauge.operators.events import COUNTRY_PAIR, with_country_pair
from tidegauge.operators.filters import is_between_countries, is_hostile
from tidegauge.operators.index import COMPONENTS, WEIGHT_COLUMNS
from tidegauge.plans.variants import all_pairs_index
from tidegauge.runtime import materialise, register_pickle_by_value
from tidegauge.vocabulary import ROOT_CODES

register_pickle_by_value(__name__)

MIN_COMPONENT_RANGE = 1e-9

# k-means is prone to local minima, so each pass over the data updates many initialisations at once.
NUM_TRIALS = 40
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-3

# Shares and squared distances are summed in fixed point. All three-letter code pairs fit in int64.
_FIXED_POINT_SCALE = 1 << 34


def _first_principal_components(
    batches: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        covariance = np.stack(pairs.pop("covariance")).reshape(
            -1, len(COMPONENTS), len(COMPONENTS)
        )
        std = np.sqrt(np.diagonal(covariance, axis1=1, axis2=2))
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / std[:, :, None] / std[:, None, :]
        )
        weights = dict(zip(WEIGHT_COLUMNS, eigenvectors[:, :, -1].T ** 2))
        yield pairs.assign(**weights, explained=eigenvalues[:, -1] / len(COMPONENTS))


def compute_pca_weights(indices: DataFrame, min_months: int = 12) -> DataFrame:
    """Return, per pair, the three index components' squared loadings on the first PCA axis."""
    covariance = F.array(
        *(F.covar_pop(row, column) for row in COMPONENTS for column in COMPONENTS)
    )
    moments = (
        indices.filter("index_value IS NOT NULL")
        .groupBy(*COUNTRY_PAIR)
        .agg(
            F.count("*").alias("months"),
            F.least(*(F.max(name) - F.min(name) for name in COMPONENTS)).alias(
                "least_range"
            ),
            covariance.alias("covariance"),
        )
    )
    is_usable = (F.col("months") >= min_months) & (
        F.col("least_range") >= MIN_COMPONENT_RANGE
    )
    weight_fields = ", ".join(f"{name} DOUBLE" for name in WEIGHT_COLUMNS)
    schema = f"country_a STRING, country_b STRING, months BIGINT, {weight_fields}, explained DOUBLE"
    return (
        moments.filter(is_usable)
        .drop("least_range")
        .mapInPandas(_first_principal_components, schema)
    )


def compute_code_distributions(feed: DataFrame, min_reports: int = 20) -> DataFrame:
    """Return each country pair's distribution of reports over root codes, as `mix`."""
    valid_reports = feed.filter(
        F.col("root_code").isin(*ROOT_CODES) & is_between_countries()
    )
    report_count = F.count("*")
    root_code = F.col("root_code")
    shares = (F.count_if(root_code == code) / report_count for code in ROOT_CODES)
    distributions = (
        with_country_pair(valid_reports)
        .groupBy(*COUNTRY_PAIR)
        .agg(
            report_count.alias("reports"),
            (F.count_if(is_hostile()) / report_count).alias("hostile_share"),
            F.array(*shares).alias("mix"),
        )
    )
    return distributions.filter(F.col("reports") >= min_reports)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)


def _sample_next_centroids(
    distributions: DataFrame, centroids: np.ndarray
) -> np.ndarray | None:
    """Sample one more centroid per trial, weighted by squared distance to the nearest centroid.

    Each point's weight is divided by an exponential variate derived from its hash, and the highest
    score is selected. Returns None once every distinct point is a centroid.
    """

    def select_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, variates = _to_matrix(batch["mix"]), _to_matrix(batch["lengths"]).T
            min_distances = [
                _squared_distances(points, c).min(axis=1, initial=2.0)
                for c in centroids
            ]
            scores = min_distances * batch["pairs"].to_numpy() / variates
            best_points = batch["mix"].take(scores.argmax(axis=1))
            yield pa.record_batch(
                {
                    "trial": np.arange(len(centroids)),
                    "pace": scores.max(axis=1),
                    "mix": best_points,
                }
            )

    uniform_sql = (
        f"(pmod(xxhash64(mix, trial, {centroids.shape[1]}), {2**52}) + 0.5D) / {2**52}"
    )
    variates = F.expr(
        f"transform(sequence(1, {len(centroids)}), trial -> -ln({uniform_sql}))"
    )
    candidates = distributions.withColumn("lengths", variates).mapInArrow(
        select_candidates, "trial BIGINT, pace DOUBLE, mix ARRAY<DOUBLE>"
    )
    best_points = (
        candidates.filter("pace > 0")
        .groupBy("trial")
        .agg(F.max(F.struct("pace", "mix"))["mix"])
    )
    sampled = [point for _, point in sorted(best_points.collect())]
    return np.array(sampled)[:, None, :] if sampled else None


def _compute_cluster_stats(
    distributions: DataFrame, centroids: np.ndarray
) -> np.ndarray:
    """Return the weighted count, cost and vector sum of the assigned points per trial and centroid."""
    shape = (*centroids.shape[:2], centroids.shape[2] + 2)

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        points = _to_matrix(batch["mix"])
        sums = np.zeros(shape, np.int64)
        for trial, trial_centroids in enumerate(centroids):
            distances = _squared_distances(points, trial_centroids)
            values = np.column_stack(
                [np.ones(len(points)), distances.min(axis=1), points]
            )
            membership = (
                distances.argmin(axis=1) == np.arange(len(trial_centroids))[:, None]
            )
            fixed_point = np.rint(_FIXED_POINT_SCALE * values).astype(np.int64)
            sums[trial] = (membership * batch["pairs"].to_numpy()) @ fixed_point
        return sums

    return (
        sum_batch_statistics(distributions, compute_batch_stats, shape)
        / _FIXED_POINT_SCALE
    )


def _fit_kmeans(distributions: DataFrame, num_clusters: int) -> np.ndarray:
    """Fit k-means++ (Arthur and Vassilvitskii, 2007) on distinct points, weighted by `pairs`."""
    centroids = np.zeros((NUM_TRIALS, 0, len(ROOT_CODES)))
    while (
        centroids.shape[1] < num_clusters
        and (sampled := _sample_next_centroids(distributions, centroids)) is not None
    ):
        centroids = np.hstack([centroids, sampled])

    best_centroids = centroids[0]
    best_cost = np.inf
    costs = np.full(NUM_TRIALS, np.inf)
    for _ in range(MAX_ITERATIONS):
        if not centroids.size:
            break
        sums = _compute_cluster_stats(distributions, centroids)
        previous_costs = costs
        costs = np.where(sums[:, :, 0].all(axis=1), sums[:, :, 1].sum(axis=1), np.inf)
        if costs.min() < best_cost:
            best_centroids = centroids[costs.argmin()]
            best_cost = costs.min()
        improving = costs < previous_costs * (1 - CONVERGENCE_TOLERANCE)
        centroids = sums[improving, :, 2:] / sums[improving, :, :1]
        costs = costs[improving]
    return np.array(sorted(best_centroids.tolist()))


def cluster_code_distributions(
    distributions: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster `compute_code_distributions` output by k-means, adding `distance` to the cluster mean."""
    distributions = materialise(distributions, "mixes")
    distinct = materialise(
        distributions.groupBy("mix").agg(F.count("*").alias("pairs")), "distinct-mixes"
    )
    centroids = _fit_kmeans(distinct, num_clusters)

    def assign_cluster(points: pa.Array) -> pa.Array:
        return pa.array(
            _squared_distances(_to_matrix(points), centroids).argmin(axis=1), pa.int32()
        )

    assigned = distributions.withColumn(
        "cluster_id", F.arrow_udf(assign_cluster, "INT")("mix")
    )
    mean = F.array(*(F.avg(F.get("mix", i)) for i in range(len(ROOT_CODES))))
    cluster_means = assigned.groupBy("cluster_id").agg(mean.alias("mean"))
    squared_diffs = F.zip_with(
        "mix", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    joined = assigned.join(F.broadcast(cluster_means), "cluster_id")
    return joined.select(*assigned.columns, distance.alias("distance")).drop("mix")


def learned_component_weights(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Derive component weights from each pair's data, as an alternative to the manually set ones."""
    return compute_pca_weights(all_pairs_index(spark, data_dir))


def pair_behaviour_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster country pairs by root code distribution, to find pairs similar to the monitored ones."""
    return cluster_code_distributions(
        compute_code_distributions(read_table(spark, data_dir, "feed_reports"))
    )
