"""Market segmentation: cluster zips by their yearly growth profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.skew import checkpoint_and_measure
from monthwise.functions.arrays import inclusive_range, array_count_non_null, array_sum
from monthwise.functions.months import MONTHS_PER_YEAR
from monthwise.functions.numbers import clamp
from monthwise.operators.series import collect_month_values
from monthwise.settings import TIMELINE, Timeline

_MAX_ITERATIONS = 200
# K-means has converged once no centroid moves further than this, in units of log growth.
_CONVERGENCE_TOLERANCE = 5e-4


def yearly_growth_profiles(
    panel: DataFrame, years: int, max_growth: float, timeline: Timeline
) -> DataFrame:
    """Return yearly log growth over the `years` up to the cut-off as `shape`, for complete zips."""
    months = range(
        timeline.last_train - MONTHS_PER_YEAR * years,
        timeline.last_train + 1,
        MONTHS_PER_YEAR,
    )
    profile = F.transform(
        inclusive_range(1, years),
        lambda year: clamp(
            F.ln(F.get("target", year)) - F.ln(F.get("target", year - 1)), max_growth
        ),
    )
    complete = collect_month_values(panel, months, positive=True).filter(
        array_count_non_null("target") == len(months)
    )
    return complete.select("zip", profile.alias("shape"))


def cluster_markets(
    panel: DataFrame,
    num_clusters: int = 8,
    years: int = 12,
    max_growth: float = 0.3,
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """Cluster zips by k-means on their yearly log growth, clamped to +/- `max_growth`.

    `distance` is the Euclidean distance from a zip's profile to its cluster centroid.
    """
    profiles = checkpoint_and_measure(
        yearly_growth_profiles(panel, years, max_growth, timeline)
    )
    clustered = profiles.frame.withColumn("cluster_no", F.lit(0))
    if profiles.rows:
        features = profiles.frame.withColumn("features", array_to_vector("shape"))
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
            seed=0,
            solver="row",
        )
        clustered = (
            kmeans.setPredictionCol("cluster_no").fit(features).transform(features)
        )
    mean_profile = F.array(*(F.avg(F.get("shape", year)) for year in range(years)))
    # Safe to broadcast: one row per cluster.
    centroids = F.broadcast(
        clustered.groupBy("cluster_no").agg(mean_profile.alias("centre"))
    )
    deltas = F.zip_with("shape", "centre", lambda value, mean: value - mean)
    distance = F.sqrt(array_sum(deltas, lambda delta: delta * delta))
    return clustered.join(centroids, "cluster_no").select(
        "zip", "cluster_no", distance.alias("distance")
    )
