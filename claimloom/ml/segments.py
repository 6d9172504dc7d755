"""K-means segmentation of members by medical and pharmacy utilization."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from claimloom.analytics.cost import group_by_member
from claimloom.functions.claims import is_approved
from claimloom.functions.dates import in_year
from claimloom.functions.money import MONEY_TOTAL_TYPE, total
from claimloom.sources.storage import materialize

UTILIZATION_COLUMNS = ("medical_paid", "claim_count", "pharmacy_paid", "rx_count")
MAX_FIT_ATTEMPTS = 10


def compute_yearly_utilization(
    members: DataFrame, claims: DataFrame, fills: DataFrame, year: int
) -> DataFrame:
    """Aggregate each member's approved claims and all pharmacy fills in ``year``. Missing or negative totals are 0."""
    medical = group_by_member(
        claims.where(is_approved() & in_year("service_date", year))
    ).agg(
        total("paid_amt").alias("medical_paid"),
        count_distinct("claim_id").alias("claim_count"),
    )
    pharmacy = group_by_member(fills.where(in_year("fill_date", year))).agg(
        total("paid_amt").alias("pharmacy_paid"),
        count_distinct("rx_id").alias("rx_count"),
    )
    return (
        members.select("member_id")
        .distinct()
        .join(medical, "member_id", "left")
        .join(pharmacy, "member_id", "left")
        .withColumns(
            {
                name: greatest(name, lit(0)).cast(MONEY_TOTAL_TYPE)
                for name in ("medical_paid", "pharmacy_paid")
            }
        )
        .fillna(0, ["claim_count", "rx_count"])
    )


def member_segments(
    utilization: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` to the output of ``compute_yearly_utilization``, numbered from 0 by increasing utilization.

    Members are clustered on the four utilization metrics, log-transformed and standardized over all members.
    """
    utilization = materialize(utilization)
    log_cols = [log1p(name) for name in UTILIZATION_COLUMNS]
    stats = utilization.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    scaled_cols = [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
        if has_variance
    ]
    if not scaled_cols:
        return utilization.withColumn("segment", lit(0))
    features = array_to_vector(array(*scaled_cols)).alias("features")
    # Many members have identical (often zero) utilization, so collapse duplicates into weighted points.
    model = _fit_kmeans(
        materialize(utilization.groupBy(*UTILIZATION_COLUMNS).count()).select(
            features, "count"
        ),
        num_segments,
        seed,
    )
    centroid_sums = [center.sum() for center in model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = (array_position(lit(cluster_order), F.col("prediction")) - 1).cast("int")
    return model.transform(utilization.select("*", features)).select(
        *utilization.columns, segment.alias("segment")
    )


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    expected_clusters = min(num_segments, points.count())
    for attempt in range(MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_segments,
            weightCol="count",
            seed=seed + attempt,
            maxIter=100,
            tol=5e-3,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return model
    raise RuntimeError(
        f"k-means left a segment empty in each of {MAX_FIT_ATTEMPTS} starts"
    )
