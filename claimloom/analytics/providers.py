"""Provider utilization and cost compared with peers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if

from claimloom.functions.claims import is_approved, is_denied, all_not_null
from claimloom.functions.money import cents, cents_to_dollars, mean, mean_to_cents
from claimloom.operators.ranking import rank_values
from claimloom.operators.skew import join_parent
from claimloom.sources.storage import materialize


def compute_provider_utilization(
    providers: DataFrame, claims: DataFrame, fills: DataFrame
) -> DataFrame:
    """Aggregate claims, denials, patients, payments and prescriptions per provider, including those with none.

    Distinct counts shuffle by both provider and the counted ID, which avoids skew from high-volume providers.
    """
    billing = (
        claims.groupBy("provider_id", "claim_id")
        .agg(
            bool_or(is_denied()).alias("denied"),
            F.sum(cents("billed_amt")).alias("billed"),
            F.sum(cents("paid_amt")).alias("paid"),
        )
        .groupBy("provider_id")
        .agg(
            count("*").alias("claim_count"),
            count_if("denied").alias("denied_count"),
            cents_to_dollars(F.sum("billed")).alias("total_billed_amount"),
            cents_to_dollars(F.sum("paid")).alias("total_paid_amount"),
        )
    )
    patient_counts = claims.groupBy("provider_id").agg(
        count_distinct("member_id").alias("patient_count")
    )
    rx_counts = fills.groupBy(col("prescriber_id").alias("provider_id")).agg(
        count_distinct("rx_id").alias("rx_count")
    )
    count_columns = ["claim_count", "denied_count", "patient_count"]
    return (
        providers.select("provider_id")
        .distinct()
        .join(billing, "provider_id", "left")
        .join(patient_counts, "provider_id", "left")
        .join(rx_counts, "provider_id", "left")
        .fillna(0, [*count_columns, "rx_count"])
        .select(
            "provider_id",
            *count_columns,
            "total_billed_amount",
            "total_paid_amount",
            "rx_count",
        )
    )


def provider_efficiency(providers: DataFrame, claims: DataFrame) -> DataFrame:
    """Compare each provider's benchmark cost, mean approved payment and claim volume with specialty averages.

    Within a specialty, ``cost_rank`` 1 is the lowest cost and ``volume_rank`` 1 the highest volume; ties share a rank.
    """
    benchmarks = (
        providers.where(all_not_null("specialty"))
        .groupBy("provider_id", "specialty")
        .agg(mean_to_cents("avg_cost_per_visit").alias("benchmark_cost"))
    )
    billing = (
        claims.where(is_approved())
        .groupBy("provider_id")
        .agg(
            count_distinct("claim_id").alias("claim_count"),
            mean_to_cents("paid_amt").alias("avg_paid"),
        )
    )
    metrics = materialize(
        benchmarks.join(billing, "provider_id", "left").fillna(0, "claim_count")
    )
    metric_columns = ("benchmark_cost", "avg_paid", "claim_count")
    peer_averages = metrics.groupBy("specialty").agg(
        *(mean(column).alias(f"peer_{column}") for column in metric_columns)
    )
    cost_ranks = rank_values(metrics, "specialty", "avg_paid", "cost_rank")
    volume_ranks = rank_values(
        metrics, "specialty", "claim_count", "volume_rank", descending=True
    )
    ranked = join_parent(metrics, cost_ranks, ["avg_paid", "specialty"], "left")
    ranked = join_parent(
        ranked,
        volume_ranks.join(peer_averages, "specialty"),
        ["claim_count", "specialty"],
        keys_of=metrics,
    )
    return ranked.select(
        *metrics.columns, *peer_averages.columns[1:], "cost_rank", "volume_rank"
    )
