"""Graph analytics on the provider directory: entity resolution and patient flow between providers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lead,
    least,
    posexplode,
    size,
    to_json,
    when,
)

from claimloom.functions.claims import all_not_null
from claimloom.operators.components import connected_components
from claimloom.operators.pagerank import pagerank
from claimloom.operators.ranking import top_k_per_group
from claimloom.operators.skew import colocate, join_parent
from claimloom.sources.storage import materialize

# Build explicit edges when both visit days have at most this many providers. Otherwise, use a provider group.
LISTED_PROVIDERS_PER_DAY = 6


def provider_identity_clusters(providers: DataFrame) -> DataFrame:
    """Cluster provider IDs that share an NPI, or a name and location, directly or transitively.

    Each ID is linked only to the smallest ID with the same match key, so a key shared by thousands
    of IDs produces one edge per ID. The cluster ID is the smallest provider ID in the cluster.
    """
    npi = col("npi")
    name = col("name")
    location = col("location")
    match_keys = array(
        when(npi != "", array(npi)),
        when((name != "") & (location != ""), array(name, location)),
    )
    provider_keys = providers.select(
        "provider_id", explode(array_compact(match_keys)).alias("value")
    )
    provider_keys = provider_keys.select(
        col("provider_id").alias("left"), to_json("value").alias("value")
    )
    min_id_per_key = provider_keys.groupBy("value").agg(F.min("left").alias("right"))
    components = connected_components(
        join_parent(provider_keys, min_id_per_key, "value").drop("value")
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    cluster_assignments = join_parent(
        components, clusters, "component"
    ).withColumnRenamed("node", "provider_id")
    return (
        providers.select("provider_id")
        .distinct()
        .join(cluster_assignments, "provider_id", "left")
        .select(
            "provider_id",
            coalesce("cluster_id", "provider_id").alias("cluster_id"),
            "cluster_size",
        )
        .fillna(1, "cluster_size")
    )


def provider_flow_rank(providers: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute each provider's centrality in the patient flow graph using weighted PageRank.

    Each pair of a member's consecutive visit days adds an edge of weight 1 from each provider on the earlier day
    to every other provider on the later day. ``inflow`` is a provider's weighted in-degree.
    """
    provider_ids = providers.select("provider_id").distinct()
    encounters = claims.where(all_not_null("member_id", "service_date")).select(
        "member_id", "service_date", "provider_id"
    )
    matched_encounters = join_parent(
        encounters, provider_ids, "provider_id", "left_semi"
    )
    visits = colocate(
        matched_encounters, "member_id", "service_date", keys_of=encounters
    ).distinct()

    # One extra provider is enough to detect a day over the limit. All of that day's providers are grouped below.
    capped_visits = top_k_per_group(
        visits,
        ["member_id", "service_date"],
        ["provider_id"],
        LISTED_PROVIDERS_PER_DAY + 1,
    )
    source_ids = when(
        count("*") <= LISTED_PROVIDERS_PER_DAY, collect_list("provider_id")
    ).otherwise(array())
    member_window = Window.partitionBy("member_id").orderBy("service_date")
    transitions = materialize(
        capped_visits.groupBy("member_id", "service_date")
        .agg(source_ids.alias("senders"))
        .withColumns(
            {
                "next_date": lead("service_date").over(member_window),
                "receivers": lead("senders").over(member_window),
            }
        )
        .where(all_not_null("next_date"))
        .withColumn("crowded", least(size("senders"), size("receivers")) == 0)
    )
    flows = (
        transitions.select(explode("senders").alias("source"), "receivers")
        .select("source", explode("receivers").alias("target"))
        .where(col("source") != col("target"))
    )
    edges = (
        colocate(flows, "source", "target")
        .groupBy("source", "target")
        .agg(count("*").alias("units"))
    )
    # Materialize separately so the size is known and a small result can be joined without shuffling the claims.
    dense_transitions = materialize(transitions.where("crowded"))
    provider_groups = (
        None
        if dense_transitions.isEmpty()
        else _build_provider_groups(dense_transitions, encounters, provider_ids)
    )
    return pagerank(
        provider_ids.toDF("node"), edges, provider_groups
    ).withColumnRenamed("node", "provider_id")


def _build_provider_groups(
    transitions: DataFrame, encounters: DataFrame, provider_ids: DataFrame
) -> DataFrame:
    """Return one row per transition and provider in ``provider_ids`` who saw the member on either of its days."""
    transition_days = transitions.select(
        "member_id",
        concat_ws(" ", "service_date", "member_id").alias("crowd"),
        posexplode(array("service_date", "next_date")).alias("side", "service_date"),
    )
    transition_encounters = join_parent(
        encounters, transition_days, ["member_id", "service_date"]
    )
    return (
        join_parent(
            transition_encounters,
            provider_ids,
            "provider_id",
            "left_semi",
            keys_of=encounters,
        )
        .groupBy("crowd", col("provider_id").alias("node"))
        .agg(
            bool_or(col("side") == 0).alias("sends"),
            bool_or(col("side") == 1).alias("receives"),
        )
    )
