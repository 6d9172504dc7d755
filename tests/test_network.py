"""Tests that compare the graph jobs with in-memory reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from claimloom.analytics.network import provider_flow_rank, provider_identity_clusters
from claimloom.plans import reports
from tests.support import (
    assert_rows,
    make_df,
    make_plan_tables,
    make_rows,
    run_sql,
    sample_folder,
    collect_tuples,
)


def test_long_npi_chain_and_shared_name_and_location_each_form_one_cluster(
    spark, any_scale
):
    chain = [f"A{i:03d}" for i in range(150)]
    random.Random(0).shuffle(chain)
    rows = [
        (provider, f"npi{index + offset}", None, None)
        for index, provider in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(f"B{i:03d}", "", "Clinic", "Elm, VT") for i in range(100)]
    # Providers must not be linked by empty values or by fields that match only when concatenated.
    rows += [
        ("C1", "", "a", "bc"),
        ("C2", "", "ab", "c"),
        ("C3", "Clinic", "Clinic", ""),
    ]
    providers_df = make_df(
        spark, "providers", make_rows("provider_id npi name location", *rows)
    )
    expected = [(provider, "A000", 150) for provider in chain] + [
        (f"B{n:03d}", "B000", 100) for n in range(100)
    ]
    assert_rows(
        provider_identity_clusters(providers_df),
        expected + [(f"C{n}", f"C{n}", 1) for n in (1, 2, 3)],
    )


def assert_matches_reference_pagerank(
    result_df, providers: list[dict], claims: list[dict]
) -> None:
    """Assert that the result matches PageRank solved directly from the dense provider adjacency matrix."""
    provider_index = {
        provider: n
        for n, provider in enumerate(sorted({row["provider_id"] for row in providers}))
    }
    visits = defaultdict(lambda: defaultdict(set))
    for claim in claims:
        if (
            claim["member_id"] is not None
            and claim["service_date"]
            and claim["provider_id"] in provider_index
        ):
            visits[claim["member_id"]][claim["service_date"]].add(
                provider_index[claim["provider_id"]]
            )
    num_nodes = len(provider_index)
    adjacency = np.zeros((num_nodes, num_nodes))
    for providers_by_date in visits.values():
        for prev_date, next_date in pairwise(sorted(providers_by_date)):
            for source, target in product(
                providers_by_date[prev_date], providers_by_date[next_date]
            ):
                adjacency[source, target] += source != target
    outflows = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        outflows > 0, adjacency / np.maximum(outflows, 1), 1 / num_nodes
    )
    expected_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    actual_ids, actual_inflows, actual_scores = zip(*sorted(collect_tuples(result_df)))
    assert list(actual_ids) == list(provider_index) and list(actual_inflows) == list(
        adjacency.sum(axis=0)
    )
    assert list(actual_scores) == pytest.approx(list(expected_scores), rel=1e-3)
    assert sum(actual_scores) == pytest.approx(1, abs=1e-9)


def test_flow_rank_matches_reference_on_sample_data(spark):
    folder = sample_folder("sf0.01")
    providers, claims = (
        run_sql(folder, f"FROM {name}").to_pylist()
        for name in ("providers", "medical_claims")
    )
    assert_matches_reference_pagerank(
        reports.provider_flow_rank(spark, folder), providers, claims
    )


def test_flow_rank_handles_many_providers_per_member_day(
    spark, any_scale, odd_rows, odd_folder
):
    result_df = reports.provider_flow_rank(spark, odd_folder)
    assert_matches_reference_pagerank(
        result_df, odd_rows["providers"], odd_rows["medical_claims"]
    )


def test_flow_rank_handles_dangling_nodes_and_providers_without_claims(spark):
    visits = [
        ("M1", "2025-01-01", "P0"),
        ("M1", "2025-03-01", "P1"),
        ("M1", "2025-03-02", "P1"),
    ]
    visits += [
        ("M2", "2025-01-01", "P2"),
        ("M2", "2025-01-02", "unlisted"),
        ("M2", "2025-01-03", "P0"),
    ]
    providers = [{"provider_id": f"P{i}"} for i in range(5)]
    claims = make_rows("member_id service_date provider_id", *visits)
    tables = make_plan_tables(spark, providers=providers, medical_claims=claims)
    assert_matches_reference_pagerank(
        provider_flow_rank(tables.providers, tables.medical_claims), providers, claims
    )
