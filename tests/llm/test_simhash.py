"""Test SimHash fingerprints, the anchor-point join and connected components against brute-force references."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from claimloom.llm import jobs
from claimloom.llm.anchors import find_hamming_pairs
from claimloom.llm.simhash import find_near_duplicates, fingerprint
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import assert_rows, sample_folder, collect_tuples


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(width):
    for text in [
        *(text or "" for _, text in EDGE_CASE_DOCUMENTS),
        "a tie",
        "one two three four",
        "a a a a b",
    ]:
        assert fingerprint(text.encode(), width) == signed(
            reference_fingerprint(text, width)
        )


@pytest.mark.parametrize(
    ("distance", "max_residents"), [(0, 4096), (2, 4096), (2, 3), (3, 3)]
)
def test_anchor_join_finds_each_pair_once_even_with_skew(
    spark, distance, max_residents
):
    rng = random.Random(distance)
    values = {0, 2**64 - 1, 2**63}
    while len(values) < 700:
        base_value = (
            rng.choice(sorted(values)) if rng.random() < 0.97 else rng.getrandbits(64)
        )
        values.add(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    near_pairs = [
        (left, right)
        for left, right in combinations(values, 2)
        if (left ^ right).bit_count() <= distance
    ]
    expected = [sorted(map(signed, pair)) for pair in near_pairs]
    fingerprints = table(
        spark, [(signed(value),) for value in values], "fingerprint long"
    )
    assert sorted(
        map(
            sorted,
            collect_tuples(find_hamming_pairs(fingerprints, distance, max_residents)),
        )
    ) == sorted(expected)


def test_job_matches_all_pairs_comparison(spark):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    labels = reference_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(jobs.near_copies(spark, sample_folder("sf0.01")), expected)


def test_large_near_duplicate_cluster_is_linked_transitively(spark, large_scale):
    texts = {
        doc_id: f"{generate_text(600, 0)} {generate_text(doc_id % 2 * 3, doc_id)}"
        for doc_id in range(120)
    }
    labels = reference_components(
        {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    )
    assert list(labels.values()).count(0) > 90
    decisions = find_near_duplicates(table(spark, texts.items())).decisions
    assert_rows(decisions.select("doc_id", "component_id"), labels.items())


def test_edge_case_rows_deduplicate_to_one_full_row_per_component(odd_documents):
    result = find_near_duplicates(odd_documents)
    singletons = [(doc_id, doc_id, True) for doc_id in (4, 5, 6, None, -7)]
    clustered = [
        (1, 1, True),
        (2, 1, False),
        (3, 1, False),
        (6, 6, True),
        (6, 6, False),
        (None, 6, False),
    ]
    assert_rows(
        result.decisions.select("doc_id", "component_id", "kept"),
        singletons + clustered,
    )
    assert_rows(
        result.kept_documents(),
        [
            (*EDGE_CASE_DOCUMENTS[i], *CONFLICTING_COLUMNS)
            for i in (0, 3, 4, 5, 7, 9, 10)
        ],
    )


def test_empty_input_has_no_near_duplicates(no_documents):
    assert find_near_duplicates(no_documents).kept_documents().isEmpty()
