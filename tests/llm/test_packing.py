"""Tests for vector best-fit packing: hand-computed cases, capacity limits, and no lost or duplicated tokens."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimloom.llm import jobs
from claimloom.llm.packing import (
    SequenceCapacity,
    FitStrategy,
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    pack,
)
from claimloom.llm.tokens import ID_TYPE
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    plain_ids,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_folder, collect_tuples


def reference_chunks(documents: list[tuple], max_length: int = 1024) -> list[tuple]:
    chunks = []
    for doc_id, text in documents:
        token_ids = np.array(plain_ids(text), ID_TYPE)
        ends = sorted(range(len(token_ids), 0, -max_length))
        spans = enumerate(zip([0, *ends], ends))
        chunks += [
            (doc_id, index, start, end - start, token_ids[start:end].tobytes())
            for index, (start, end) in spans
        ]
    return chunks


def count_valid_sequences(placements: list[tuple], capacity: SequenceCapacity) -> int:
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert all(
            [sum(lengths), len(lengths), sum(length**2 for length in lengths)]
            <= capacity.vector
        )
    return len(sequences)


@pytest.mark.parametrize(
    ("lengths", "capacity", "fit", "openers"),
    [
        ([7, 6, 3], SequenceCapacity(10), FitStrategy(), [0, 1, 0]),
        ([7, 6, 3], SequenceCapacity(10), FitStrategy("dot_product"), [0, 1, 1]),
        ([6, 6, 3], SequenceCapacity(10), FitStrategy(), [0, 1, 0]),
        ([7, 6, 3], SequenceCapacity(10, attention=50), FitStrategy(), [0, 1, 1]),
        ([2, 2, 2], SequenceCapacity(10, documents=2), FitStrategy(), [0, 0, 2]),
        (
            [9, 4, 4, 1],
            SequenceCapacity(10, documents=3),
            FitStrategy(weights=(1, 0, 0)),
            [0, 1, 1, 0],
        ),
        (
            [9, 4, 4, 1],
            SequenceCapacity(10, documents=3),
            FitStrategy(weights=(1, 1, 0)),
            [0, 1, 1, 1],
        ),
    ],
)
def test_best_fit_respects_capacities_and_weights(lengths, capacity, fit, openers):
    assert pack_best_fit(np.array(lengths), capacity, fit)[0].tolist() == openers


def test_job_matches_reference_chunks_and_packs_near_optimally(spark):
    rows = collect_tuples(jobs.packed_sequences(spark, sample_folder("sf0.01")))
    chunks = reference_chunks(read_sample_rows("documents", "doc_id", "text"))
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    num_sequences = count_valid_sequences(
        [(*row[5:], row[3]) for row in rows], jobs.SEQUENCE_CAPACITY
    )
    assert num_sequences <= 1.005 * math.ceil(sum(row[3] for row in rows) / 1024)


def test_sharded_packing_of_duplicates_respects_capacities_and_preserves_columns(spark):
    rng = random.Random(0)
    capacity = SequenceCapacity(100, documents=5, attention=4000)
    lengths = [rng.choice([1, rng.randint(1, 63)]) for _ in range(900)]
    chunks = with_conflicting_columns(
        table(spark, [(length,) for length in [*lengths, None, 0, 64]], "length long")
    )
    packed = pack(chunks, capacity, pieces_per_shard=100)
    assert set(packed.columns) == {*chunks.columns, "sequence_id"}
    rows = collect_tuples(packed.select("sequence_id", "offset", "length"))
    assert Counter(row[2] for row in rows if row[0] is None) == Counter([None, 0, 64])
    assert Counter(row[2] for row in rows if row[0] is not None) == Counter(lengths)
    count_valid_sequences([row for row in rows if row[0] is not None], capacity)


def test_packs_each_edge_case_chunk_exactly_once(odd_documents):
    packed = pack(chunk_documents(odd_documents, jobs.load_standard_vocabulary()))
    assert_rows(
        packed.drop("sequence_id", "offset"), reference_chunks(EDGE_CASE_DOCUMENTS)
    )
    unpacked = Counter(
        (doc_id, chunk.tobytes())
        for _, doc_ids, lengths, token_ids in collect_tuples(assemble_sequences(packed))
        for doc_id, chunk in zip(
            doc_ids,
            np.split(np.frombuffer(token_ids, ID_TYPE), np.cumsum(lengths)[:-1]),
            strict=True,
        )
    )
    assert unpacked == Counter(
        (chunk[0], chunk[4]) for chunk in reference_chunks(EDGE_CASE_DOCUMENTS)
    )


def test_splits_only_documents_exceeding_sequence_length(spark):
    documents = table(
        spark, [(num_words, " a" * num_words) for num_words in (1023, 1024, 2047)]
    )
    chunks = chunk_documents(documents, jobs.load_standard_vocabulary()).select(
        "doc_id", "start", "length"
    )
    assert_rows(
        chunks,
        [
            (1023, 0, 1024),
            (1024, 0, 1),
            (1024, 1, 1024),
            (2047, 0, 1024),
            (2047, 1024, 1024),
        ],
    )


def test_empty_input_returns_no_sequences(no_documents):
    assert assemble_sequences(pack(jobs.build_standard_chunks(no_documents))).isEmpty()
