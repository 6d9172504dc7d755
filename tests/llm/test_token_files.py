"""Test that the Huffman code is optimal and canonical, and that token shards round-trip losslessly."""

import zlib
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from claimloom.llm import jobs, token_files
from claimloom.llm.huffman import HuffmanCode, checkpoint_spans
from claimloom.llm.tasks import lengths_to_offsets
from claimloom.llm.token_files import ShardLayout, TokenFiles
from claimloom.llm.tokens import ID_TYPE
from tests.llm.support import EDGE_CASE_DOCUMENTS, plain_ids, read_sample_rows, table
from tests.support import assert_rows, sample_folder


def to_stored_rows(documents: list[tuple]) -> list[tuple]:
    """Convert (doc_id, token ids) pairs to (doc_id, start, n_tokens, ids) rows in storage order."""
    rows = [
        (doc_id, len(ids), np.array(ids, ID_TYPE).tobytes())
        for doc_id, ids in documents
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, zlib.crc32(row[2])))
    return [
        (row[0], start, *row[1:])
        for row, start in zip(rows, accumulate((row[1] for row in rows), initial=0))
    ]


def list_shard_paths(files: TokenFiles) -> list[Path]:
    return sorted(
        Path(files.versions.current().path.removeprefix("file:")).glob("shards/*.huff")
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=8), st.integers(3, 6))
def test_length_limited_code_is_optimal(counts, max_length):
    lengths = HuffmanCode.from_counts(np.array(counts), max_length).lengths.astype(int)
    candidates = combinations_with_replacement(range(1, max_length + 1), len(counts))
    min_bits = min(
        np.dot(candidate, sorted(counts, reverse=True))
        for candidate in candidates
        if sum(0.5**n for n in candidate) <= 1
    )
    assert (
        lengths.max() <= max_length
        and (0.5**lengths).sum() <= 1
        and lengths @ counts == min_bits
    )


def test_canonical_codes_are_ordered_by_length_then_id():
    payload, offsets = HuffmanCode(np.array([2, 1, 3, 0, 3])).encode(
        np.array([0, 1, 2, 4]), np.array([0, 4])
    )
    assert "".join(map(str, np.unpackbits(payload))) == "".join(
        ["10", "0", "110", "111", "0000000"]
    )
    assert offsets.tolist() == [0, 2, 3, 6, 16]


def test_rejects_insufficient_max_code_length():
    with pytest.raises(ValueError, match="cannot be coded"):
        HuffmanCode.from_counts(np.ones(9, int), 3)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), max_size=6),
    st.integers(5, 24),
    st.integers(1, 9),
)
def test_decoding_can_begin_at_any_checkpoint(sequences, max_length, interval):
    code = HuffmanCode.from_counts(2 ** np.arange(30), max_length)
    ids = np.array([token for seq in sequences for token in seq], int)
    lengths = np.array([len(seq) for seq in sequences], int)
    (payload, offsets), (starts, counts) = code.encode(
        ids, lengths_to_offsets(lengths)
    ), checkpoint_spans(lengths, interval)
    assert (
        code.decode(payload.tobytes(), offsets[starts], counts).tolist() == ids.tolist()
    )
    for start, count in zip(starts[-2:], counts[-2:]):
        decoded_span = code.decode(
            payload.tobytes(), offsets[[start]], np.array([count])
        )
        assert decoded_span.tolist() == ids[start : start + count].tolist()


def test_job_round_trips_all_documents_in_under_two_bytes_per_token(spark, folder):
    documents = [
        (doc_id, plain_ids(text))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    result_df = jobs.token_shards(spark, sample_folder("sf0.01"), folder.path)
    assert_rows(
        result_df, [(*row[:3], zlib.crc32(row[3])) for row in to_stored_rows(documents)]
    )
    total_bytes = sum(
        path.stat().st_size for path in list_shard_paths(TokenFiles(folder))
    )
    assert total_bytes < 2 * sum(len(ids) for _, ids in documents)


def test_edge_case_rows_round_trip(odd_documents, folder):
    files = TokenFiles(folder).write(odd_documents, jobs.load_standard_vocabulary())
    assert_rows(
        files.read(),
        to_stored_rows(
            [(doc_id, plain_ids(text)) for doc_id, text in EDGE_CASE_DOCUMENTS]
        ),
    )


@pytest.mark.parametrize(
    "documents",
    [[], [(1, [])], [(1, [7]), (2, [7, 7])]],
    ids=["no rows", "no ids", "one id"],
)
def test_minimal_corpora_round_trip(spark, folder, documents):
    rows = [
        (doc_id, np.array(ids, ID_TYPE).tobytes() or None) for doc_id, ids in documents
    ]
    assert_rows(
        TokenFiles(folder).write(table(spark, rows, "doc_id long, ids binary")).read(),
        to_stored_rows(documents),
    )


def test_blocks_are_independent_and_hot_key_spans_shards(spark, folder, monkeypatch):
    monkeypatch.setattr(token_files, "_MIN_SHARD_BYTES", 100)
    rng = np.random.default_rng(0)
    documents = [(i if i % 3 else 300, rng.zipf(1.5, 50) % 70_000) for i in range(600)]
    input_df = table(
        spark,
        [(doc_id, ids.astype(ID_TYPE).tobytes()) for doc_id, ids in documents],
        "doc_id long, ids binary",
    )
    files = TokenFiles(folder).write(
        input_df,
        layout=ShardLayout(max_code_length=12, checkpoint_interval=7, block_bytes=500),
    )
    assert (
        files.index().where("first_doc_id = 300").select("file").distinct().count() > 1
    )

    # An orphan file left by a failed task is ignored.
    first_shard = list_shard_paths(files)[0]
    first_shard.with_name("shard-00000000-lost.huff").write_bytes(
        first_shard.read_bytes()[:-9]
    )
    assert_rows(files.read(), to_stored_rows(documents))

    # Deliberately corrupt the last block of the first shard.
    first_shard.write_bytes(first_shard.read_bytes()[:-4] + b"oops")
    assert_rows(files.read(doc_ids=(1, 2)), to_stored_rows(documents)[:2])
    with pytest.raises(PythonException, match="is damaged"):
        files.read().collect()
