"""Store token ids in Huffman-coded binary shards, sorted by document id.

All numbers are little-endian. A shard consists of a header followed by blocks of complete documents:

    header   "CLHUFF01", checkpoint interval (u32), compressed size (u32), zlib-compressed code lengths
    block    document count (u32), checkpoint count (u32), payload bytes (u64), CRC-32 of the block body (u32),
             per document: null id flag (u8), id (i64), token count (i64),
             per checkpoint: bit offset into the payload (i64),
             payload

Each document has a checkpoint at its first token and at every interval after that. Blocks can be decoded
independently given the Huffman code, starting from any checkpoint. The ``index`` Parquet table lists the blocks.
Spark commits the index, so it only references files from successful tasks; output of failed tasks is never read.
"""

import struct
import uuid
import zlib
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
)

from claimloom.functions.claims import all_not_null
from claimloom.llm.huffman import HuffmanCode, checkpoint_spans
from claimloom.llm.tasks import (
    Batches,
    lengths_to_offsets,
    flatten,
    map_batches,
    split_batches,
    unflatten,
)
from claimloom.llm.tokens import ID_TYPE, Vocabulary
from claimloom.operators.ranking import assign_total_order
from claimloom.sources.storage import Folder, VersionedFolder, materialize

MAGIC = b"CLHUFF01"

_SHARD_HEADER = struct.Struct("<8sII")
_BLOCK_HEADER = struct.Struct("<IIQI")
_DOCUMENT_DTYPE = np.dtype([("unnamed", "u1"), ("doc_id", "<i8"), ("n_tokens", "<i8")])
_CHECKPOINT_DTYPE = np.dtype("<i8")

# Document sort key. The row number breaks ties, so rows with the same id can be spread across shards.
_SORT_KEY_DTYPE = np.dtype(
    [("unnamed", "?"), ("doc_id", "i8"), ("checksum", "i8"), ("row", "i8")]
)
_SAMPLES_PER_SHARD = 50

_ID_BYTES_PER_BATCH = 2**20
_MIN_SHARD_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ShardLayout:
    """Shard settings: maximum code length in bits, checkpoint interval in tokens, and target block size in bytes."""

    max_code_length: int = 20
    checkpoint_interval: int = 256
    block_bytes: int = 2**20


class TokenFiles:
    """Versioned token shards under ``root``. Writes publish a new version; reads use the current one."""

    def __init__(self, root: Folder):
        self.spark = root.spark
        self.versions = VersionedFolder(root)

    def write(
        self,
        rows: DataFrame,
        vocabulary: Vocabulary | None = None,
        layout: ShardLayout = ShardLayout(),
    ) -> "TokenFiles":
        """Write (doc_id, ids) rows, or tokenize and write (doc_id, text) rows if a vocabulary is given.

        The Huffman code is built from global token counts. Documents are encoded before sorting, so only
        compressed data is shuffled.

        Null doc_ids sort last. Rows with duplicate doc_ids are all kept, ordered by the checksum of their token ids.
        Null ``ids`` or ``text`` values are treated as empty, and long documents are not truncated or split.
        Other columns are ignored. Empty input produces an empty index.
        """
        id_type = np.min_scalar_type(vocabulary.largest_id) if vocabulary else ID_TYPE
        tokens_df, counts = _tokenize_and_count(rows, vocabulary, id_type)
        code = HuffmanCode.from_counts(counts, layout.max_code_length)
        max_shards = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_shards = min(
            int(counts @ code.lengths) // 8 // _MIN_SHARD_BYTES + 1, max_shards
        )
        encoded_df = _encode(
            tokens_df,
            id_type,
            code,
            layout,
            _compute_shard_bounds(tokens_df, num_shards),
        )
        sorted_df = encoded_df.repartitionById(
            num_shards, "shard"
        ).sortWithinPartitions(*_SORT_KEY_DTYPE.names)

        with self.versions.publish() as folder:
            blocks_df = materialize(
                _write_shards(sorted_df, (folder / "shards").create(), code, layout)
            )
            ranked_df = assign_total_order(
                blocks_df, ["file", "offset"], col("n_tokens")
            ).rows
            start = (col("running_sum") - col("n_tokens")).alias("start")
            ranked_df.select(*blocks_df.columns, start).write.parquet(
                (folder / "index").path
            )
        return self

    def index(self) -> DataFrame:
        """Return one (file, offset, size, first_doc_id, last_doc_id, n_tokens, start) row per block."""
        return self.spark.read.parquet((self.versions.current() / "index").path)

    def read(self, doc_ids: tuple[int, int] | None = None) -> DataFrame:
        """Return one decoded (doc_id, start, n_tokens, ids) row per document; ``start`` is its global token offset.

        ``doc_ids`` filters to an inclusive range and skips blocks outside it. Reading a corrupt block raises an error.
        """
        folder = self.versions.current()
        file_system, base_path = (folder / "shards").for_tasks()

        def read_blocks(batches: Batches) -> Batches:
            index_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
            for file_name, blocks in groupby(
                index_entries, lambda block: block["file"]
            ):
                with file_system.open_input_file(f"{base_path}/{file_name}") as file:
                    code, interval = _read_header(file)
                    for block in blocks:
                        content = file.read_at(block["size"], block["offset"])
                        yield _unpack_block(content, code, interval, block["start"])

        blocks_df = self.spark.read.parquet((folder / "index").path)
        if doc_ids:
            blocks_df = blocks_df.where(
                (col("last_doc_id") >= doc_ids[0]) & (col("first_doc_id") <= doc_ids[1])
            )
        shard_id = regexp_extract("file", r"\d+", 0).cast("int")
        partitioned_df = blocks_df.repartitionById(
            (blocks_df.agg(F.max(shard_id)).first()[0] or 0) + 1, shard_id
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        decoded_df = map_batches(
            partitioned_df.sortWithinPartitions("file", "offset"), read_blocks, schema
        )
        return (
            decoded_df.where(col("doc_id").between(*doc_ids)) if doc_ids else decoded_df
        )


def _tokenize_and_count(
    rows: DataFrame, vocabulary: Vocabulary | None, id_type: np.dtype
) -> tuple[DataFrame, np.ndarray]:
    """Materialize each document's sort key and token ids, and count global token frequencies in the same pass."""
    schema = pa.schema(
        {
            "doc_id": "int64",
            "checksum": "int64",
            "ids": "binary",
            "counts": pa.list_(pa.int64()),
        }
    )

    def tokenize_partition(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for batch in split_batches(
            vocabulary.encode(batches) if vocabulary else batches,
            "ids",
            _ID_BYTES_PER_BATCH,
        ):
            ids, offsets = flatten(batch["ids"], ID_TYPE)
            totals, previous_totals = np.bincount(ids, minlength=len(totals)), totals
            totals[: len(previous_totals)] += previous_totals
            checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
            downcast_ids = unflatten(ids.astype(id_type), offsets)
            yield pa.record_batch(
                [batch["doc_id"], checksums, downcast_ids, [None] * batch.num_rows],
                schema,
            )
        yield pa.RecordBatch.from_pylist([{"counts": totals}], schema)

    input_df = rows.select(col("doc_id").cast("long"), "text" if vocabulary else "ids")
    tokenized_df = map_batches(
        input_df,
        tokenize_partition,
        "doc_id long, checksum long, ids binary, counts array<long>",
    )
    options = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}
    staged_df = materialize(
        tokenized_df.withColumn("row", monotonically_increasing_id()), **options
    )
    documents_df = (
        staged_df.where(all_not_null("checksum"))
        .drop("counts")
        .withColumn("unnamed", ~all_not_null("doc_id"))
    )
    counts_table = (
        staged_df.select(posexplode("counts").alias("id", "count"))
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    ids, totals = (column.to_numpy() for column in counts_table.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return documents_df.fillna(0, "doc_id"), counts


def _sort_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.rec.fromarrays(
        [np.asarray(rows[name]) for name in _SORT_KEY_DTYPE.names],
        dtype=_SORT_KEY_DTYPE,
    )


def _compute_shard_bounds(tokens: DataFrame, shards: int) -> np.ndarray:
    """Sample sort keys to find balanced shard boundaries. Spark's range partitioning would encode everything twice."""
    fraction = min(1.0, _SAMPLES_PER_SHARD * shards / max(tokens.count(), 1))
    keys = np.sort(
        _sort_keys(
            tokens.select(*_SORT_KEY_DTYPE.names).sample(fraction, seed=0).toArrow()
        )
    )
    return keys[np.arange(1, shards) * len(keys) // shards] if len(keys) else keys


def _encode(
    tokens: DataFrame,
    id_type: np.dtype,
    code: HuffmanCode,
    layout: ShardLayout,
    shard_bounds: np.ndarray,
) -> DataFrame:
    """Replace each document's token ids with a Huffman-coded payload and checkpoint offsets, and assign its shard."""
    interval = layout.checkpoint_interval

    def encode_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids", _ID_BYTES_PER_BATCH):
            ids, offsets = flatten(batch["ids"], id_type)
            payload, bit_offsets = code.encode(ids, offsets)
            lengths = np.diff(offsets)
            num_spans = -(-lengths // interval)
            checkpoints = bit_offsets[
                checkpoint_spans(lengths, interval)[0]
            ] - np.repeat(bit_offsets[offsets[:-1]], num_spans)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in _SORT_KEY_DTYPE.names},
                    "shard": np.searchsorted(shard_bounds, _sort_keys(batch)).astype(
                        np.int32
                    ),
                    "n_tokens": lengths,
                    "checkpoints": unflatten(
                        checkpoints.astype(_CHECKPOINT_DTYPE),
                        lengths_to_offsets(num_spans),
                    ),
                    "payload": unflatten(payload, bit_offsets[offsets] // 8),
                }
            )

    key_ddl = "unnamed boolean, doc_id long, checksum long, row long"
    return map_batches(
        tokens,
        encode_partition,
        f"{key_ddl}, shard int, n_tokens long, checkpoints binary, payload binary",
    )


def _write_shards(
    encoded_df: DataFrame, folder: Folder, code: HuffmanCode, layout: ShardLayout
) -> DataFrame:
    """Write one shard per partition and return its block metadata. File names are unique to each task attempt."""
    file_system, base_path = folder.for_tasks()
    compressed_lengths = zlib.compress(code.lengths.tobytes())
    header = (
        _SHARD_HEADER.pack(MAGIC, layout.checkpoint_interval, len(compressed_lengths))
        + compressed_lengths
    )

    def write_shard(batches: Batches) -> Batches:
        file_name = (
            f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.huff"
        )
        blocks = []
        with file_system.open_output_stream(
            f"{base_path}/{file_name}", compression=None
        ) as file:
            file.write(header)
            for documents in split_batches(batches, "payload", layout.block_bytes):
                offset, size = file.tell(), file.write(_pack_block(documents))
                doc_ids = np.asarray(documents["doc_id"])[
                    ~np.asarray(documents["unnamed"])
                ].tolist() or [None]
                blocks.append(
                    (
                        file_name,
                        offset,
                        size,
                        doc_ids[0],
                        doc_ids[-1],
                        int(np.sum(documents["n_tokens"].to_numpy())),
                    )
                )
        if blocks:
            file_names, *numeric_columns = zip(*blocks)
            yield pa.record_batch(
                [
                    pa.array(file_names),
                    *(pa.array(values, pa.int64()) for values in numeric_columns),
                ],
                columns,
            )

    columns = ["file", "offset", "size", "first_doc_id", "last_doc_id", "n_tokens"]
    return map_batches(
        encoded_df,
        write_shard,
        ", ".join(["file string", *(f"{name} long" for name in columns[1:])]),
    )


def _read_header(file: pa.NativeFile) -> tuple[HuffmanCode, int]:
    magic, interval, size = _SHARD_HEADER.unpack(file.read(_SHARD_HEADER.size))
    if magic != MAGIC:
        raise ValueError("The file is not a token shard")
    return (
        HuffmanCode(np.frombuffer(zlib.decompress(file.read(size)), np.uint8)),
        interval,
    )


def _pack_block(documents: pa.RecordBatch) -> bytes:
    metadata = np.rec.fromarrays(
        [np.asarray(documents[name]) for name in _DOCUMENT_DTYPE.names],
        dtype=_DOCUMENT_DTYPE,
    )
    payload, byte_offsets = flatten(documents["payload"], np.dtype(np.uint8))
    checkpoints, offsets = flatten(documents["checkpoints"], _CHECKPOINT_DTYPE)
    checkpoints = (
        checkpoints + 8 * np.repeat(byte_offsets[:-1], np.diff(offsets))
    ).astype(_CHECKPOINT_DTYPE)
    body = metadata.tobytes() + checkpoints.tobytes() + payload.tobytes()
    return (
        _BLOCK_HEADER.pack(
            len(metadata), len(checkpoints), len(payload), zlib.crc32(body)
        )
        + body
    )


def _unpack_block(
    block: bytes, code: HuffmanCode, interval: int, start: int
) -> pa.RecordBatch:
    num_documents, num_checkpoints, payload_size, checksum = _BLOCK_HEADER.unpack_from(
        block
    )
    body = block[_BLOCK_HEADER.size :]
    if zlib.crc32(body) != checksum:
        raise ValueError(f"The block that starts at token {start} is damaged")
    metadata = np.frombuffer(body, _DOCUMENT_DTYPE, num_documents)
    checkpoints = np.frombuffer(
        body, _CHECKPOINT_DTYPE, num_checkpoints, metadata.nbytes
    )
    lengths = metadata["n_tokens"].copy()
    ids = code.decode(
        body[len(body) - payload_size :],
        checkpoints,
        checkpoint_spans(lengths, interval)[1],
    )
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": pa.array(
                metadata["doc_id"].copy(), mask=metadata["unnamed"] == 1
            ),
            "start": start + offsets[:-1],
            "n_tokens": lengths,
            "ids": unflatten(ids.astype(ID_TYPE, copy=False), offsets),
        }
    )
