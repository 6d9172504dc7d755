"""Utilities for running this package's NumPy and Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import claimloom
from claimloom.sources.storage import resolve_output_folder

Batches = Iterator[pa.RecordBatch]

# Use less than Spark's 64 MB default, since several copies of a batch are held off-heap and in the Python worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 2**20

_shipped_applications = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors once per application, so it does not have to be installed there."""
    if spark.sparkContext in _shipped_applications:
        return
    package_dir = Path(claimloom.__file__).parent
    zip_buffer = io.BytesIO()
    # If the library was imported from an archive, --py-files has already distributed it to the executors.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = resolve_output_folder(spark, None, "code").write(
            "claimloom-tasks.zip", zip_buffer.getvalue()
        )
        spark.sparkContext.addPyFile(path)
    _shipped_applications.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping the library and releasing unused memory after each batch.

    Sets the session's Arrow batch byte limit if it is unset. The setting is not restored because the result is lazy.
    """

    def apply_and_release_memory(batches: Batches) -> Batches:
        for batch in func(batches):
            yield batch
            pa.default_memory_pool().release_unused()
            # NumPy and the tokenizer use the system allocator, which also retains freed memory.
            pa.system_memory_pool().release_unused()

    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df.mapInArrow(apply_and_release_memory, schema)


def split_batches(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Split batches so that each has about ``target_bytes`` of a text or binary column, and at least one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, starts = np.unique(
            (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes,
            return_index=True,
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def flatten(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return text or binary values as one flat array of ``dtype``, along with the offsets that delimit each value."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    items = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return items, (offsets - offsets[0]) // items.itemsize


def unflatten(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array as a zero-copy view of ``items``. This is the inverse of ``flatten``."""
    offsets_buffer = pa.array(offsets * items.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(items)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's run index and position within that run, for consecutive runs with the given lengths."""
    run_index = np.repeat(np.arange(len(lengths)), lengths)
    return run_index, np.arange(len(run_index)) - lengths_to_offsets(lengths)[run_index]
