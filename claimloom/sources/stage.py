"""Stages: folders of named files, such as CSV deliveries or policy documents."""

import codecs
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.functions.text import split_lines, normalize_line_endings
from claimloom.operators.frames import create_literal_df
from claimloom.sources.storage import Folder, VersionedFolder, materialize

# Files up to this size are read as a single value. Larger files are split across tasks like any text input.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

# Spark's default file open cost of 4 MB limits each task to a few dozen small files, and each task then writes
# a tiny file to every output table. Use these values to coalesce small files instead.
BYTES_PER_TASK = 64 * 1024 * 1024
OPEN_COST_BYTES = 64 * 1024

_HIDDEN_PREFIXES = ("_", ".")
_SHARD_PREFIX = "stage-shard-"
_READ_CHUNK_BYTES = 2**20


class Stage:
    """The files directly under a folder or its shard subfolders, or a single file.

    Files whose names start with '_' or '.' are ignored.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    @classmethod
    def replace(cls, root: Folder, files_df: DataFrame) -> "Stage":
        """Publish a new version of the stage at ``root`` containing only ``files_df``. See ``add``."""
        with VersionedFolder(root).publish() as folder:
            cls(folder).add(files_df, shards=root.spark.sparkContext.defaultParallelism)
        return cls(folder)

    @classmethod
    def current(cls, root: Folder) -> "Stage":
        """Return the latest version of the stage published at ``root`` by ``replace``."""
        return cls(VersionedFolder(root).current())

    def __truediv__(self, name: str) -> "Stage":
        return Stage((self.folder / name).create())

    def add(self, files_df: DataFrame, shards: int = 0) -> None:
        """Write each (file_name, text) row verbatim as a UTF-8 file from the executors.

        The name ``a/b`` writes ``b`` to ``stage / "a"``. Each file is written to a temporary path and renamed
        when complete, and existing files are skipped. Failed or retried tasks are therefore safe, and streaming
        readers never see a partial file. If ``shards`` is set, files are hash-partitioned by name into that many
        subfolders, which can then be listed in parallel.
        """
        file_system, base_path = self.folder.create().for_tasks()

        def get_target_path(name: str) -> str:
            shard = (
                f"{_SHARD_PREFIX}{zlib.crc32(name.encode()) % shards}" if shards else ""
            )
            return posixpath.join(
                base_path, posixpath.dirname(name), shard, posixpath.basename(name)
            )

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            temp_path = f"{base_path}/_writing-{uuid.uuid4().hex}"
            for batch in batches:
                names = batch["file_name"].to_pylist()
                for name in names:
                    if any(
                        not part or part.startswith(_HIDDEN_PREFIXES)
                        for part in (name or "").split("/")
                    ):
                        raise ValueError(
                            f"{name!r} cannot be the name of a staged file"
                        )
                paths = list(map(get_target_path, names))
                for parent in set(map(posixpath.dirname, paths)):
                    file_system.create_dir(parent)
                for target, text in zip(
                    file_system.get_file_info(paths), batch["text"]
                ):
                    if not target.is_file:
                        with file_system.open_output_stream(
                            temp_path, compression=None
                        ) as file:
                            file.write(text.as_buffer())
                        file_system.move(temp_path, target.path)
                yield batch.select(["file_name"])

        written_df = files_df.select("file_name", "text").mapInArrow(
            write_files, "file_name string"
        )
        written_df.write.format("noop").mode("append").save()

    def texts(self) -> DataFrame:
        """Return one (file_name, text) row per non-empty file."""
        return self._packed(
            _select_file_name_and_text(
                self.spark.read.text(self._paths(), wholetext=True)
            )
        )

    def arriving_texts(self, files_per_batch: int) -> DataFrame:
        """Return the streaming equivalent of ``texts``, which processes each new file once."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        texts_df = _select_file_name_and_text(
            reader.text(self.folder.path, wholetext=True)
        )
        return texts_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def lines(self, whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
        """Return one (file_name, line_no, line) row per non-empty line. Empty lines count toward line numbers."""
        paths = self._paths()
        is_small_file = col("_metadata.file_size") <= whole_file_bytes
        whole_files_df = self.spark.read.text(paths, wholetext=True)
        small_file_lines_df = explode_lines(
            self._packed(
                _select_file_name_and_text(whole_files_df.where(is_small_file))
            )
        )
        if self.folder.size()[1] <= whole_file_bytes:
            return small_file_lines_df
        large_files_df = materialize(
            self._describe(
                self._listing().where(col("size_bytes") > whole_file_bytes),
                digest=False,
            )
        )
        if large_files_df.isEmpty():
            return small_file_lines_df
        return small_file_lines_df.union(
            _number_lines_by_block(
                self.spark.read.text(paths, lineSep="\n").where(~is_small_file),
                large_files_df,
            )
        )

    def inventory(self) -> DataFrame:
        """Return each file's name, size and MD5 digest, listed on the executors. Empty files are included."""
        return self._describe(self._listing(), digest=True).select(
            "file_name", "size_bytes", "md5"
        )

    def _shards(self) -> list[str]:
        return [f"/{name}" for name in self.folder.find(f"{_SHARD_PREFIX}*")] or [""]

    def _paths(self) -> list[str]:
        return [self.folder.path + shard for shard in self._shards()]

    def _tasks(self) -> int:
        """Estimate the task count from the number and total size of the files, with at least one task per core."""
        num_files, total_bytes = self.folder.size()
        return max(
            (total_bytes + num_files * OPEN_COST_BYTES) // BYTES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )

    def _packed(self, df: DataFrame) -> DataFrame:
        return df.coalesce(self._tasks())

    def _listing(self) -> DataFrame:
        """List files as (path, file_name, size_bytes) rows, using one task per shard."""
        (file_system, base_path), shards = self.folder.for_tasks(), self._shards()
        schema = pa.schema(
            {"path": pa.string(), "file_name": pa.string(), "size_bytes": pa.int64()}
        )

        def list_shard_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in file_system.get_file_info(batch["path"].to_pylist()):
                    entries = (
                        [shard]
                        if shard.is_file
                        else file_system.get_file_info(fs.FileSelector(shard.path))
                    )
                    files = [
                        entry
                        for entry in entries
                        if entry.is_file
                        and not entry.base_name.startswith(_HIDDEN_PREFIXES)
                    ]
                    rows = [
                        {
                            "path": file.path,
                            "file_name": file.base_name,
                            "size_bytes": file.size,
                        }
                        for file in files
                    ]
                    yield pa.RecordBatch.from_pylist(rows, schema)

        shards_df = create_literal_df(
            self.spark,
            enumerate(base_path + shard for shard in shards),
            "number int, path string",
        )
        listing_df = shards_df.repartitionById(len(shards), "number").mapInArrow(
            list_shard_files, from_arrow_schema(schema)
        )
        return (
            listing_df
            if len(shards) >= (num_tasks := self._tasks())
            else listing_df.repartition(num_tasks, "path")
        )

    def _describe(self, listing_df: DataFrame, digest: bool) -> DataFrame:
        """Add ``mark`` (whether the file starts with a UTF-8 BOM) and ``md5`` (null unless ``digest`` is set)."""
        file_system, _ = self.folder.for_tasks()

        def inspect_file(path: str) -> tuple[bool, str | None]:
            with file_system.open_input_stream(path, compression=None) as file:
                prefix = file.read(len(codecs.BOM_UTF8))
                md5 = hashlib.md5(prefix, usedforsecurity=False)
                while digest and (chunk := file.read(_READ_CHUNK_BYTES)):
                    md5.update(chunk)
            return prefix == codecs.BOM_UTF8, md5.hexdigest() if digest else None

        def add_file_metadata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bom_flags, digests = zip(*map(inspect_file, batch["path"].to_pylist()))
                yield batch.append_column("mark", pa.array(bom_flags)).append_column(
                    "md5", pa.array(digests, pa.string())
                )

        return listing_df.mapInArrow(
            add_file_metadata, f"{listing_df.schema.toDDL()}, mark boolean, md5 string"
        )


def explode_lines(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one (line_no, line) row per non-empty line. Line numbers start at 1."""
    other_columns = [column for column in df.columns if column != "text"]
    return (
        df.select(
            *other_columns, posexplode(split_lines("text")).alias("line_no", "line")
        )
        .withColumn("line_no", col("line_no") + 1)
        .where(col("line") != "")
    )


def parse_file_id(file_name: Column | str = "file_name") -> Column:
    """Parse the numeric ID from a file name such as ``17.csv``. Return null for other name formats."""
    return substring_index(file_name, ".", 1).try_cast("long")


def _number_lines_by_block(scan_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Assign line numbers in files split across tasks, without sorting or shuffling the lines.

    Lines are numbered within each block, then offset by the line count of the preceding blocks. The line
    reader strips the byte order mark (BOM), so it is restored for the files flagged in ``files_df``.
    """
    block_start = col("_metadata.file_block_start").alias("block")
    row_id = monotonically_increasing_id()
    # Block boundaries can depend on the number of active executors, so materialize to scan the files only once.
    lines_df = materialize(
        scan_df.select(_file_name(), block_start, row_id.alias("read_no"), "value")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("read_no").alias("last_read_no"))
        .select(
            "file_name",
            "block",
            (cumulative_lines - col("last_read_no")).alias("shift"),
        )
        .join(files_df.select("file_name", "mark"), "file_name")
    )
    line_no = (col("read_no") + col("shift")).cast("int")
    bom_prefix = when(col("mark") & (line_no == 1), codecs.BOM_UTF8.decode()).otherwise(
        ""
    )
    return (
        lines_df.join(materialize(offsets_df), ["file_name", "block"])
        .select(
            "file_name",
            line_no.alias("line_no"),
            concat(bom_prefix, normalize_line_endings("value")).alias("line"),
        )
        .where(col("line") != "")
    )


def _select_file_name_and_text(scan_df: DataFrame) -> DataFrame:
    return scan_df.select(_file_name(), col("value").alias("text"))


def _file_name() -> Column:
    """Return the decoded source file name. Spark URI-encodes it, so '+' is a literal plus rather than a space."""
    return url_decode(F.replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )
