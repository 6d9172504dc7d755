"""A merge-on-read table that supports upserts by key without rewriting existing data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from claimloom.operators.skew import join_parent
from claimloom.sources.storage import Folder, VersionedFolder


class KeyedTable:
    """A table stored as two Parquet folders: a base snapshot and an append-only change log.

    For each key, the change with the highest ``version`` supersedes all other rows. Merges only append, so
    their cost scales with the changes rather than the table. They are idempotent and order-independent, and
    can be rerun after a partial failure, so loads are safe to retry and batches are safe to replay.
    Concurrent writers are not supported.

    If a key's row is derived from multiple changes, pass ``combine`` to build it instead of selecting by
    version. It must also be insensitive to duplicates and ordering, and accept its own output as input.
    """

    def __init__(
        self,
        root: Folder,
        schema: StructType,
        key: Sequence[str],
        version: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.versions = VersionedFolder(root)
        self.schema = schema
        self.key = list(key)
        self.version = list(version)
        self._combine = combine or self._highest_version

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.versions.exists()

    def create(self, df: DataFrame | None = None) -> None:
        """Create or replace the table, empty or from ``df``. Keys may be duplicated but must not be null."""
        self._publish(base=df, changes=None)

    def merge(self, changes: DataFrame) -> None:
        """Upsert rows by appending them to the change log."""
        changes.to(self.schema).write.mode("append").parquet(
            (self.versions.current() / "changes").path
        )

    def read(self) -> DataFrame:
        """Return the table's current rows with all changes applied."""
        base, changes = self._current_parts()
        return (
            changes
            if base is None
            else base.unionByName(changes).select(*self.schema.names)
        )

    def compact(self) -> None:
        """Rewrite the table without superseded rows to keep reads fast."""
        self._publish(*self._current_parts())

    def _current_parts(self) -> tuple[DataFrame | None, DataFrame]:
        folder = self.versions.current()
        changes = folder.spark.read.schema(self.schema).parquet(
            (folder / "changes").path
        )
        latest = self._combine(changes)
        if not folder.find("base"):
            return None, latest
        base = folder.spark.read.schema(self.schema).parquet((folder / "base").path)
        return (
            join_parent(
                base, changes.select(self.key).distinct(), self.key, "left_anti"
            ),
            latest,
        )

    def _highest_version(self, changes: DataFrame) -> DataFrame:
        non_key_cols = [name for name in self.schema.names if name not in self.key]
        return (
            changes.groupBy(self.key)
            .agg(max_by(struct(*non_key_cols), struct(*self.version)).alias("_latest"))
            .select(*self.key, "_latest.*")
            .select(*self.schema.names)
        )

    def _publish(self, base: DataFrame | None, changes: DataFrame | None) -> None:
        with self.versions.publish() as folder:
            for name, df in (("base", base), ("changes", changes)):
                if df is not None:
                    df.to(self.schema).write.parquet((folder / name).path)
            (folder / "changes").create()
