"""Access to input tables backed by Parquet files, a catalog or existing DataFrames."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.skew import estimate_num_splits
from claimloom.schemas import TABLE_SPECS
from claimloom.sources.storage import Folder, VersionedFolder

# Loads partition their lines by validation outcome. Only the accepted partition is read as the table.
ACCEPTED, REJECTED = "accepted", "rejected"

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


class PlanTables:
    """The tables of one health plan, accessed as ``tables.members`` or ``tables["members"]``.

    Tables are opened lazily, so only those that a job reads have to exist. Folder and catalog sources also
    provide ``open_in``, which opens the same table in another session.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        open_in: Callable[[SparkSession, str], DataFrame] | None = None,
    ):
        self._open_table = open_table
        self._open_in = open_in
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "PlanTables":
        """Read ``<folder>/<table>.parquet`` (a file or directory), using the declared schema if there is one.

        If a load or data generation job has published the table in that folder, read its current version instead.
        """
        root, path_cache = Folder(spark, folder), {}

        def read_table(session: SparkSession, name: str) -> DataFrame:
            reader = (
                session.read.schema(TABLE_SPECS[name].schema)
                if name in TABLE_SPECS
                else session.read
            )
            path = path_cache.get(name) or _resolve_table_path(root, name)
            df = reader.parquet(path)
            path_cache[name] = path
            return df

        return cls(partial(read_table, spark), read_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "PlanTables":
        """Read the catalog tables ``<namespace>.<table>``."""

        def read_table(session: SparkSession, name: str) -> DataFrame:
            return session.table(f"{namespace}.{name}")

        return cls(partial(read_table, spark), read_table)

    @classmethod
    def from_frames(cls, **dataframes: DataFrame) -> "PlanTables":
        """Wrap existing DataFrames, keyed by table name."""
        return cls(dataframes.__getitem__)

    def in_small_splits(self, name: str) -> DataFrame:
        """Read a table with its input split count scaled to its row count, for jobs that shuffle every row.

        Spark splits files by compressed size, but such tasks hold about ten times that in memory. Split settings
        come from the session that opened the files, so a cloned session is used to avoid affecting other jobs.
        Row groups are never split, and caller-supplied DataFrames are returned unchanged.
        """
        df = self[name]
        if self._open_in is None:
            return df
        spark = df.sparkSession
        num_splits = estimate_num_splits(df)
        if num_splits <= int(
            spark.conf.get(_MIN_SPLITS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        ):
            return df
        cloned_session = _clone_session(spark)
        cloned_session.conf.set(_MIN_SPLITS_SETTING, num_splits)
        # A union inherits the session of its left side, which keeps the job in the caller's session.
        return df.limit(0).unionByName(self._open_in(cloned_session, name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SPECS:
            raise AttributeError(name)
        return self[name]


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    return session


def _resolve_table_path(root: Folder, name: str) -> str:
    versions = VersionedFolder(root / name)
    if not versions.exists():
        return f"{root.path}/{name}.parquet"
    current_version = versions.current()
    return "/".join(
        [current_version.path, *current_version.find(f"outcome={ACCEPTED}")]
    )
