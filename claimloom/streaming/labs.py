"""Streaming jobs for lab results."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from claimloom.functions.labs import is_hba1c
from claimloom.quality.measures import HBA1C_POOR_CONTROL_THRESHOLD
from claimloom.sources.storage import Folder
from claimloom.streaming.base import UpsertStreamJob

# Columns for a member's latest and previous results, in sort key order.
_RESULT_COLUMNS = ("result_date", "result_id", "result_value")
_PREVIOUS_RESULT_COLUMNS = ("previous_date", "previous_id", "previous_value")


class Hba1cControl(UpsertStreamJob):
    """Tracks each member's latest HbA1c result, previous value and poor control flag.

    Each micro-batch writes one row per member with its two latest results, and the table merges those rows into
    the two latest overall. This handles late and duplicate results without streaming state or reading the
    output table. Results that cannot be among the latest two are dropped before the shuffle.
    """

    key = ("member_id",)
    columns = (
        "member_id string, result_id long, result_date date, result_value decimal(4,1), "
        "previous_date date, previous_id long, previous_value decimal(4,1), poor_control boolean"
    )

    def __init__(self, folder: Folder):
        # A table written using a state store lacks the previous result dates, so its rows cannot be merged.
        if folder.find("checkpoint/state"):
            raise ValueError(
                f"{folder.path} keeps previous results in a state store; start in a new destination"
            )
        super().__init__(folder)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        def keep_latest_two_per_member(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distinct_results = (
                    pa.table(batch)
                    .group_by(batch.schema.names, use_threads=False)
                    .aggregate([])
                )
                sorted_results = distinct_results.sort_by(
                    [(name, "descending") for name in batch.schema.names]
                )
                member_ids = sorted_results["member_id"].to_numpy()
                keep_mask = np.ones(len(sorted_results), bool)
                keep_mask[2:] = member_ids[2:] != member_ids[:-2]
                yield from sorted_results.filter(keep_mask).to_batches()

        hba1c_df = stream_df.where(is_hba1c()).select("member_id", *_RESULT_COLUMNS)
        return hba1c_df.mapInArrow(keep_latest_two_per_member, hba1c_df.schema)

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        # Pin the partition count. AQE would coalesce partitions by compressed size, making each task's sort larger.
        num_partitions = int(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self.combine(
            batch_df.repartition(num_partitions, "member_id").to(self.table.schema)
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge rows holding a result and an optional previous result into one status row per member."""
        previous_result = struct(
            *(
                col(column).alias(name)
                for column, name in zip(_PREVIOUS_RESULT_COLUMNS, _RESULT_COLUMNS)
            )
        )
        is_latest = col("result") == F.max("result").over(
            Window.partitionBy("member_id")
        )
        return (
            df.select(
                "member_id",
                struct(*_RESULT_COLUMNS).alias("result"),
                previous_result.alias("previous"),
            )
            .withColumn(
                "earlier", when(is_latest, col("previous")).otherwise(col("result"))
            )
            .groupBy("member_id")
            .agg(F.max("result").alias("result"), F.max("earlier").alias("previous"))
            .select("member_id", "result.*", "previous.*")
            .toDF("member_id", *_RESULT_COLUMNS, *_PREVIOUS_RESULT_COLUMNS)
            .withColumn(
                "poor_control", col("result_value") > HBA1C_POOR_CONTROL_THRESHOLD
            )
            .to(self.table.schema)
        )

    def result(self) -> DataFrame:
        return super().result().drop("previous_date", "previous_id")
