"""Streaming jobs for medical claims."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    year,
)
from pyspark.sql.streaming import DataStreamWriter

from claimloom.benefits.medical import get_emergency_events, get_therapy_claims
from claimloom.benefits.schedule import STANDARD_MEDICAL, MedicalSchedule
from claimloom.functions.claims import is_active, is_service, all_not_null
from claimloom.functions.dates import month_start, one_year_before
from claimloom.functions.money import total
from claimloom.operators.frames import union_all
from claimloom.schemas import MEDICAL_CLAIMS
from claimloom.sources.storage import Folder
from claimloom.streaming.base import (
    AppendStreamJob,
    UpsertStreamJob,
    deduplicate_locally,
)


class DistinctClaims(AppendStreamJob):
    """Drops exact duplicates from the claims stream. Rows that share an ID but differ in any column are kept."""

    columns = MEDICAL_CLAIMS.schema

    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        # Deduplication state never expires, so store a 32-byte digest instead of the full row.
        digest = unhex(sha2(to_json(struct(*MEDICAL_CLAIMS.columns)), 256))
        return (
            deduplicate_locally(stream_df)
            .withColumn("digest", digest)
            .dropDuplicates(["digest"])
            .drop("digest")
        )


class EmergencyAdmissions(AppendStreamJob):
    """Matches emergency visits to the admissions that waive their copay, regardless of arrival order.

    Visits and admissions are deduplicated and then matched in a stream-stream join. Each pair is emitted once, in
    the micro-batch that completes it, and no batch reads the output table.
    """

    columns = "member_id string, er_date date, admission_date date"

    def __init__(self, folder: Folder, schedule: MedicalSchedule = STANDARD_MEDICAL):
        super().__init__(folder)
        self.schedule = schedule

    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        events_df = get_emergency_events(stream_df, self.schedule).withColumnRenamed(
            "day", "er_date"
        )
        join_inputs = events_df.where(~all_not_null("admission_date")).drop(
            "admission_date"
        ), events_df.where(all_not_null("admission_date"))
        visits_df, admissions_df = (
            deduplicate_locally(df).dropDuplicates() for df in join_inputs
        )
        return visits_df.join(admissions_df, ["member_id", "er_date"])


class MonthlyMedicalCost(UpsertStreamJob):
    """Aggregates row counts and amounts by month, service type and status. Late claims count in their service month."""

    key = ("month", "service_type", "claim_status")
    columns = (
        "month date, service_type string, claim_status string, row_count long, "
        "total_billed_amount decimal(20,2), total_paid_amount decimal(20,2)"
    )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(
            month_start("service_date").alias("month"), "service_type", "claim_status"
        ).agg(
            count("*").alias("row_count"),
            total("billed_amt").alias("total_billed_amount"),
            total("paid_amt").alias("total_paid_amount"),
        )


class PreventiveGaps(UpsertStreamJob):
    """Tracks each active member's last preventive visit and flags a gap if it is missing or over a year before ``as_of``.

    Visits are stored for all members, so a member who is first listed in a later run keeps their visit history.
    """

    key = ("member_id",)
    version = ("batch_id", "revision")
    columns = (
        "member_id string, last_preventive_date date, has_gap boolean, revision int"
    )

    def __init__(self, folder: Folder, members: DataFrame, as_of: date | None = None):
        super().__init__(folder)
        self.active = members.where(is_active()).select("member_id").distinct()
        self.has_gap = ~(
            col("last_preventive_date") >= one_year_before(as_of)
        ).eqNullSafe(True)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = super().writer(stream_df)
        existing_df = self.table.read()
        # Seed a row for each active member in case no claim ever arrives. A row from any batch supersedes it.
        seed_columns = {"has_gap": lit(True), "batch_id": lit(-1), "revision": lit(0)}
        new_members_df = self.active.join(
            existing_df, "member_id", "left_anti"
        ).withColumns(seed_columns)
        # Re-evaluate existing rows, since a care gap can open over time without any new claims.
        updated_columns = {"has_gap": self.has_gap, "revision": col("revision") + 1}
        self.table.merge(
            union_all(
                [
                    existing_df.where(col("has_gap") != self.has_gap).withColumns(
                        updated_columns
                    ),
                    new_members_df,
                ]
            )
        )
        return writer

    def updates(self, stream_df: DataFrame) -> DataFrame:
        visits_df = stream_df.where(
            is_service("Preventive") & all_not_null("member_id", "service_date")
        )
        return visits_df.groupBy("member_id").agg(
            F.max("service_date").alias("last_preventive_date")
        )

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumns({"has_gap": self.has_gap, "revision": lit(0)})

    def result(self) -> DataFrame:
        active_members_df = super().result().join(self.active, "member_id", "left_semi")
        return active_members_df.withColumn("has_gap", self.has_gap).drop("revision")


class TherapyAlerts(UpsertStreamJob):
    """Flags members who need authorization for further therapy in a year, and the first visit that requires it.

    The state per member, therapy type and year is a set of visit dates, so it has at most 366 entries.
    """

    key = ("member_id", "therapy_type", "service_year")
    columns = (
        "member_id string, therapy_type string, service_year int, visit_count int, "
        "authorization_date date, over_limit_date date"
    )

    def __init__(
        self,
        folder: Folder,
        code_sets: DataFrame,
        schedule: MedicalSchedule = STANDARD_MEDICAL,
    ):
        super().__init__(folder)
        self.code_sets = code_sets
        self.schedule = schedule

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return (
            get_therapy_claims(stream_df, self.code_sets, self.schedule)
            .groupBy(
                "member_id", "therapy_type", year("service_date").alias("service_year")
            )
            .agg(sort_array(collect_set("service_date")).alias("visits"))
            .select(
                *self.key,
                size("visits").alias("visit_count"),
                get("visits", self.schedule.therapy_visits_without_authorization).alias(
                    "authorization_date"
                ),
                get("visits", self.schedule.therapy_visit_limit).alias(
                    "over_limit_date"
                ),
            )
            .where(all_not_null("authorization_date"))
        )
