"""Cost of care: combined medical and pharmacy payments by member, plan and setting.

The two claim tables are unioned, or aggregated per member, before any join. They are never joined
directly to each other, which avoids fan-out between a member's claims and fills.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_get,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    make_date,
    month,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
)

from claimloom.functions.claims import is_approved, all_not_null
from claimloom.functions.dates import in_year, year_end, year_start
from claimloom.functions.money import (
    MONEY_TOTAL_TYPE,
    cents,
    cents_to_dollars,
    amount_or_zero,
    total,
)
from claimloom.operators.enrollment import covered_months_bitmask
from claimloom.operators.frames import union_all
from claimloom.operators.ranking import assign_total_order
from claimloom.operators.skew import colocate, join_parent
from claimloom.schemas import MEMBERS


def payments(claims: DataFrame, fills: DataFrame) -> DataFrame:
    """Union approved medical claims and all pharmacy fills into a common cost-of-care schema."""
    medical_payments = claims.where(is_approved()).select(
        "member_id",
        col("claim_id").alias("record_id"),
        col("service_date").alias("event_date"),
        col("service_type").alias("setting"),
        lit(False).alias("is_pharmacy"),
        "paid_amt",
    )
    return medical_payments.union(
        fills.select(
            "member_id", "rx_id", "fill_date", lit("Pharmacy"), lit(True), "paid_amt"
        )
    )


def medical(column: str) -> Column:
    """Return a ``payments`` column's value for medical rows, and null otherwise."""
    return when(~col("is_pharmacy"), col(column))


def pharmacy(column: str) -> Column:
    """Return a ``payments`` column's value for pharmacy rows, and null otherwise."""
    return when(col("is_pharmacy"), col(column))


def group_by_member(df: DataFrame) -> GroupedData:
    """Group claims or fills by member, colocating them first so distinct counts need no second shuffle."""
    return colocate(df.where(all_not_null("member_id")), "member_id").groupBy(
        "member_id"
    )


def member_360(members: DataFrame, claims: DataFrame, fills: DataFrame) -> DataFrame:
    """Build one profile per member with their latest enrollment row, medical totals and pharmacy totals.

    Claims of any status are included. Ties on ``enrollment_start`` are broken by the remaining columns.
    """
    tiebreaks = [
        column
        for column in MEMBERS.columns
        if column not in ("member_id", "enrollment_start")
    ]
    latest_enrollment = members.groupBy("member_id").agg(
        F.max(struct("enrollment_start", *tiebreaks)).alias("row")
    )
    medical_totals = group_by_member(claims).agg(
        count_distinct("claim_id").alias("claim_count"),
        total("paid_amt").alias("total_paid_amount"),
        F.max("service_date").alias("last_service_date"),
    )
    pharmacy_totals = group_by_member(fills).agg(
        count_distinct("rx_id").alias("rx_count"),
        total("paid_amt").alias("total_pharmacy_spend"),
        F.max("fill_date").alias("last_fill_date"),
    )
    return (
        latest_enrollment.select("member_id", "row.*")
        .select(*MEMBERS.columns)
        .join(medical_totals, "member_id", "left")
        .join(pharmacy_totals, "member_id", "left")
        .fillna(0, ["claim_count", "rx_count"])
        .withColumn(
            "total_cost",
            (
                amount_or_zero("total_paid_amount")
                + amount_or_zero("total_pharmacy_spend")
            ).cast(MONEY_TOTAL_TYPE),
        )
    )


def cost_per_member_month(
    members: DataFrame,
    claims: DataFrame,
    fills: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Compute member counts, payments and per-member-per-month (PMPM) cost by plan and month for the given years.

    A member belongs to a plan in a month if any of their enrollment rows for that plan covers the month's first day.
    A member enrolled in two plans counts fully in both.
    """
    enrolled = (
        members.withColumn("year", explode(sequence(lit(first_year), lit(last_year))))
        .groupBy("member_id", "plan_id", "year")
        .agg(covered_months_bitmask("year").alias("months"))
    )
    is_enrolled = bit_get("months", col("month_no") - 1) == 1
    # Member-months outnumber claims, so pre-aggregate members by coverage bitmask before exploding into months.
    member_counts = (
        enrolled.groupBy("plan_id", "year", "months")
        .agg(count("*").alias("members"))
        .withColumn("month_no", explode(sequence(lit(1), lit(12))))
    )
    spend = (
        payments(claims, fills)
        .where(
            all_not_null("member_id")
            & col("event_date").between(year_start(first_year), year_end(last_year))
        )
        .withColumns({"year": F.year("event_date"), "month_no": month("event_date")})
    )
    total_paid = (col("medical_paid") + col("pharmacy_paid")).cast("double")
    return (
        union_all([member_counts, join_parent(spend, enrolled, ["member_id", "year"])])
        .where(is_enrolled)
        .groupBy("plan_id", "year", "month_no")
        .agg(
            F.sum("members").alias("member_count"),
            amount_or_zero(total(medical("paid_amt"))).alias("medical_paid"),
            amount_or_zero(total(pharmacy("paid_amt"))).alias("pharmacy_paid"),
        )
        .select(
            "plan_id",
            make_date("year", "month_no", lit(1)).alias("month"),
            "member_count",
            "medical_paid",
            "pharmacy_paid",
            (total_paid / col("member_count")).alias("cost_per_member"),
        )
    )


def cost_of_care_cube(
    members: DataFrame, claims: DataFrame, fills: DataFrame
) -> DataFrame:
    """Build a cube of row counts, member counts and payments by year, care setting and chronic condition.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from real nulls: it adds 4 if year is rolled up,
    2 for setting and 1 for condition. A member with several conditions counts under the first alphabetically.
    """

    def flag_first_member_row(*partition_columns: str) -> Column:
        window = Window.partitionBy("member_id", *partition_columns).orderBy(
            *(name for name in dimensions[:2] if name not in partition_columns)
        )
        return (row_number().over(window) == 1).cast("int")

    dimensions = ("service_year", "setting", "chronic_condition")
    conditions = members.groupBy("member_id").agg(
        F.min("chronic_condition").alias("chronic_condition")
    )
    # Each member has one condition, so flagging one row per member in each group of the year/setting grouping sets
    # makes the distinct counts additive. The cube then expands pre-aggregated cells instead of raw claims.
    member_count_flags = {
        "per_cell": lit(1),
        "per_year": flag_first_member_row("service_year"),
        "per_setting": flag_first_member_row("setting"),
        "in_all": flag_first_member_row(),
    }
    cells = (
        payments(claims, fills)
        .where(all_not_null("member_id", "event_date"))
        .groupBy("member_id", F.year("event_date").alias("service_year"), "setting")
        .agg(count("*").alias("row_count"), F.sum(cents("paid_amt")).alias("cents"))
        .join(conditions, "member_id")
        .withColumns(member_count_flags)
        .groupBy(*dimensions)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "cents", *member_count_flags)
            )
        )
    )
    grouping_id = F.grouping_id().cast("int")
    return (
        cells.cube(*dimensions)
        .agg(
            grouping_id.alias("rolled_up"),
            F.sum("row_count").alias("row_count"),
            array(*map(F.sum, member_count_flags))[shiftright(grouping_id, 1)].alias(
                "member_count"
            ),
            cents_to_dollars(F.sum("cents")).alias("total_paid"),
        )
        .select("rolled_up", *dimensions, "row_count", "member_count", "total_paid")
    )


def spend_concentration(
    members: DataFrame, claims: DataFrame, fills: DataFrame, year: int
) -> DataFrame:
    """Rank all members by cost in ``year``, with the cumulative share of total spend at each rank."""
    spend = (
        payments(claims, fills)
        .where(in_year("event_date", year))
        .select("member_id", "paid_amt")
    )
    costs = (
        union_all([spend, members.select("member_id", lit(True).alias("on_file"))])
        .groupBy("member_id")
        .agg(
            amount_or_zero(total("paid_amt")).alias("total_cost"),
            bool_or("on_file").alias("on_file"),
        )
        .where("on_file")
        .drop("on_file")
    )
    ranking = assign_total_order(
        costs, [desc("total_cost"), asc("member_id")], col("total_cost")
    )
    member_count = max(ranking.row_count, 1)
    return ranking.rows.select(
        "member_id",
        "total_cost",
        col("position").alias("cost_rank"),
        col("running_sum").cast(MONEY_TOTAL_TYPE).alias("cumulative_cost"),
        try_divide(
            col("running_sum").cast("double"), lit(float(ranking.grand_total))
        ).alias("cumulative_share"),
        call_function(
            "div", col("position") * 100 + member_count - 1, lit(member_count)
        )
        .cast("int")
        .alias("top_percent"),
    )
