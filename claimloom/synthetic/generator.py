"""Generate the four related plan tables, each as a shuffle-free projection of ``spark.range``.

Every value is a function of the seed and the row number, and foreign keys are derived from the table
sizes. The output is therefore deterministic regardless of partitioning or task retries.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    date_sub,
    expr,
    get,
    lit,
    lpad,
    pmod,
    when,
    xxhash64,
)

from claimloom.functions.literals import sql_list
from claimloom.schemas import MONEY
from claimloom.sources.tables import PlanTables
from claimloom.synthetic import vocabulary

POPULATION_DATE = date(2025, 1, 1)
FIRST_ACTIVITY_DATE = date(2023, 1, 1)
ACTIVITY_DAYS = 1095

# Keeps task retries cheap and each output file at about 100 MB.
ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class Sizes:
    """The number of rows to generate for each table."""

    members: int
    providers: int
    medical_claims: int
    pharmacy_claims: int

    @classmethod
    def for_members(cls, num_members: int) -> "Sizes":
        """Return sizes at the default ratios: one provider per 5 members, and 8 claims and 3.5 fills per member."""
        return cls(
            num_members, -(-num_members // 5), 8 * num_members, 7 * num_members // 2
        )


@dataclass(frozen=True)
class Generator:
    """Generates a dataset of the given ``sizes``.

    By default, categorical values cycle with the row number. This gives exact proportions but correlates the
    columns: all of a member's claims may have the same status. ``mixed`` samples them independently instead.
    """

    spark: SparkSession
    sizes: Sizes
    seed: int = 0
    mixed: bool = False
    partitions: int | None = None

    def tables(self) -> PlanTables:
        """Generate all four tables."""
        return PlanTables.from_frames(
            members=self.members(),
            medical_claims=self.medical_claims(),
            pharmacy_claims=self.pharmacy_claims(),
            providers=self.providers(),
        )

    def providers(self) -> DataFrame:
        """Generate the provider directory, with 20% of providers out of network."""
        return self._table(
            self.sizes.providers,
            provider_id=self._provider_id(col("id")),
            name=self._pick("doctor", vocabulary.DOCTORS),
            specialty=self._pick("specialty", vocabulary.SPECIALTIES),
            npi=self._draw("npi", 1_000_000_000, 1_999_999_999).cast("string"),
            network_status=self._pick("network", vocabulary.NETWORK_SHARES),
            location=self._pick("location", vocabulary.LOCATIONS),
            avg_cost_per_visit=self._draw("benchmark", 65, 750).cast(MONEY),
        )

    def members(self) -> DataFrame:
        """Generate adult members across ten plans. About 20% smoke, and about 20% disenrolled in the last year."""

        def random_past_date(salt: str, min_days: int, max_days: int) -> Column:
            return date_sub(
                lit(POPULATION_DATE), self._draw(salt, min_days, max_days).cast("int")
            )

        plan_index = self._slot("plan", len(vocabulary.PLAN_TYPES))
        plan_type = _element_at(vocabulary.PLAN_TYPES, plan_index)
        name_parts = self._pick("given", vocabulary.GIVEN_NAMES), self._pick(
            "family", vocabulary.FAMILY_NAMES
        )
        return self._table(
            self.sizes.members,
            member_id=self._member_id(col("id")),
            name=concat_ws(" ", *name_parts),
            dob=random_past_date("birth", 8000, 29200),
            gender=self._pick("gender", vocabulary.GENDER_SHARES),
            plan_id=_format_id(
                "PLN", plan_index, len(vocabulary.PLAN_TYPES), min_digits=3
            ),
            plan_name=concat_ws(
                " ", _element_at(vocabulary.PLAN_BRANDS, plan_index), plan_type
            ),
            plan_type=plan_type,
            pcp=self._pick("pcp", vocabulary.DOCTORS[:15]),
            chronic_condition=self._pick("condition", vocabulary.CONDITION_SHARES),
            smoker_ind=self._chance("smoker", percent=20),
            enrollment_start=random_past_date("joined", 730, 1825),
            enrollment_end=when(
                self._chance("has left", percent=20), random_past_date("left", 30, 365)
            ),
        )

    def medical_claims(self) -> DataFrame:
        """Generate medical claims, assigned to members round-robin, with paid < allowed < billed amounts."""

        def random_fraction_of(
            amount: Column, salt: str, min_percent: int, max_percent: int
        ) -> Column:
            percent = self._draw(salt, min_percent, max_percent).cast("decimal(3,0)")
            return F.round(amount * percent * lit(Decimal("0.01")), 2).cast(MONEY)

        status = self._pick("status", vocabulary.STATUS_SHARES)
        billed = self._draw("billed", 80, 12000).cast(MONEY)
        allowed = random_fraction_of(billed, "allowed", 40, 75)
        return self._table(
            self.sizes.medical_claims,
            claim_id=_format_id(
                "CLM", col("id"), self.sizes.medical_claims, min_digits=7
            ),
            member_id=self._member_id(col("id") % self.sizes.members),
            service_date=self._activity_date("service day"),
            provider_id=self._provider_id(
                self._draw("billing provider", 0, self.sizes.providers - 1)
            ),
            icd10_code=self._pick("diagnosis", vocabulary.DIAGNOSIS_SHARES),
            procedure_code=self._pick("service", vocabulary.PROCEDURE_CODES),
            billed_amt=billed,
            allowed_amt=allowed,
            paid_amt=when(status == "Denied", 0)
            .otherwise(random_fraction_of(allowed, "paid", 70, 95))
            .cast(MONEY),
            claim_status=status,
            service_type=self._pick("service", vocabulary.SERVICE_SHARES),
        )

    def pharmacy_claims(self) -> DataFrame:
        """Generate fills, assigned to members round-robin. The drug determines the NDC, class and price range."""
        drug_index = self._slot("drug", len(vocabulary.DRUGS))
        drug = vocabulary.Drug(
            *(_element_at(values, drug_index) for values in zip(*vocabulary.DRUGS))
        )
        return self._table(
            self.sizes.pharmacy_claims,
            rx_id=_format_id("RX", col("id"), self.sizes.pharmacy_claims, min_digits=7),
            member_id=self._member_id(col("id") % self.sizes.members),
            drug_name=drug.name,
            ndc_code=concat(
                lit("99999-"), (drug_index + 1001).cast("string"), lit("-01")
            ),
            drug_class=drug.drug_class,
            days_supply=self._pick("supply", vocabulary.SUPPLY_SHARES),
            paid_amt=self._draw("price", drug.lowest_price, drug.highest_price).cast(
                MONEY
            ),
            fill_date=self._activity_date("fill day"),
            prescriber_id=self._provider_id(
                self._draw("prescriber", 0, self.sizes.providers - 1)
            ),
        )

    def _table(self, num_rows: int, **columns: Column) -> DataFrame:
        num_partitions = self.partitions or max(
            self.spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
        )
        df = self.spark.range(0, num_rows, numPartitions=num_partitions)
        return df.select(*(column.alias(name) for name, column in columns.items()))

    def _draw(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Return a pseudorandom integer from ``low`` to ``high`` inclusive. Each salt gives independent values."""
        return low + pmod(
            xxhash64(lit(f"{self.seed}:{salt}"), "id"), lit(high - low + 1)
        )

    def _chance(self, salt: str, percent: int) -> Column:
        return self._draw(salt, 1, 100) <= percent

    def _slot(self, salt: str, num_slots: int) -> Column:
        return (
            self._draw(salt, 0, num_slots - 1) if self.mixed else col("id") % num_slots
        ).cast("int")

    def _pick(self, salt: str, choices: Sequence | Mapping) -> Column:
        """Select one of ``choices`` for each row. A mapping's values are used as integer weights."""
        values = (
            list(Counter(choices).elements())
            if isinstance(choices, Mapping)
            else list(choices)
        )
        return _element_at(values, self._slot(salt, len(values)))

    def _activity_date(self, salt: str) -> Column:
        return date_add(
            lit(FIRST_ACTIVITY_DATE), self._draw(salt, 0, ACTIVITY_DAYS - 1).cast("int")
        )

    def _member_id(self, row_index: Column) -> Column:
        return _format_id("MBR", row_index, self.sizes.members, min_digits=6)

    def _provider_id(self, row_index: Column) -> Column:
        return _format_id("PRV", row_index, self.sizes.providers, min_digits=6)


def _element_at(values: Sequence, index: Column) -> Column:
    return get(expr(f"array{sql_list(values)}"), index)


def _format_id(
    prefix: str, row_index: Column, num_rows: int, min_digits: int
) -> Column:
    """Format a 1-based, zero-padded id. The width grows with the table because ``lpad`` truncates longer values."""
    return concat(
        lit(prefix),
        lpad((row_index + 1).cast("string"), max(min_digits, len(str(num_rows))), "0"),
    )
