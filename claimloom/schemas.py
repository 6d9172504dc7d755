"""Schemas for every table that the library reads."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

MONEY = DecimalType(10, 2)


@dataclass(frozen=True)
class TableSpec:
    """A table's name and ordered columns. ``VarcharType`` lengths are validated when CSV is loaded."""

    name: str
    columns: Mapping[str, DataType]

    @property
    def id_column(self) -> str:
        """The name of the first column. Its values are never null, but uniqueness is not enforced."""
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        """The schema for Spark readers, which require ``StringType`` in place of ``VarcharType``."""
        return StructType(
            [
                StructField(
                    name,
                    StringType() if isinstance(data_type, VarcharType) else data_type,
                )
                for name, data_type in self.columns.items()
            ]
        )


MEMBERS = TableSpec(
    "members",
    {
        "member_id": VarcharType(20),
        "name": VarcharType(100),
        "dob": DateType(),
        "gender": VarcharType(10),
        "plan_id": VarcharType(20),
        "plan_name": VarcharType(100),
        "plan_type": VarcharType(20),
        "pcp": VarcharType(100),
        "chronic_condition": VarcharType(50),
        "smoker_ind": BooleanType(),
        "enrollment_start": DateType(),
        "enrollment_end": DateType(),
    },
)

MEDICAL_CLAIMS = TableSpec(
    "medical_claims",
    {
        "claim_id": VarcharType(20),
        "member_id": VarcharType(20),
        "service_date": DateType(),
        "provider_id": VarcharType(20),
        "icd10_code": VarcharType(10),
        "procedure_code": VarcharType(10),
        "billed_amt": MONEY,
        "allowed_amt": MONEY,
        "paid_amt": MONEY,
        "claim_status": VarcharType(20),
        "service_type": VarcharType(30),
    },
)

PHARMACY_CLAIMS = TableSpec(
    "pharmacy_claims",
    {
        "rx_id": VarcharType(20),
        "member_id": VarcharType(20),
        "drug_name": VarcharType(100),
        "ndc_code": VarcharType(15),
        "drug_class": VarcharType(50),
        "days_supply": IntegerType(),
        "paid_amt": MONEY,
        "fill_date": DateType(),
        "prescriber_id": VarcharType(20),
    },
)

PROVIDERS = TableSpec(
    "providers",
    {
        "provider_id": VarcharType(20),
        "name": VarcharType(100),
        "specialty": VarcharType(50),
        "npi": VarcharType(15),
        "network_status": VarcharType(20),
        "location": VarcharType(100),
        "avg_cost_per_visit": MONEY,
    },
)

STAGED_FILES = TableSpec(
    "staged_files",
    {
        "file_id": LongType(),
        "target_table": StringType(),
        "arrived_at": TimestampType(),
        "csv_text": StringType(),
    },
)

LAB_RESULTS = TableSpec(
    "lab_results",
    {
        "result_id": LongType(),
        "member_id": StringType(),
        "test_name": StringType(),
        "result_date": DateType(),
        "result_value": DecimalType(4, 1),
    },
)

OUTREACH_CONTACTS = TableSpec(
    "outreach_contacts",
    {
        "contact_id": LongType(),
        "member_id": StringType(),
        "contact_date": DateType(),
        "channel": StringType(),
        "topic": StringType(),
        "responded": BooleanType(),
    },
)

POLICY_DOCS = TableSpec(
    "policy_docs",
    {"doc_id": LongType(), "category": StringType(), "text": StringType()},
)

POLICY_QUESTIONS = TableSpec(
    "policy_questions",
    {"question_id": LongType(), "text": StringType(), "category": StringType()},
)

FORMULARY = TableSpec(
    "formulary",
    {
        "drug_name": StringType(),
        "therapy_class": StringType(),
        "tier": IntegerType(),
        "maintenance": BooleanType(),
    },
)

CODE_SETS = TableSpec(
    "code_sets",
    {
        "set_name": StringType(),
        "code": StringType(),
        "is_prefix": BooleanType(),
        "lookback_months": IntegerType(),
    },
)

MEASURE_TERMS = TableSpec(
    "measure_terms", {"term": StringType(), "measure_name": StringType()}
)

# The four tables that are generated, delivered as CSV and described by the metrics model.
PLAN_TABLES = (MEMBERS, MEDICAL_CLAIMS, PHARMACY_CLAIMS, PROVIDERS)

SUPPORTING_TABLES = (
    STAGED_FILES,
    LAB_RESULTS,
    OUTREACH_CONTACTS,
    POLICY_DOCS,
    POLICY_QUESTIONS,
    FORMULARY,
    CODE_SETS,
    MEASURE_TERMS,
)

TABLE_SPECS = {spec.name: spec for spec in PLAN_TABLES + SUPPORTING_TABLES}
