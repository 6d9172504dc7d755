"""Built-in semantic model for the four health plan tables, with the six standard reports as verified queries."""

from claimloom.analytics import standard_reports as reports
from claimloom.metrics.model import (
    Dimension,
    Measure,
    Model,
    Relationship,
    Table,
    VerifiedQuery,
)


def _dimension(name: str, *synonyms: str, column: str | None = None) -> Dimension:
    return Dimension(name, column or name, synonyms)


def _categorical_dimension(name: str, *synonyms: str) -> Dimension:
    return Dimension(name, name, synonyms, is_category=True)


def _distinct_count_measure(name: str, expr: str, *synonyms: str) -> Measure:
    return Measure(name, f"count(DISTINCT {expr})", synonyms, is_count=True)


def _sum_cents_sql(amount_expr: str) -> str:
    """Return SQL that sums an amount in integer cents, which is as exact as summing decimals but faster."""
    return f"sum(bigint(rint(double({amount_expr}) * 100)))"


def _sum(name: str, amount_expr: str, *synonyms: str) -> Measure:
    return Measure(
        name,
        f"CAST({_sum_cents_sql(amount_expr)} * 0.01 AS decimal(20, 2))",
        synonyms,
        is_additive=True,
    )


def _mean_measure(name: str, amount_expr: str, *synonyms: str) -> Measure:
    # avg() of a decimal would round to six places.
    return Measure(
        name,
        f"try_divide({_sum_cents_sql(amount_expr)}, 100 * count({amount_expr}))",
        synonyms,
    )


def _spend_synonyms(*subjects: str) -> list[str]:
    return [
        f"{subject} {word}"
        for subject in subjects
        for word in ("spend", "spending", "cost", "payments")
    ]


def _mean_cost_synonyms(unit: str) -> list[str]:
    return [
        f"{prefix}{word} per {unit}"
        for prefix in ("", "average ")
        for word in ("cost", "paid", "paid amount")
    ]


_MEMBERS = Table(
    "members",
    key="member_id",
    dimensions=(
        _dimension("member_id", "member", "patient"),
        _dimension("member_name", "insured name", column="name"),
        _dimension("date_of_birth", "dob", "born on", column="dob"),
        _dimension("gender", "sex"),
        _dimension("plan_id", "plan number"),
        _categorical_dimension("plan_name", "plan", "product name"),
        _categorical_dimension("plan_type", "plan", "kind of plan"),
        _dimension("pcp", "primary care physician", "family doctor"),
        _categorical_dimension(
            "chronic_condition", "condition", "diagnosis", "long-term illness"
        ),
        _dimension("smoker_ind", "smoker", "smoking"),
        _dimension("enrollment_start", "covered from", "joined on"),
        _dimension("enrollment_end", "covered until", "left on"),
    ),
    measures=(
        _distinct_count_measure(
            "member_count",
            "member_id",
            "membership",
            "covered lives",
            "how many members",
            "number of members",
        ),
        _distinct_count_measure(
            "active_member_count",
            "if(enrollment_end IS NULL, member_id, NULL)",
            "active members",
            "current membership",
            "how many active members",
            "number of active members",
        ),
    ),
)

_MEDICAL_CLAIMS = Table(
    "medical_claims",
    key="claim_id",
    dated_by="service_date",
    dimensions=(
        _dimension("claim_id", "claim"),
        _dimension("service_date", "day of care"),
        _dimension("icd10_code", "diagnosis", "icd"),
        _dimension("procedure_code", "procedure", "cpt"),
        _categorical_dimension("claim_status", "status", "claim decision"),
        _categorical_dimension("service_type", "setting", "kind of service"),
    ),
    measures=(
        _sum(
            "total_billed_amount",
            "billed_amt",
            "billed charges",
            "amount billed",
            "billed amount",
        ),
        _sum(
            "total_allowed_amount",
            "allowed_amt",
            "allowed charges",
            "amount allowed",
            "allowed amount",
        ),
        _sum(
            "total_paid_amount",
            "paid_amt",
            "amount paid",
            "paid amount",
            *_spend_synonyms("medical"),
        ),
        _distinct_count_measure(
            "claim_count",
            "claim_id",
            "medical claim volume",
            "how many claims",
            "number of claims",
        ),
        _mean_measure(
            "avg_paid_per_claim",
            "paid_amt",
            "mean claim payment",
            "visit cost",
            *_mean_cost_synonyms("claim"),
        ),
    ),
)

_PHARMACY_CLAIMS = Table(
    "pharmacy_claims",
    key="rx_id",
    dated_by="fill_date",
    dimensions=(
        _dimension("rx_id", "fill"),
        _categorical_dimension("drug_name", "drug", "medication"),
        _dimension("ndc_code", "ndc", "package code"),
        _categorical_dimension("drug_class", "class of drug"),
        _dimension("days_supply", "supply length"),
        _dimension("fill_date", "day dispensed"),
    ),
    measures=(
        _sum(
            "total_pharmacy_spend",
            "paid_amt",
            *_spend_synonyms("pharmacy", "drug", "medication"),
        ),
        _distinct_count_measure(
            "rx_count", "rx_id", "fill count", "how many fills", "number of fills"
        ),
        Measure(
            "avg_days_supply",
            "avg(days_supply)",
            ("mean supply length", "average days supply"),
        ),
        _mean_measure(
            "avg_pharmacy_cost_per_fill",
            "paid_amt",
            "mean fill payment",
            *_mean_cost_synonyms("fill"),
        ),
    ),
)

_PROVIDERS = Table(
    "providers",
    key="provider_id",
    dimensions=(
        _dimension("provider_id", "provider"),
        _dimension("provider_name", "doctor", "practice name", column="name"),
        _categorical_dimension("specialty", "field of medicine", "provider specialty"),
        _dimension("npi", "registry number"),
        _categorical_dimension("network_status", "network"),
        _categorical_dimension("location", "market", "city"),
    ),
    measures=(
        _distinct_count_measure(
            "provider_count",
            "provider_id",
            "network size",
            "how many providers",
            "number of providers",
        ),
        _mean_measure(
            "avg_cost_benchmark", "avg_cost_per_visit", "benchmark price", "visit cost"
        ),
    ),
)

_VERIFIED_QUERIES = (
    VerifiedQuery(
        "top_conditions_by_cost",
        "Which chronic conditions cost the most?",
        lambda tables, _: reports.top_conditions_by_cost(
            tables.members, tables.medical_claims
        ),
        paraphrases=(
            "Which five chronic conditions cost most in approved medical claims?",
            "Top five conditions by paid amount",
        ),
    ),
    VerifiedQuery(
        "pharmacy_spend_by_drug_class",
        "Which drug classes cost the most?",
        lambda tables, _: reports.pharmacy_spend_by_drug_class(tables.pharmacy_claims),
        paraphrases=("Rank the drug classes by spend", "Pharmacy spend by drug class"),
    ),
    VerifiedQuery(
        "members_without_preventive_visit",
        "How many members are overdue for a preventive visit?",
        lambda tables, as_of: reports.members_without_preventive_visit(
            tables.members, tables.medical_claims, as_of
        ),
        paraphrases=(
            "How many active members had no preventive visit in the last twelve months?",
            "Members with no preventive visit in twelve months",
        ),
    ),
    VerifiedQuery(
        "provider_avg_cost_by_specialty_in_network",
        "Which specialties in the network cost the most per claim?",
        lambda tables, _: reports.provider_avg_cost_by_specialty_in_network(
            tables.providers, tables.medical_claims
        ),
        paraphrases=(
            "Average paid by specialty, in network",
            "Mean claim payment by specialty, for the approved claims of in-network providers",
        ),
    ),
    VerifiedQuery(
        "monthly_pharmacy_trend",
        "How has pharmacy spend moved over the last year?",
        lambda tables, as_of: reports.monthly_pharmacy_trend(
            tables.pharmacy_claims, as_of
        ),
        paraphrases=(
            "Monthly pharmacy trend",
            "Spend on drugs by month, over the last twelve months",
        ),
    ),
    VerifiedQuery(
        "diabetes_members_top_pharmacy_spend",
        "Which members with diabetes cost the most in drugs?",
        lambda tables, _: reports.get_top_members_by_pharmacy_spend(
            tables.members, tables.pharmacy_claims, "Diabetes"
        ),
        paraphrases=(
            "Top ten members with the condition diabetes by pharmacy spend",
            "Diabetic members with the highest spend",
        ),
    ),
)

_GLOSSARY = (
    (
        "cost",
        "spend",
        "spending",
        "paid",
        "payment",
        "amount",
        "expense",
        "expensive",
        "costly",
    ),
    ("drug", "pharmacy", "prescription"),
    ("visit", "care", "checkup"),
    ("diabetes", "diabetic"),
    ("in network", "in the network", "contracted"),
)

HEALTH_PLAN = Model(
    tables=(_MEMBERS, _MEDICAL_CLAIMS, _PHARMACY_CLAIMS, _PROVIDERS),
    relationships=(
        Relationship("members", "member_id", "medical_claims", "member_id"),
        Relationship("members", "member_id", "pharmacy_claims", "member_id"),
        Relationship("providers", "provider_id", "medical_claims", "provider_id"),
    ),
    verified_queries=_VERIFIED_QUERIES,
    glossary=_GLOSSARY,
)

# Paid amount for approved claims only. total_paid_amount also includes amounts reserved for pending claims.
APPROVED_PAID_AMOUNT = _sum(
    "approved_paid_amount", "if(claim_status = 'Approved', paid_amt, NULL)"
)
