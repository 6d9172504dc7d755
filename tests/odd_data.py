"""Generate a small, fully synthetic health plan dataset that covers a wide range of edge cases.

Values are drawn from short lists, producing duplicate ids, tied and boundary dates, and orphaned foreign keys.
One member and one provider are hot keys with about a third of the rows. Some staged CSV lines are deliberately malformed.
"""

import random
from datetime import date, timedelta

from pyspark.sql.types import VarcharType

from claimloom.schemas import PLAN_TABLES, TableSpec

NAMES = [
    "Ann",
    "ann",
    "Lee, Jr.",
    'Bo "B" Ek',
    "a\\b\\",
    " pad ",
    "NULL",
    "Null",
    "",
    "Zoë",
    "Ｚ",
    "𝔘ma",
    "#1",
    "x\ny",
]
AMOUNTS = [
    "0.00",
    "1.00",
    "1.01",
    "-1.01",
    "0.02",
    "250.00",
    "500.00",
    "500.01",
    "999.98",
    "-4000.00",
    "12000.50",
]
BOUNDARY_DAYS = """
    2015-12-31 2016-01-01 2016-02-29 2019-02-27 2019-02-28 2020-12-31 2021-01-01 2021-02-28 2022-12-31 2023-01-01
    2023-12-31 2024-01-01 2024-02-29 2024-12-31 2025-01-01 2025-01-02 2025-01-31 2025-02-01 2025-04-14 2025-04-15
    2025-06-15 2025-06-16 2025-09-30 2025-10-01 2025-11-30 2025-12-30 2025-12-31 2026-01-01 2026-12-31
""".split()
CONDITIONS = [
    "None",
    "Diabetes",
    "Diabetes",
    "diabetes",
    "COPD",
    "Hypertension",
    "Heart Disease",
    "",
]
SPECIALTIES = [
    "Ophthalmology",
    "Optometry",
    "Family Medicine",
    "Internal Medicine",
    "Cardiology",
    "",
]
SERVICE_TYPES = [
    "Office Visit",
    "Outpatient",
    "Inpatient",
    "ER",
    "ER",
    "Preventive",
    "er",
    "ER ",
]

CODES = {
    "diabetes": ["E10*", "E11*", "E11.2"],
    "hypertension": ["I10"],
    "cardiovascular_disease": ["I2*", "P-HEART"],
    "colorectal_exclusion": ["C18*"],
    "mastectomy": ["P-MAST"],
    "colonoscopy": ["P-COL"],
    "sigmoidoscopy": ["P-SIG"],
    "ct_colonography": ["P-CT"],
    "stool_dna": ["P-DNA"],
    "fecal_test": ["P-FIT"],
    "mammogram": ["P-MAM*", "P-MAM2"],
    "cervical_cytology": ["P-CYT"],
    "cervical_cotest": ["P-COT", "P-CYT"],
    "eye_exam": ["P-EYE"],
    "retinal_photo": ["P-PIC"],
    "wellness_visit": ["P-WELL", "Z00"],
    "mental_health_visit": ["P-MIND", "F32"],
    "physical_therapy": ["P-PT*"],
    "occupational_therapy": ["P-OT", "P-PT2"],
    "speech_therapy": ["P-ST"],
    "equipment": ["D*", "D1"],
}
LOOKBACKS = {
    "P-COL": 120,
    "P-SIG": 60,
    "P-DNA": 36,
    "P-FIT": 12,
    "P-MAM*": 24,
    "P-MAM2": 3,
    "P-EYE": 12,
    "Z00": 0,
}
DIAGNOSES = [
    "E11.2",
    "E11.9",
    "E10",
    "e11",
    "I10",
    "I10 ",
    "I25.1",
    "Z00",
    "F32",
    "D50",
    "P-COL",
    "R05",
    "R05",
    "",
]
PROCEDURES = [
    code.rstrip("*")
    for codes in CODES.values()
    for code in codes
    if code not in ("C18*", "P-MAST")
]

DRUG_CLASSES = """
    metformin metformin sulfonylurea dpp4 sglt2 insulin glp1 glp1_weight ace_inhibitor arb arb
    statin_generic statin_brand pcsk9 opioid opioid opioid biologic
""".split()
DRUG_TIERS = [1, 3, 2, 2, 4, 3, 5, 5, 1, 2, 4, 1, 4, 5, 1, 2, 3, 6]

DOCUMENT_LINES = [
    *[
        "",
        " \t",
        "---",
        " ------ \t",
        "--",
        "- - -",
        "---x",
        "=====",
        "\r",
        "a\rb",
        "!?",
        "x y\x85",
        " ",
    ],
    *[
        "Diabetes care",
        " EYE exams ",
        'Résumé, "β" form 12',
        "Heart drugs; heart DRUGS",
        "refills by post",
    ]
    * 6,
]

VALID_FIELDS = {
    "date": ["2024-02-29", "2025-12-31", '"2025-01-01"', "0001-01-01"],
    "boolean": ["true", "FALSE", "tRuE"],
    "integer": ["30", "+90", "-5", "0099999", "-99999"],
    "decimal": [
        "12",
        "1.005",
        "-1.005",
        "+0.004",
        "99999999.994",
        '"7.5"',
        "-0.00",
        "1." + "4" * 45,
    ],
}
INVALID_FIELDS = {
    "date": [
        "2025-02-29",
        "2025-1-01",
        " 2025-01-01",
        "0000-01-01",
        "2025-01-01T00:00",
        "01/02/2025",
    ],
    "boolean": ["yes", "1", "true "],
    "integer": ["100000", "-100000", "30.0", "3e1", " 30", "３０"],
    "decimal": ["99999999.995", "1e3", ".5", "5.", "$5", "NaN", '"1,000"', "9" * 45],
}
TEXT_FIELDS = [
    "abc",
    '"a,b"',
    '"a""b"',
    'a"b',
    'ab"',
    '""""',
    "a\\",
    '"a\\"',
    " x ",
    ' "x"',
    "None",
    "Null",
    "é𝔘",
]
NULL_FIELDS = ["", "NULL", "null", '""', '"NULL"']
BROKEN_FIELDS = ['"open', '"a"b', '"a" ', '"', '"a""', "one,too many"]


def generate_edge_case_plan(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    return _EdgeCasePlanGenerator(random.Random(seed)).tables()


class _EdgeCasePlanGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng

    def tables(self) -> dict[str, list[dict]]:
        return {
            "members": self.with_copies(self.member, 110),
            "providers": self.with_copies(self.provider, 60),
            "medical_claims": self.with_copies(self.claim, 2500),
            "pharmacy_claims": self.with_copies(self.fill, 2000),
            "lab_results": self.with_copies(self.lab_result, 400),
            "outreach_contacts": self.with_copies(self.contact, 300),
            "staged_files": [
                self.delivery(file_id) for file_id in self.rng.sample(range(40), 24)
            ],
            "policy_docs": [self.document(doc_id) for doc_id in range(-1, 14)],
            "policy_questions": [
                {
                    "question_id": question_id,
                    "text": text,
                    "category": self.pick([None, None, "quality", "dental"]),
                }
                for question_id, text in enumerate(
                    [None, " ?? ", "zzz", "EYE eye exams", "β résumé", "heart care 12"]
                    * 2
                )
            ],
            "formulary": [
                {
                    "drug_name": f"Drug {n}",
                    "therapy_class": therapy_class,
                    "tier": tier,
                    "maintenance": n % 4 != 3,
                }
                for n, (therapy_class, tier) in enumerate(zip(DRUG_CLASSES, DRUG_TIERS))
            ],
            "code_sets": [
                {
                    "set_name": name,
                    "code": code.rstrip("*"),
                    "is_prefix": code.endswith("*"),
                    "lookback_months": LOOKBACKS.get(code),
                }
                for name, codes in CODES.items()
                for code in codes
            ],
            "measure_terms": [
                {"term": "heads", "measure_name": "member_count"},
                {"term": " Heads ", "measure_name": "provider_count"},
                {"term": "Claim_Count", "measure_name": "rx_count"},
                {"term": "outlay\t", "measure_name": "avg_paid_per_claim"},
                {"term": "rx_count", "measure_name": "no_such_measure"},
            ],
        }

    def pick(self, values: list):
        return None if self.rng.random() < 0.05 else self.rng.choice(values)

    def key(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if self.rng.random() < 1 / 3 else self.rng.randrange(cardinality)}"

    def day(self) -> str | None:
        date_in_2025 = date(2025, 1, 1) + timedelta(self.rng.randrange(365))
        return self.pick([self.rng.choice(BOUNDARY_DAYS), date_in_2025.isoformat()])

    def with_copies(self, make_row, count: int) -> list[dict]:
        rows = [make_row(i) for i in range(count)]
        rows += self.rng.choices(rows, k=count // 10) + rows[:1] * 30
        self.rng.shuffle(rows)
        return rows

    def member(self, _: int) -> dict:
        age = self.rng.choice(
            [17, 18, 21, 44, 45, 50, 55, 60, 64, 65, 74, 75, 76, 85, 86]
        )
        return {
            "member_id": self.key("M", 50),
            "name": self.pick(NAMES),
            "dob": self.pick([date(2025 - age, 1, 1), date(2025 - age, 12, 31)]),
            "gender": self.pick(["F", "F", "M", "f"]),
            "plan_id": self.pick(["A", "B", "C", "D", "E", "a"]),
            "plan_name": self.pick(NAMES),
            "plan_type": self.pick(["HMO", "PPO", ""]),
            "pcp": self.pick(NAMES[:2]),
            "chronic_condition": self.pick(CONDITIONS),
            "smoker_ind": self.pick([True, False]),
            "enrollment_start": self.pick(BOUNDARY_DAYS[:22]),
            "enrollment_end": self.pick(
                [None] * 20 + BOUNDARY_DAYS[10:] + ["9999-12-31"]
            ),
        }

    def provider(self, _: int) -> dict:
        return {
            "provider_id": self.rng.choice([self.key("P", 30)] * 20 + ["NULL"]),
            "name": self.pick(NAMES + ["a\r\nb", "c\rd"]),
            "specialty": self.pick(SPECIALTIES),
            "npi": self.pick(
                [str(self.rng.randrange(90)), str(self.rng.randrange(900)), ""]
            ),
            "network_status": self.pick(
                ["In-Network", "In-Network", "Out-of-Network", "in-network"]
            ),
            "location": self.pick(
                ["Ash, OR", "ash, OR", "Ｚ", "𝔘", "Elm, VT", "Oak, IA", ""]
            ),
            "avg_cost_per_visit": self.pick(AMOUNTS),
        }

    def claim(self, _: int) -> dict:
        use_rare_code = self.rng.random() < 0.006
        return {
            "claim_id": self.key("C", 2000),
            "member_id": self.pick([self.key("M", 60)]),
            "service_date": self.day(),
            "provider_id": self.pick([self.key("P", 25)]),
            "icd10_code": self.pick(DIAGNOSES),
            "procedure_code": self.pick(
                ["C18.9", "P-MAST"]
                if use_rare_code
                else PROCEDURES + ["P-PT"] * 8 + ["X"] * 20
            ),
            "billed_amt": self.pick(AMOUNTS),
            "allowed_amt": self.pick(AMOUNTS),
            "paid_amt": self.pick(AMOUNTS),
            "claim_status": self.pick(
                ["Approved"] * 8 + ["Denied", "Pending", "approved"]
            ),
            "service_type": self.pick(SERVICE_TYPES),
        }

    def fill(self, _: int) -> dict:
        return {
            "rx_id": self.key("R", 1500),
            "member_id": self.pick([self.key("M", 45)]),
            "drug_name": self.pick(
                [f"Drug {number}" for number in range(len(DRUG_CLASSES) + 1)]
            ),
            "ndc_code": self.pick(["1", "2"]),
            "drug_class": self.pick(
                ["Diabetes", "Heart/Eye", "diabetes ", "Unheard", ""]
            ),
            "days_supply": self.pick(
                [30, 30, 30, 90, 90, 90, 1, 7, 8, 31, 91, 0, -30, 400]
            ),
            "paid_amt": self.pick(AMOUNTS),
            "fill_date": self.day(),
            "prescriber_id": self.pick([self.key("P", 35)]),
        }

    def lab_result(self, result_id: int) -> dict:
        return {
            "result_id": result_id,
            "member_id": self.pick([self.key("M", 60)]),
            "test_name": self.pick(["HbA1c", "HbA1c", "HbA1c", "hba1c", "LDL"]),
            "result_date": self.pick(BOUNDARY_DAYS[12:]),
            "result_value": self.pick(["7.4", "7.5", "9.0", "9.1"]),
        }

    def contact(self, contact_id: int) -> dict:
        return {
            "contact_id": contact_id,
            "member_id": self.pick([self.key("M", 60)]),
            "contact_date": self.day(),
            "channel": self.pick(["phone", "letter"]),
            "topic": self.pick(["statin_use", "breast_screening"]),
            "responded": self.pick([True, False]),
        }

    def document(self, doc_id: int) -> dict:
        lines = self.rng.choices(DOCUMENT_LINES, k=self.rng.choice([0, 3, 40, 120]))
        text = self.rng.choice(["\n", "\r\n"]).join(lines) + self.rng.choice(
            ["", "\n", "\r"]
        )
        return {
            "doc_id": doc_id,
            "category": self.pick(["quality", "pharmacy"]),
            "text": text,
        }

    def delivery(self, file_id: int) -> dict:
        spec = PLAN_TABLES[file_id % 4]
        lines = [
            self.delivery_line(spec) for _ in range(self.rng.choice([0, 1, 60, 60]))
        ]
        line_ending = self.rng.choice(["\n", "\r\n"])
        return {
            "file_id": file_id,
            "target_table": self.rng.choice([spec.name] * 9 + [spec.name.upper()]),
            "csv_text": line_ending.join(lines) + self.rng.choice(["", line_ending]),
        }

    def delivery_line(self, spec: TableSpec) -> str:
        fields = [self.delivery_field(data_type) for data_type in spec.columns.values()]
        if self.rng.random() < 0.8:
            fields[0] = self.key("C", 60)
        return self.rng.choice(
            [",".join(fields)] * 20
            + ["", " ", ",".join(fields[1:]), ",".join(spec.columns)]
        )

    def delivery_field(self, data_type) -> str:
        if isinstance(data_type, VarcharType):
            valid = [
                *TEXT_FIELDS,
                "𝔘" * data_type.length,
                '"' + '""' * data_type.length + '"',
            ]
            invalid = ["x" * (data_type.length + 1)]
        else:
            valid = VALID_FIELDS[data_type.typeName()]
            invalid = INVALID_FIELDS[data_type.typeName()]
        (choices,) = self.rng.choices(
            [valid, NULL_FIELDS, invalid, BROKEN_FIELDS], [85, 10, 4, 1]
        )
        return self.rng.choice(choices)
