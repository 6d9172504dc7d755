"""Reference values for synthetic data. People, places, plans and NDC codes are fictional."""

from typing import NamedTuple

# The lengths 12 and 5 are coprime, so cycling through both gives 60 distinct names.
GIVEN_NAMES = tuple(
    "Ansel Brisa Corwin Dalia Emeric Fenna Galen Hollis Isaura Joren Kestrel Liora".split()
)
FAMILY_NAMES = ("Thistlewood", "Marrowby", "Quillfeather", "D'Orvane", "Velasquin")

# 25 doctor names. The first 15 are also used as primary care physicians.
DOCTORS = tuple(
    f"Dr. {given} {family}"
    for given in ("Orla", "Tobiah", "Mireille", "Caspian", "Yevane")
    for family in ("Ashgrove", "Brennick", "Calloway-Roe", "O'Farrow", "Lindqvarn")
)

SPECIALTIES = (
    "Allergy",
    "Cardiology",
    "Emergency Medicine",
    "Endocrinology",
    "Family Medicine",
    "General Surgery",
    "Gynecology",
    "Internal Medicine",
    "Nephrology",
    "Ophthalmology",
    "Optometry",
    "Psychiatry",
    "Radiology",
    "Rehabilitation",
    "Urology",
)

LOCATIONS = tuple(
    f"{town}{suffix}, {state}"
    for town, state in (
        ("Alder", "OR"),
        ("Birch", "VT"),
        ("Cedar", "IA"),
        ("Hazel", "NM"),
    )
    for suffix in ("brook", "haven", "mere", " Crossing")
)

# Plan types, in order from PLN001 to PLN010.
PLAN_TYPES = ("PPO", "HMO", "PPO", "EPO", "HMO", "HDHP", "HMO", "HMO", "PPO", "HDHP")
PLAN_BRANDS = (
    "Amber",
    "Basalt",
    "Cobalt",
    "Dune",
    "Ember",
    "Fjord",
    "Garnet",
    "Heath",
    "Indigo",
    "Juniper",
)

# Member distributions, in percent.
GENDER_SHARES = {"M": 49, "F": 49, "Other": 2}
CONDITION_SHARES = {
    "None": 40,
    "Hypertension": 25,
    "Diabetes": 20,
    "Heart Disease": 8,
    "COPD": 7,
}

# Medical claim weights: status out of 100, service type out of 10.
STATUS_SHARES = {"Denied": 10, "Pending": 5, "Approved": 85}
SERVICE_SHARES = {
    "Office Visit": 3,
    "Outpatient": 2,
    "ER": 1,
    "Inpatient": 2,
    "Preventive": 2,
}

# Weights for provider network status (out of 5) and days' supply per fill (out of 10).
NETWORK_SHARES = {"Out-of-Network": 1, "In-Network": 4}
SUPPLY_SHARES = {90: 3, 30: 7}

# Procedure codes for office, emergency, hospital and preventive visits, a colonoscopy and a mammogram.
PROCEDURE_CODES = (
    "99213",
    "99214",
    "99215",
    "99283",
    "99284",
    "99232",
    "99223",
    "99396",
    "45378",
    "77067",
)

# ICD-10 diagnosis codes and their medical claim weights, out of 50.
DIAGNOSIS_SHARES = {
    "B34.9": 2,
    "C18.9": 1,
    "D64.9": 1,
    "E03.9": 2,
    "E10.9": 1,
    "E11.9": 6,
    "E78.00": 3,
    "F32.9": 2,
    "F41.9": 2,
    "G47.33": 1,
    "H52.4": 1,
    "I10": 7,
    "I21.4": 1,
    "I25.10": 2,
    "J02.9": 2,
    "J44.9": 2,
    "J45.909": 2,
    "K21.9": 2,
    "M25.561": 2,
    "N39.0": 2,
    "R07.9": 2,
    "Z00.00": 4,
}


class Drug(NamedTuple):
    """A drug and its price range per fill, in whole dollars."""

    name: str
    drug_class: str
    lowest_price: int
    highest_price: int


DRUGS = (
    Drug("Amoxicillin", "Anti-Infective", 6, 24),
    Drug("Azithromycin", "Anti-Infective", 9, 38),
    Drug("Rivaroxaban", "Blood Thinner", 380, 540),
    Drug("Warfarin", "Blood Thinner", 5, 20),
    Drug("Atenolol", "Cardiovascular", 5, 22),
    Drug("Enalapril", "Cardiovascular", 5, 25),
    Drug("Evolocumab", "Cardiovascular", 480, 690),
    Drug("Losartan", "Cardiovascular", 7, 30),
    Drug("Pravastatin", "Cardiovascular", 6, 28),
    Drug("Simvastatin", "Cardiovascular", 5, 19),
    Drug("Dapagliflozin", "Diabetes", 420, 610),
    Drug("Dulaglutide", "Diabetes", 780, 1050),
    Drug("Glipizide", "Diabetes", 5, 21),
    Drug("Insulin Lispro", "Diabetes", 90, 230),
    Drug("Metformin", "Diabetes", 5, 26),
    Drug("Famotidine", "Digestive", 5, 23),
    Drug("Pantoprazole", "Digestive", 8, 34),
    Drug("Levothyroxine", "Hormone", 6, 29),
    Drug("Adalimumab", "Immune Therapy", 1900, 2600),
    Drug("Bupropion", "Mood and Sleep", 12, 48),
    Drug("Fluoxetine", "Mood and Sleep", 5, 27),
    Drug("Naproxen", "Pain Relief", 5, 18),
    Drug("Tramadol", "Pain Relief", 8, 35),
    Drug("Budesonide Inhaler", "Respiratory", 140, 310),
    Drug("Montelukast", "Respiratory", 7, 32),
)
