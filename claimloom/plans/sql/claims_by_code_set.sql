-- Each medical claim row once for every code that it matches.
SELECT medical_claims.*, set_name, lookback_months
FROM medical_claims JOIN code_sets
  ON code IN (icd10_code, procedure_code)
  OR (is_prefix AND (starts_with(icd10_code, code) OR starts_with(procedure_code, code)))
