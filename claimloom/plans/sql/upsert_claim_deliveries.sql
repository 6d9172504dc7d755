WITH winners AS (
    FROM {{load_medical_claims}}
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT * EXCLUDE (file_id, line_no), file_id AS source_file_id FROM winners
UNION ALL
SELECT *, NULL FROM medical_claims ANTI JOIN winners USING (claim_id)
