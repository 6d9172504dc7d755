-- The eligible members of all seven measures.
SELECT *, in_numerator = (measure = 'hba1c_poor_control') AS has_gap
FROM (
    SELECT member_id, measure, in_numerator, 0.72 AS target FROM {{colorectal_screening}}
    UNION ALL SELECT member_id, measure, in_numerator, 0.79 FROM {{diabetes_eye_exam}}
    UNION ALL SELECT member_id, measure, in_numerator, 0.21 FROM {{hba1c_poor_control}}
    UNION ALL SELECT member_id, measure, in_numerator, 0.87 FROM {{adherence_diabetes}}
    UNION ALL SELECT member_id, measure, in_numerator, 0.87 FROM {{adherence_hypertension}}
    UNION ALL SELECT member_id, measure, in_numerator, 0.78 FROM {{breast_screening}}
    UNION ALL SELECT member_id, measure, in_numerator, 0.88 FROM {{statin_use}}
)
