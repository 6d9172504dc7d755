FROM {{load_pharmacy_claims}}
