SELECT * EXCLUDE (export_date) FROM {{cleaned_carelogs}}
