SELECT * EXCLUDE (export_date) FROM {{new_visits}}
