SELECT * EXCLUDE (raw_value) FROM {{raw_times}}
