-- The exported visits that cleaning keeps, with their export_date.
SELECT * EXCLUDE (kept) FROM {{typed_carelogs}} WHERE kept
