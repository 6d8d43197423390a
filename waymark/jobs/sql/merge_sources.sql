SELECT * EXCLUDE (place) FROM $ordered_wide_table
