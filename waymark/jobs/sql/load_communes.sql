WITH wide AS MATERIALIZED $ordered_wide_table
SELECT * FROM $extended_communes
