SELECT * EXCLUDE (delivery_order) FROM ${enriched_rows}
