-- What one upsert of the whole feed would leave.
SELECT * EXCLUDE (merge_action) FROM ${upsert_orders}
