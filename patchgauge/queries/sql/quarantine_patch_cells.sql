-- The malformed patch-list cells.
SELECT row_id, list_column, snapshot_date, account_id, cell_text
FROM ({{list_tokens}}) JOIN server_inventory USING (row_id)
WHERE NOT well_formed
