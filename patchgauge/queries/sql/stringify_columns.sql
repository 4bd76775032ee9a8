-- The inventory with the text nan for every missing sheet cell.
SELECT row_id, snapshot_date, loaded_at, coalesce(COLUMNS(* EXCLUDE (row_id, snapshot_date, loaded_at)), 'nan')
FROM server_inventory
