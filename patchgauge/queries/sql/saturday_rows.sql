-- The rows of the two Saturday-night patch groups.
SELECT * FROM server_inventory WHERE patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot')
