-- Each storage event once.
SELECT DISTINCT file_uri, sequencer, input_path FROM ({{arrival_records}})
