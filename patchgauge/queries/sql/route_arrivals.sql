-- The three folders of each valid record. The first three parts of a path are the scheme and the bucket.
SELECT message_id, record_no, file_uri, input_path,
       nullif(array_to_string(list_transform(string_split(input_path, '/'),
              lambda part, place: if(place > 3 AND part = 'raw', 'processed', part)), '/'), input_path) AS processed_path,
       input_path || 'model/' AS model_path
FROM ({{arrival_records}})
