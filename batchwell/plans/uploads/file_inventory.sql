SELECT object_key, dataset, count(*) OVER (PARTITION BY object_key) AS uploads, landed_at,
       strlen(csv_text) AS size_bytes,
       len([line FOR line IN regexp_split_to_array(csv_text, '\r?\n')[2:] IF line <> '']) AS records
FROM landed_files
QUALIFY put_id = max(put_id) OVER (PARTITION BY object_key)
