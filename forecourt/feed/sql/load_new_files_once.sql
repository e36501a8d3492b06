WITH files AS (
    SELECT file_id, file_name, min(file_id) OVER (PARTITION BY content) AS first_file_id,
        CASE escape_char
            WHEN '\' THEN regexp_replace(content, '(?s)(^|[,\n])"(?:[^"\\]|\\.)*"', '\1x', 'g')
            ELSE regexp_replace(content, '(^|[,\n])"(?:[^"]|"")*"', '\1x', 'g')
        END AS unquoted,
        list_filter(regexp_split_to_array(unquoted, '\r?\n'), lambda r: r <> '') AS records
    FROM listing_files
)
SELECT file_id, file_name, if(file_id = first_file_id, 'loaded', 'duplicate') AS status,
    first_file_id,
    if(file_id = first_file_id, greatest(len(records) - 1, 0), 0) AS records_loaded
FROM files
