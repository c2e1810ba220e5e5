SELECT file_path,
       CASE WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(content) THEN 'invalid_json'
            WHEN json_type(content) <> 'ARRAY' THEN 'not_array' END AS problem,
       strlen(content) AS size_bytes
FROM lake_files
WHERE len(string_split(file_path, '/')) = 2 AND ends_with(file_path, '.json') AND problem IS NOT NULL
