SELECT array_to_string(string_split(file_path, '/')[:-2], '/') AS folder, count(*) AS files,
       count(*) FILTER (content = '') AS empty_files, sum(strlen(content))::BIGINT AS total_bytes,
       max(strlen(content)) AS largest_bytes,
       bool_and(len(string_split(file_path, '/')) = 2) AS is_loaded
FROM lake_files WHERE ends_with(file_path, '.json')
GROUP BY folder
