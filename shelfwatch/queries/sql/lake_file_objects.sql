-- The object elements of the JSON array files at any depth.
SELECT *, len(string_split(file_path, '/')) = 2 AS in_day_folder
FROM (
    SELECT file_path, modified_at, unnest(elements) AS object,
           (generate_subscripts(elements, 1) - 1)::INT AS record_index
    FROM (
        SELECT *, CASE WHEN json_valid(content) THEN json_extract(content, '$[*]') END AS elements
        FROM lake_files WHERE ends_with(file_path, '.json')
    )
)
WHERE json_type(object) = 'OBJECT'
