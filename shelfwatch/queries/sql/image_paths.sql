-- The channel and message id that each path of the photo store or the detector names.
SELECT image_path, parts[-2] AS channel,
       CASE WHEN regexp_full_match(stem, '\d{1,18}') THEN stem::BIGINT END AS message_id
FROM (
    SELECT image_path, regexp_split_to_array(image_path, '[/\\]') AS parts,
           regexp_replace(parts[-1], '\.[^.]*$', '') AS stem
    FROM (SELECT image_path FROM image_files UNION SELECT image_path FROM detector_outputs)
)
