-- One row per detection that has a class and a confidence from 0.25 to 1.
SELECT * FROM (
    SELECT image_path, (generate_subscripts(detections, 1) - 1)::INT AS object_index,
           unnest(detections) AS found
    FROM detector_outputs
)
WHERE found.class IS NOT NULL AND found.confidence BETWEEN 0.25 AND 1
