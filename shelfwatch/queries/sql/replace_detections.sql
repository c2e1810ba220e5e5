-- uses: new_detections
SELECT * FROM new_detections
UNION ALL BY NAME
SELECT * FROM image_detections
WHERE replace(image_path, '\', '/') NOT IN (SELECT replace(image_path, '\', '/') FROM new_detections)
