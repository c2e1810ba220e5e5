-- uses: new_detections
SELECT * FROM new_detections UNION ALL BY NAME SELECT * FROM image_detections
