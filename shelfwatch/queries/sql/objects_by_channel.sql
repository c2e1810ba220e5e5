-- uses: image_results
SELECT channel, found.class AS detected_class, count(DISTINCT image_path) AS images,
       count(*) AS objects, images / max(channel_images) AS image_share
FROM kept_objects
JOIN (SELECT *, count(*) OVER (PARTITION BY channel) AS channel_images FROM image_results)
    USING (image_path)
GROUP BY channel, detected_class
