-- uses: latest_posts, flat_fetches
SELECT f.* EXCLUDE (fetch_seq, fetched_at) REPLACE (
           CASE WHEN p.media.photo AND p.target_path IN (SELECT image_path FROM image_files)
                THEN p.target_path END AS image_path
       )
FROM flat_fetches f JOIN latest_posts p USING (fetch_seq)
