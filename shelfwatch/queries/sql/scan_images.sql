-- uses: image_paths
SELECT image_path, channel, message_id,
       regexp_extract(image_path, '\.(jpg|jpeg|png|gif|bmp)$', 1) AS extension,
       octet_length(content) AS size_bytes
FROM image_files JOIN image_paths USING (image_path) WHERE extension <> ''
