-- uses: fct_messages
SELECT detection_id, message_id, channel_key, date_key, views, forwards, replies, total_engagement,
       d.image_path, category AS image_category, is_medical, total_detections, object_counts,
       top_objects,
       CASE category WHEN 'promotional' THEN 'Promotional (Person + Product)'
            WHEN 'product_display' THEN 'Product Display'
            WHEN 'lifestyle' THEN 'Lifestyle (Person Only)' ELSE 'Other' END AS category_label,
       CASE WHEN is_medical THEN 'Medical' ELSE 'Non-Medical' END AS medical_flag, processed_at
FROM image_detections d LEFT JOIN fct_messages USING (message_id)
