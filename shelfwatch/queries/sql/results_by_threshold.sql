-- Each image's kept detections, category and medical flag at five thresholds.
SELECT *, list_filter(coalesce(detections, []), lambda d:
           d.class IS NOT NULL AND d.confidence BETWEEN threshold_percent / 100 AND 1) AS kept,
       list_transform(kept, lambda d: d.class) AS classes,
       CASE WHEN list_has_any(classes, ['bottle', 'box', 'package', 'container'])
            THEN CASE WHEN 'person' IN classes THEN 'promotional' ELSE 'product_display' END
            ELSE CASE WHEN 'person' IN classes THEN 'lifestyle' ELSE 'other' END END AS category,
       list_has_any(
           classes, ['pill', 'capsule', 'tablet', 'bottle', 'syringe', 'bandage', 'glove', 'mask']
       ) AS is_medical,
       len(kept)::INT AS total_detections
FROM (SELECT *, unnest([10, 25, 50, 75, 90]) AS threshold_percent FROM detector_outputs)
