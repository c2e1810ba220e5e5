"""Explicit schemas. The library never infers a schema from JSON or CSV."""

# The nine fields of a message record, in the order used by the lake and the tables.
RECORD_FIELDS = (
    "message_id",
    "channel_name",
    "message_date",
    "message_text",
    "has_media",
    "image_path",
    "views",
    "forwards",
    "replies",
)

CHANNEL_LISTS = "list_id BIGINT, channels STRING"

SOURCE_POSTS = """
    fetch_seq BIGINT, fetched_at TIMESTAMP_NTZ, channel_name STRING, post_id BIGINT,
    posted_at TIMESTAMP_NTZ, post_text STRING, media STRUCT<photo: BOOLEAN>,
    views INT, forwards INT, replies STRUCT<replies: INT>
"""

LAKE_RECORDS = """
    record_seq BIGINT, landed_at TIMESTAMP_NTZ, message_id BIGINT, channel_name STRING,
    message_date STRING, message_text STRING, has_media BOOLEAN, image_path STRING,
    views INT, forwards INT, replies INT
"""

LAKE_FILES = "file_path STRING, modified_at TIMESTAMP_NTZ, content STRING"

# A listing of the files under a root directory, such as an object store inventory report.
INVENTORY = "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"

SERVING_MESSAGES = """
    message_id BIGINT, channel_name STRING, message_date TIMESTAMP_NTZ, message_text STRING,
    has_media BOOLEAN, image_path STRING, views INT, forwards INT, replies INT,
    scraped_at TIMESTAMP_NTZ
"""

RAW_MESSAGES = f"{SERVING_MESSAGES}, raw_data STRING"

SEARCH_REQUESTS = (
    "request_id BIGINT, query_text STRING, channel_name STRING, max_results INT"
)

IMAGE_FILES = "image_path STRING, modified_at TIMESTAMP_NTZ, content BINARY"

DETECTOR_MODELS = (
    "model_id BIGINT, model_name STRING, class_names ARRAY<STRING>, content BINARY"
)

DETECTIONS = "ARRAY<STRUCT<class_id: INT, class: STRING, confidence: DOUBLE, bbox: ARRAY<DOUBLE>>>"

DETECTOR_OUTPUTS = f"image_path STRING, detections {DETECTIONS}"

IMAGE_RESULTS = f"""
    image_path STRING, channel STRING, message_id BIGINT, category STRING, is_medical BOOLEAN,
    object_counts MAP<STRING, INT>, top_objects {DETECTIONS}, total_detections INT,
    detections {DETECTIONS}
"""

SIMPLE_IMAGE_RESULTS = """
    message_id BIGINT, channel STRING, image_path STRING, category STRING,
    total_detections INT, object_classes ARRAY<STRING>
"""

IMAGE_DETECTIONS = """
    detection_id BIGINT, message_id BIGINT, channel_name STRING, image_path STRING,
    category STRING, is_medical BOOLEAN, total_detections INT, object_counts STRING,
    top_objects STRING, processed_at TIMESTAMP_NTZ
"""
