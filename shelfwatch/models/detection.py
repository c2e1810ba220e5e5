"""Run object detection on photos with a caller-supplied model."""

import logging
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.functions.detections import DEFAULT_THRESHOLD, filter_by_confidence
from shelfwatch.operators.merges import image_key
from shelfwatch.sources.photos import (
    FeatureExtractor,
    Photos,
    check_readable,
    extract_image_features,
)

logger = logging.getLogger(__name__)


class Detection(NamedTuple):
    """An object detected in an image. ``bbox`` is x1, y1, x2, y2 in pixels."""

    class_id: int
    name: str
    confidence: float
    bbox: Sequence[float]


# Detects the objects in one image, given as a height x width x 3 array of RGB bytes.
Model = Callable[[np.ndarray], Iterable[Detection]]

# Returns one row per photo, with ``image_path`` and ``detections``.
Detector = Callable[[Photos], DataFrame]


def detect_objects(
    photos: Photos,
    load_model: Callable[[], Model],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each photo's ``image_path``, ``readable`` and ``detections`` at or above ``threshold``.

    ``load_model`` runs once per task, and an error in it fails the job. If a photo is unreadable or
    inference fails on it, its row is kept with no detections.
    """

    def create_extractor() -> FeatureExtractor:
        model = load_model()

        def detect(pixels: np.ndarray) -> dict:
            try:
                detections = [
                    (
                        int(class_id),
                        name,
                        float(confidence),
                        [float(coord) for coord in bbox],
                    )
                    for class_id, name, confidence, bbox in model(pixels)
                ]
            except Exception:
                logger.warning("the model failed on a picture", exc_info=True)
                detections = []
            return {"detections": detections}

        return detect

    detections_df = extract_image_features(
        photos, create_extractor, f"detections {schemas.DETECTIONS}"
    )
    filtered_detections = filter_by_confidence(F.col("detections"), threshold)
    return detections_df.select(
        "image_path", "readable", filtered_detections.alias("detections")
    )


def model_detector(load_model: Callable[[], Model]) -> Detector:
    """Build a detector that runs a model and leaves confidence filtering to the image job."""
    return lambda photos: detect_objects(photos, load_model, threshold=0.0)


def recorded_detector(outputs: DataFrame) -> Detector:
    """Build a detector that looks up an external detector's recorded outputs by image path.

    Backslashes are normalized to slashes, and duplicates are resolved by keeping the row with the
    smallest original path. Photos that have no matching row or fail to decode get no detections.
    Only photos with recorded detections are decoded.
    """
    deduplicated = outputs.groupBy(image_key().alias("image_key")).agg(
        F.min_by("detections", "image_path").alias("detections")
    )

    def join_detections(files: DataFrame) -> DataFrame:
        non_empty = deduplicated.filter(F.size("detections") > 0)
        return files.join(non_empty, image_key() == F.col("image_key"))

    def detect(photos: Photos) -> DataFrame:
        readable_df = check_readable(photos.transform(join_detections)).filter(
            "readable"
        )
        detections_df = readable_df.select("image_path", "detections")
        return photos.files.select("image_path").join(
            detections_df, "image_path", "left"
        )

    return detect
