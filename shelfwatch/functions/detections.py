"""Column expressions for filtering object detections and classifying images from them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch import vocabulary

DEFAULT_THRESHOLD = 0.25


@dataclass(frozen=True)
class ImageRules:
    """Confidence threshold and the object classes that mark an image as promotional or medical."""

    threshold: float = DEFAULT_THRESHOLD
    person_classes: Sequence[str] = vocabulary.PERSON_CLASSES
    product_classes: Sequence[str] = vocabulary.PRODUCT_CLASSES
    medical_classes: Sequence[str] = vocabulary.MEDICAL_CLASSES

    def __post_init__(self) -> None:
        if not 0 <= self.threshold <= 1:
            raise ValueError(f"threshold must be from 0 to 1, not {self.threshold}")


DEFAULT_RULES = ImageRules()


def is_confident(
    detection: Column, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    """Check whether a detection has a non-null class and a confidence in ``[threshold, 1]``."""
    return detection["class"].isNotNull() & detection["confidence"].between(
        threshold, 1.0
    )


def filter_by_confidence(
    detections: Column, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    """Keep detections that meet the threshold, preserving order. A null array becomes empty."""
    return F.coalesce(
        F.filter(detections, lambda detection: is_confident(detection, threshold)),
        F.array(),
    )


def _contains_any_class(detections: Column, classes: Sequence[str]) -> Column:
    return F.arrays_overlap(
        detections["class"], F.lit(list(classes)).cast("array<string>")
    )


def image_category(detections: Column, rules: ImageRules = DEFAULT_RULES) -> Column:
    """Categorize an image by whether it contains a person, a product, both or neither."""
    has_person = _contains_any_class(detections, rules.person_classes)
    has_product = _contains_any_class(detections, rules.product_classes)
    return (
        F.when(has_person & has_product, "promotional")
        .when(has_product, "product_display")
        .when(has_person, "lifestyle")
        .otherwise("other")
    )


def is_medical(detections: Column, rules: ImageRules = DEFAULT_RULES) -> Column:
    """Check whether any detection has a medical class."""
    return F.coalesce(
        _contains_any_class(detections, rules.medical_classes), F.lit(False)
    )


def object_counts(detections: Column) -> Column:
    """Return a map from class to detection count, in first-seen order."""
    classes = detections["class"]
    distinct_classes = F.array_distinct(classes)
    counts = F.transform(
        distinct_classes, lambda name: F.size(F.filter(classes, lambda x: x == name))
    )
    return F.map_from_arrays(distinct_classes, counts)


def object_classes(detections: Column) -> Column:
    """Return the distinct classes, sorted in binary order."""
    return F.sort_array(F.array_distinct(detections["class"]))


def top_objects(detections: Column, k: int = 5) -> Column:
    """Return the top ``k`` detections by descending confidence; ties keep their input order."""
    with_sort_keys = F.transform(
        detections,
        lambda detection, index: F.struct(
            (-detection["confidence"]).alias("doubt"),
            index.alias("index"),
            detection.alias("found"),
        ),
    )
    return F.slice(F.sort_array(with_sort_keys), 1, k)["found"]
