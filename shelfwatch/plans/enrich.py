"""Image enrichment jobs: detect objects, classify images, then export and load the results."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.functions.detections import DEFAULT_RULES, ImageRules
from shelfwatch.models.detection import Detector
from shelfwatch.operators import images, merges
from shelfwatch.plans.warehouse import Warehouse
from shelfwatch.session import checkpoint_table, run_concurrently, temporary_scratch
from shelfwatch.sources import exports
from shelfwatch.sources.photos import Decoder, Photos
from shelfwatch.sources.tables import Table, empty_dataframe

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportPaths:
    """Export paths under an enrichment run's output folder."""

    folder: str

    @property
    def csv(self) -> str:
        return f"{self.folder}/results_csv"

    @property
    def json(self) -> str:
        return f"{self.folder}/results_json"

    @property
    def summary(self) -> str:
        return f"{self.folder}/summary_json"


def export_results(
    detections: DataFrame, output_dir: str, rules: ImageRules = DEFAULT_RULES
) -> DataFrame:
    """Classify detector outputs once, export them as CSV, JSON and a summary, and return them."""
    paths = ExportPaths(output_dir)
    results = checkpoint_table(images.enrich_images(detections, rules))
    run_concurrently(
        detections.sparkSession,
        lambda: exports.write_detections_csv(results, paths.csv),
        lambda: exports.write_detections_json(results, paths.json),
        lambda: exports.write_summary_json(results, paths.summary),
    )
    return results


def export_simple_results(
    detections: DataFrame, output_dir: str, rules: ImageRules = DEFAULT_RULES
) -> DataFrame:
    """Export simplified results for JPEG and PNG images as CSV and JSON, and read the JSON back."""
    spark = detections.sparkSession
    paths = ExportPaths(output_dir)
    exports.write_detections_json(
        images.enrich_images_simple(detections, rules), paths.json
    )
    results = exports.read_detections_json(
        spark, paths.json, schemas.SIMPLE_IMAGE_RESULTS
    )
    exports.write_detections_csv(results, paths.csv, simple=True)
    return results


def load_detections(
    warehouse: Warehouse,
    results_path: str,
    as_of: datetime,
    mode: Literal["replace", "append"] = "replace",
) -> int:
    """Atomically load exported JSON results into ``image_detections`` and return the row count.

    In 'replace' mode each result replaces its image's existing rows, so reruns create no
    duplicates. In 'append' mode existing rows are kept as history. A missing export loads nothing.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    table = warehouse.table("image_detections").create_if_absent(
        schemas.IMAGE_DETECTIONS
    )
    last_id = _max_detection_id(table)
    results = exports.read_detections_json(warehouse.spark, results_path)
    rows = merges.to_detection_rows(results, as_of, last_id)
    row_count = rows.count()
    id_metadata = {
        "last_id": last_id + row_count,
        "last_id_in": table.pointer().writes + 1,
    }
    if row_count and mode == "append":
        empty_df = table.read(days=())
        table.update(
            empty_df.select("detection_id"),
            rows.union,
            found=empty_df,
            follows=id_metadata,
        )
    elif row_count:
        keys = rows.select(merges.image_number().alias("image_number"))
        table.update(
            keys, partial(merges.replace_detections, incoming=rows), follows=id_metadata
        )
    logger.info("loaded %d image results", row_count)
    return row_count


def _max_detection_id(table: Table) -> int:
    """Return the highest detection id assigned so far.

    Each load records this high-water mark, so only partitions changed by other writers are scanned.
    """
    snapshot = table.pointer()
    untracked_rows = table.read(
        snapshot.days_changed_after(snapshot.follows.get("last_id_in", 0))
    )
    max_untracked_id = untracked_rows.agg(F.max("detection_id")).first()[0]
    return max(max_untracked_id or 0, snapshot.follows.get("last_id", 0))


def enrich_and_load(
    warehouse: Warehouse,
    detections: DataFrame,
    output_dir: str,
    as_of: datetime,
    rules: ImageRules = DEFAULT_RULES,
) -> int:
    """Classify, export and load detector outputs, and return the number of images."""
    with temporary_scratch(warehouse.spark, "enrich"):
        export_results(detections, output_dir, rules)
    return load_detections(warehouse, ExportPaths(output_dir).json, as_of)


@dataclass(frozen=True)
class PhotoScoringConfig:
    """Configuration for running a ``detector`` on a ``folder`` of photos.

    With ``skip_scored``, only photos that are new or modified since they were loaded are scored.
    Providing an ``inventory`` of the folder skips file listing. For ``decoder``, see :class:`Photos`.
    """

    folder: str
    detector: Detector
    skip_scored: bool = False
    inventory: DataFrame | None = None
    decoder: Decoder | None = None


def enrich_photo_store(
    warehouse: Warehouse,
    config: PhotoScoringConfig,
    output_dir: str,
    as_of: datetime,
    rules: ImageRules = DEFAULT_RULES,
) -> int:
    """Run the detector once over the photos, export and load the results, and return their count.

    The exports contain only the photos scored in this run. If there are none, nothing is written.
    """
    spark = warehouse.spark
    with temporary_scratch(spark, "photos"):
        photos = Photos.in_folder(spark, config.folder, inventory=config.inventory)
        if config.skip_scored and warehouse.table("image_detections").exists():
            scored = warehouse.read("image_detections")
            pending = empty_dataframe(spark, schemas.DETECTOR_OUTPUTS)
            photos = photos.transform(
                lambda files: images.unscored_images(files, scored, pending)
            )
        if photos.files.isEmpty():
            logger.warning("found no images to score in %s", config.folder)
            return 0
        detections = config.detector(photos.decoded_by(config.decoder))
        return enrich_and_load(warehouse, detections, output_dir, as_of, rules)
