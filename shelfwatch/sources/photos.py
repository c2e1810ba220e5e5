"""List, read and decode images from the photo store."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.functions.keys import IMAGE_EXTENSIONS, path_extension
from shelfwatch.operators.images import with_image_keys, filter_by_extension
from shelfwatch.session import checkpoint_table
from shelfwatch.sources import file_tree
from shelfwatch.sources.pixels import read_pixels

# Magic bytes of each image format, in hex.
SIGNATURES = {"jpeg": "FFD8FF", "png": "89504E47", "gif": "47494638", "bmp": "424D"}

_IMAGE_COLUMN = "_picture"

# Takes an image as a height x width x 3 array of RGB bytes and returns features by column name.
FeatureExtractor = Callable[[np.ndarray], Mapping[str, Any]]

# Decodes a file's bytes into such an array, or raises if they are not a valid image.
Decoder = Callable[[bytes], np.ndarray]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Photos:
    """A set of photo files whose content is loaded lazily, so filtering is cheap.

    ``files`` has ``image_path``, ``size_bytes`` and ``modified_at``. Content is read from files
    under ``root``, or from a ``content`` column if there is no root.

    Tasks decode images as they read them, using ``decoder`` if set or the JVM's readers otherwise.
    """

    files: DataFrame
    root: str | None = None
    decoder: Decoder | None = None

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        root: str,
        extensions: Sequence[str] = IMAGE_EXTENSIONS,
        inventory: DataFrame | None = None,
    ) -> "Photos":
        """List images under ``root`` recursively, including empty files. A missing root has none.

        Each folder is listed by a single task. If that is too slow, skip the listing by passing a
        storage ``inventory`` with root-relative ``file_path``, ``size_bytes`` and ``modified_at``.
        """
        files = file_tree.list_files(spark, root) if inventory is None else inventory
        files = files.select(
            F.col("file_path").alias("image_path"), "size_bytes", "modified_at"
        )
        return cls(filter_by_extension(files, extensions), root)

    @classmethod
    def in_table(
        cls, files: DataFrame, extensions: Sequence[str] = IMAGE_EXTENSIONS
    ) -> "Photos":
        """Select the images from a DataFrame of ``image_path``, ``modified_at`` and ``content``."""
        return cls(filter_by_extension(with_size_bytes(files), extensions))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Photos":
        """Return a copy with ``func`` applied to ``files``, e.g. to filter rows or add columns."""
        return replace(self, files=func(self.files))

    def decoded_by(self, decoder: Decoder | None) -> "Photos":
        """Return a copy that uses the given image decoder."""
        return replace(self, decoder=decoder)

    def contents(self) -> DataFrame:
        """Return ``files`` with the ``content`` column loaded."""
        if self.root is None:
            return self.files
        files = self.files.withColumn("file_path", F.col("image_path"))
        return file_tree.read_files(files, self.root).drop("file_path")


def with_size_bytes(files: DataFrame) -> DataFrame:
    """Add ``size_bytes``, the byte length of the ``content`` column."""
    return files.withColumn("size_bytes", F.octet_length("content").cast("bigint"))


def scan_images(
    spark: SparkSession,
    root: str,
    extensions: Sequence[str] = IMAGE_EXTENSIONS,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """List the images under ``root`` with the channel and message ID parsed from their paths."""
    return with_image_keys(
        Photos.in_folder(spark, root, extensions, inventory).files
    ).select(
        "image_path",
        "channel",
        "message_id",
        path_extension(F.col("image_path")).alias("extension"),
        "size_bytes",
    )


def image_format(content: Column) -> Column:
    """Detect the image format from magic bytes, ignoring the file name. Defaults to 'unknown'."""
    header = F.hex(F.substring(content, 1, 4))
    formats = [
        F.when(header.startswith(signature), name)
        for name, signature in SIGNATURES.items()
    ]
    return F.coalesce(*formats, F.lit("unknown"))


def extract_image_features(
    photos: Photos, make_extractor: Callable[[], FeatureExtractor], ddl: str
) -> DataFrame:
    """Decode the photos and add ``image_format``, ``readable`` and the feature columns in ``ddl``.

    ``make_extractor`` is called once per task, so load any model there. Features are null for files
    that fail to decode. The result is checkpointed, so reusing it does not decode the images again.
    """
    return _measure(photos, make_extractor, f"readable BOOLEAN, {ddl}")


def check_readable(photos: Photos) -> DataFrame:
    """Add ``image_format`` and a ``readable`` flag indicating whether each photo decodes."""
    if photos.decoder:
        return _measure(photos, lambda: lambda pixels: {}, "readable BOOLEAN")
    checked = _with_image_data(photos).withColumn(
        "readable", F.isnotnull(_IMAGE_COLUMN)
    )
    return checkpoint_table(checked.drop(_IMAGE_COLUMN))


def _measure(
    photos: Photos, make_extractor: Callable[[], FeatureExtractor], ddl: str
) -> DataFrame:
    """Read, decode and extract features in one stage, without copying files or shuffling pixels."""
    feature_schema = StructType.fromDDL(ddl)
    to_pixels = _make_pixel_decoder(photos.decoder)
    arrow_schema = to_arrow_schema(feature_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = make_extractor()
        for batch in batches:
            rows = [
                (
                    {"readable": False}
                    if pixels is None
                    else {"readable": True, **extractor(pixels)}
                )
                for pixels in map(to_pixels, batch[_IMAGE_COLUMN])
            ]
            metadata = batch.drop_columns(_IMAGE_COLUMN)
            features = pa.RecordBatch.from_pylist(rows, arrow_schema)
            yield pa.record_batch(
                metadata.columns + features.columns,
                metadata.column_names + features.column_names,
            )

    images = _with_image_data(photos)
    schema = StructType([*images.drop(_IMAGE_COLUMN).schema, *feature_schema])
    return checkpoint_table(images.mapInArrow(process_batches, schema))


def _with_image_data(photos: Photos) -> DataFrame:
    """Add ``image_format`` and, for known formats, the pixels or raw bytes for a custom decoder."""
    files = photos.contents().withColumn("image_format", image_format(F.col("content")))
    supported_content = F.when(F.col("image_format") != "unknown", F.col("content"))
    image = (
        supported_content
        if photos.decoder
        else read_pixels(files.sparkSession, supported_content)
    )
    return files.withColumn(_IMAGE_COLUMN, image).drop("content")


def _make_pixel_decoder(
    decoder: Decoder | None,
) -> Callable[[pa.Scalar], np.ndarray | None]:
    """Return a function that converts image data to a pixel array, or ``None`` if unreadable."""

    def to_pixels(value: pa.Scalar) -> np.ndarray | None:
        if (image := value.as_py()) is None:
            return None
        if not decoder:
            shape = image["height"], image["width"], 3
            return np.frombuffer(bytearray(image["rgb"]), np.uint8).reshape(shape)
        try:
            return decoder(image)
        except (ImportError, MemoryError):
            raise
        except Exception as error:
            logger.warning("a picture does not decode: %s", error)
            return None

    return to_pixels


def decode_images(photos: Photos) -> DataFrame:
    """Return each photo's detected format, ``readable`` flag, dimensions and mean brightness."""

    def compute_stats(pixels: np.ndarray) -> dict[str, Any]:
        return {
            "width": pixels.shape[1],
            "height": pixels.shape[0],
            "brightness": pixels.mean(),
        }

    ddl = "width INT, height INT, brightness DOUBLE"
    return extract_image_features(photos, lambda: compute_stats, ddl).select(
        "image_path", "image_format", "readable", "width", "height", "brightness"
    )
