"""Surrogate key generation and key extraction from image paths."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PHOTO_FOLDER = "images"

# Case-sensitive file extensions accepted by the full and simple image jobs.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "gif", "bmp")
SIMPLE_IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")

# Hashed in place of null key parts. Same as dbt_utils, so keys match those in SQL warehouses.
_SURROGATE_KEY_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column) -> Column:
    """Return the MD5 hex digest of the parts, cast to strings and joined by '-'.

    The key depends only on the row, so fact tables can derive dimension keys without a join.
    """
    string_parts = [
        F.coalesce(part.cast("string"), F.lit(_SURROGATE_KEY_NULL_PLACEHOLDER))
        for part in parts
    ]
    return F.md5(F.concat_ws("-", *string_parts))


def date_key(day: str) -> str:
    """Return the surrogate key for a ``YYYY-MM-DD`` date."""
    return hashlib.md5(day.encode()).hexdigest()


def photo_path(channel: Column, post_id: Column, folder: str = PHOTO_FOLDER) -> Column:
    """Build the storage path of a post's photo: ``<folder>/<channel>/<id>.jpg``."""
    return F.concat(
        F.lit(f"{folder}/"), channel, F.lit("/"), post_id.cast("string"), F.lit(".jpg")
    )


def normalize_path_separators(path: Column) -> Column:
    """Replace backslashes with forward slashes to support Windows paths."""
    return F.replace(path, F.lit("\\"), F.lit("/"))


def path_channel(path: Column) -> Column:
    """Extract the channel from a path's parent directory name; null if there is none."""
    return F.try_element_at(F.split(normalize_path_separators(path), "/"), F.lit(-2))


def path_message_id(path: Column) -> Column:
    """Parse the file stem as a message ID; null unless it consists of 1 to 18 digits."""
    file_name = F.substring_index(normalize_path_separators(path), "/", -1)
    return F.regexp_extract(file_name, r"\A([0-9]{1,18})(?:\.[^.]*)?\z", 1).try_cast(
        "bigint"
    )


def path_extension(path: Column) -> Column:
    """Return the text after the last dot in a path, or null if there is no dot."""
    return F.when(path.contains("."), F.substring_index(path, ".", -1))


def has_extension(path: Column, extensions: Sequence[str]) -> Column:
    """Check whether a path's file extension is one of ``extensions``."""
    return path_extension(path).isin(*extensions)
