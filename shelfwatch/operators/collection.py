"""Parse channel lists and normalize fetched posts into flat data lake records."""

import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import format_iso_timestamp, utc_literal
from shelfwatch.functions.keys import PHOTO_FOLDER, photo_path
from shelfwatch.operators.ordering import last_per_key, top_per_group

POST_KEY_COLUMNS = ("channel_name", "post_id")

# The prefix that precedes the channel name in a channel URL.
LINK_MARKER = "t.me/"

_WHITESPACE_PATTERN = r"[\s\x1c-\x1f]"
_TRIM_PATTERN = rf"(?U)\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"


def parse_channels(
    channel_lists: DataFrame, column: str = "channels", link_marker: str = LINK_MARKER
) -> DataFrame:
    """Explode comma-separated lists of channel names and links into one row per entry.

    Preserves the other input columns and adds ``item_index`` (the position before filtering),
    ``channel_name`` and ``handle`` (the name without a leading '@'). Blank entries and links
    without a name are dropped.
    """
    other_cols = [name for name in channel_lists.columns if name != column]
    items = channel_lists.select(
        *other_cols, F.posexplode(F.split(column, ",")).alias("item_index", "item")
    )
    item = F.regexp_replace("item", _TRIM_PATTERN, "")
    name_from_link = F.regexp_extract(item, f"{re.escape(link_marker)}([^/]+)", 1)
    name = F.when(item.contains(link_marker), name_from_link).otherwise(item)
    return (
        items.select(*other_cols, "item_index", name.alias("channel_name"))
        .filter(F.col("channel_name") != "")
        .withColumn("handle", F.regexp_replace("channel_name", r"\A@", ""))
    )


def listed_channels(
    channel_lists: DataFrame, link_marker: str = LINK_MARKER
) -> DataFrame:
    """Return the distinct channel handles across all lists as ``channel_name``."""
    entries = parse_channels(channel_lists, link_marker=link_marker)
    return entries.select(F.col("handle").alias("channel_name")).distinct()


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate posts, keeping the latest fetch of each."""
    return last_per_key(fetches, POST_KEY_COLUMNS, ["fetch_seq"])


def latest_per_channel(
    fetches: DataFrame,
    channels: DataFrame | None = None,
    limit: int = 1000,
    before: datetime | None = None,
    after: datetime | None = None,
) -> DataFrame:
    """Return the top ``limit`` posts by id for each of ``channels`` (default: all).

    Uses the latest fetch of each post and adds its rank as ``place``. ``before`` and ``after`` are
    exclusive, and setting either one drops posts with a null ``posted_at``.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    posts = latest_fetches(fetches)
    if before:
        posts = posts.filter(F.col("posted_at") < utc_literal(before))
    if after:
        posts = posts.filter(F.col("posted_at") > utc_literal(after))
    latest_posts = top_per_group(posts, ["channel_name"], [F.desc("post_id")], limit)
    if channels is None:
        return latest_posts
    # Join last: the posts are now limited per channel and already partitioned by the join key.
    return latest_posts.join(channels.select("channel_name").distinct(), "channel_name")


def attach_media(
    posts: DataFrame, images: DataFrame, folder: str = PHOTO_FOLDER
) -> DataFrame:
    """Add ``image_path`` to posts: the photo's path if it exists in ``images``, otherwise null."""
    expected_path = photo_path(F.col("channel_name"), F.col("post_id"), folder)
    stored_paths = images.select(F.col("image_path").alias("_stored"))
    return (
        posts.join(stored_paths, expected_path == F.col("_stored"), "left")
        .withColumn("image_path", F.when(F.col("media.photo"), F.col("_stored")))
        .drop("_stored")
    )


def pending_media(
    posts: DataFrame, images: DataFrame, folder: str = PHOTO_FOLDER
) -> DataFrame:
    """Return photo posts whose file is missing from ``images``, with their download target path."""
    photo_posts = posts.filter(F.col("media.photo")).select(
        "channel_name",
        F.col("post_id").alias("message_id"),
        "posted_at",
        photo_path(F.col("channel_name"), F.col("post_id"), folder).alias(
            "target_path"
        ),
    )
    return photo_posts.join(
        images, F.col("target_path") == F.col("image_path"), "left_anti"
    )


def normalize_posts(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten posts to the nine record fields, followed by ``extra_cols``.

    ``image_path`` is null unless :func:`attach_media` has added it.
    """
    has_image_path = "image_path" in posts.columns
    return posts.select(
        F.col("post_id").alias("message_id"),
        "channel_name",
        format_iso_timestamp(F.col("posted_at")).alias("message_date"),
        F.coalesce("post_text", F.lit("")).alias("message_text"),
        F.col("media").isNotNull().alias("has_media"),
        (
            "image_path"
            if has_image_path
            else F.lit(None).cast("string").alias("image_path")
        ),
        "views",
        "forwards",
        F.coalesce("replies.replies", F.lit(0)).alias("replies"),
        *extra_cols,
    )
