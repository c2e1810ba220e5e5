"""Tests for decoding an image column. Generated and corrupt images are synthetic test data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfwatch.session import session_settings
from shelfwatch.sources.dataset import read_table
from shelfwatch.sources.photos import SIGNATURES, image_format
from shelfwatch.sources.pixels import read_pixels
from tests.building import make_image, png, write_tree


def decoded(spark, contents):
    df = spark.createDataFrame(list(enumerate(contents)), "number INT, content BINARY")
    images_df = df.select("number", read_pixels(spark, F.col("content"))).orderBy(
        "number"
    )
    return [
        image
        and np.frombuffer(image.rgb, np.uint8).reshape(image.height, image.width, 3)
        for _, image in images_df.collect()
    ]


def test_decodes_every_png_layout_to_rgb(spark):
    rng = np.random.default_rng(1)
    images_8bit = [
        rng.integers(0, 256, (5, 7, channels), np.uint8) for channels in range(1, 5)
    ]
    images_16bit = [
        (pixels.astype(np.uint16) * 257).astype(">u2") for pixels in images_8bit
    ]
    for actual, pixels in zip(
        decoded(spark, map(png, images_8bit + images_16bit)),
        images_8bit * 2,
        strict=True,
    ):
        rgb_indices = [0, 1, 2] if pixels.shape[2] > 2 else [0, 0, 0]
        np.testing.assert_array_equal(actual, pixels[:, :, rgb_indices])


def test_invalid_images_decode_to_null(spark):
    valid_png = png(make_image())
    invalid_contents = [
        None,
        b"",
        b"<html>",
        valid_png[:5],
        valid_png[:40],
        b"GIF89a",
        b"BM\4",
        b"\xff\xd8\xff",
    ]
    assert decoded(spark, invalid_contents) == [None] * len(invalid_contents)


def test_pixels_match_spark_image_source_for_all_formats(spark, datasets, tmp_path):
    files_df = read_table(spark, str(datasets / "sf0.01"), "image_files").filter(
        "length(content) > 5"
    )
    by_format = files_df.groupBy(image_format(F.col("content")).alias("kind"))
    samples = (
        by_format.agg(F.min("content"), F.max("content"))
        .filter("kind != 'unknown'")
        .collect()
    )
    assert {row.kind for row in samples} == set(SIGNATURES)
    contents = [bytes(content) for row in samples for content in row[1:]]
    root = write_tree(tmp_path, {str(i): content for i, content in enumerate(contents)})
    expected = (
        spark.read.load(root, "image").select("image.*").orderBy("origin").collect()
    )
    for actual, image in zip(decoded(spark, contents), expected, strict=True):
        bgr_pixels = np.frombuffer(image.data, np.uint8).reshape(
            image.height, image.width, -1
        )
        np.testing.assert_array_equal(actual, bgr_pixels[:, :, [2, 1, 0]])


def test_decoder_is_available_in_every_session(spark):
    for session in (spark, spark.newSession()):
        (actual,) = decoded(session, [png(make_image((1, 2, 3), width=2, height=1))])
        assert actual.tolist() == [[[1, 2, 3]] * 2]


def test_large_images_are_sent_in_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch([[len(batch)]], ["pictures"])

    large_png = png(make_image(width=600, height=600))
    files_df = spark.createDataFrame([(large_png,)] * 12, "content BINARY").coalesce(1)
    images_df = files_df.select(read_pixels(spark, F.col("content")).alias("picture"))
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}):
        batch_sizes = [
            size
            for (size,) in images_df.mapInArrow(
                get_batch_sizes, "pictures BIGINT"
            ).collect()
        ]
    assert sum(batch_sizes) == 12 and max(batch_sizes) <= 2
