"""Tests for image decoding, object detection and the image jobs. Images and corrupt files are synthetic."""

import csv
import json
import os
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.functions.detections import ImageRules
from shelfwatch.models.detection import (
    Detection,
    detect_objects,
    model_detector,
    recorded_detector,
)
from shelfwatch.plans import enrich
from shelfwatch.queries import images as queries
from shelfwatch.sources import exports, file_tree, photos
from shelfwatch.sources.dataset import read_table
from shelfwatch.sources.photos import Photos
from tests.building import (
    NOW,
    found,
    make_dataframe,
    make_image,
    png,
    read_tree,
    write_tree,
)
from tests.comparing import assert_rows, run_reference_sql
from tests.faults import stopped_before_writing

RED = (255, 0, 0)
BLUE = (0, 0, 255)
BLACK = (0, 0, 0)


def make_fake_model_loader():
    """Return a loader for a fake model that labels red as a person, blue as a bottle, and raises on black."""

    def load():
        def model(pixels):
            class_name = {RED: "person", BLUE: "bottle"}[tuple(pixels[0, 0])]
            return [
                Detection(0, class_name, 0.25, (0, 0, 1, 1)),
                Detection(5, "pill", 0.2, (0, 0, 2, 2)),
            ]

        return model

    return load


def read_csv_rows(folder):
    rows = []
    for path in Path(folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_images_decode_regardless_of_file_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "toLocalIterator", None)
    monkeypatch.delattr(file_tree, "store_files")
    half_black = png(
        make_image((30, 60, 90), [(BLACK, (0, 0, 5, 4))], width=10, height=4)
    )
    files = {
        "a/1.jpg": half_black,
        "_copy/1:1.bmp": half_black,
        "grey.png": png(make_image((7,))),
        "deep.png": png(np.full((2, 3, 1), 0xC801, ">u2")),
        "deep_clear.png": png(np.full((2, 3, 2), (0xC801, 0x4007), ">u2")),
        "_old/ጤና a+b%20.png": half_black,
        "[a]/_1.png": half_black,
        "clear.png": png(make_image((3, 6, 9, 0))),
        "cut.png": half_black[:5],
        "empty.gif": b"",
        "page.jpg": b"<html>",
        "ignored.JPG": half_black,
    }
    unreadable = False, None, None, None
    expected = [
        ("a/1.jpg", "png", True, 10, 4, 30.0),
        ("_copy/1:1.bmp", "png", True, 10, 4, 30.0),
        ("grey.png", "png", True, 48, 48, 7.0),
        ("deep.png", "png", True, 3, 2, 200.0),
        ("deep_clear.png", "png", True, 3, 2, 200.0),
        ("_old/ጤና a+b%20.png", "png", True, 10, 4, 30.0),
        ("[a]/_1.png", "png", True, 10, 4, 30.0),
        ("clear.png", "png", True, 48, 48, 6.0),
        ("cut.png", "png", *unreadable),
        ("empty.gif", "unknown", *unreadable),
        ("page.jpg", "unknown", *unreadable),
    ]
    images_df = make_dataframe(
        spark,
        "image_files",
        [{"image_path": p, "content": c} for p, c in files.items()],
    )
    for store in (
        Photos.in_folder(spark, write_tree(tmp_path, files)),
        Photos.in_table(images_df),
    ):
        assert_rows(photos.decode_images(store), expected)


def test_decodes_all_four_photo_store_formats(spark, datasets):
    dataset = str(datasets / "sf0.01")
    sizes_df = photos.with_size_bytes(read_table(spark, dataset, "image_files")).drop(
        "content"
    )
    rows = queries.decode_images(spark, dataset).join(sizes_df, "image_path").collect()
    assert len(rows) == len(run_reference_sql("scan_images", dataset))
    assert {row.image_format for row in rows if row.readable} == set(photos.SIGNATURES)
    for row in rows:
        assert row.readable == (row.image_format != "unknown" and row.size_bytes > 5)
        assert not row.readable or (48 <= row.width <= 96 and 0 < row.brightness <= 255)


def test_image_extensions_are_configurable(spark, tmp_path):
    root = write_tree(tmp_path, {"shop/1.webp": b"", "shop/2.jpg": b"x"})
    assert_rows(
        photos.scan_images(spark, root, ["webp"]),
        [("shop/1.webp", "shop", 1, "webp", 0)],
    )


def test_detection_keeps_unreadable_and_failing_images(spark, tmp_path):
    files = {
        "red.png": png(make_image(RED)),
        "black.png": png(make_image(BLACK)),
        "bad.png": b"?",
    }
    store = Photos.in_folder(spark, write_tree(tmp_path, files))
    detections_df = detect_objects(store, make_fake_model_loader())
    assert sorted(detections_df.collect()) == [
        ("bad.png", False, []),
        ("black.png", True, []),
        ("red.png", True, [(0, "person", 0.25, [0, 0, 1, 1])]),
    ]


def test_recorded_detector_uses_min_path_for_each_readable_image(spark):
    files = [
        ("a/1.png", png(make_image())),
        ("a/2.png", b"?"),
        ("a/3.png", png(make_image())),
    ]
    images_df = make_dataframe(
        spark, "image_files", [{"image_path": p, "content": c} for p, c in files]
    )
    labels = [("a\\1.png", "box"), ("a/1.png", "pill"), ("a/2.png", "mask")]
    outputs = [
        {"image_path": path, "detections": [found(class_name)]}
        for path, class_name in labels
    ]
    detections_df = recorded_detector(
        make_dataframe(spark, "detector_outputs", outputs)
    )(Photos.in_table(images_df))
    expected = [("a/1.png", ["pill"]), ("a/2.png", None), ("a/3.png", None)]
    assert_rows(detections_df.select("image_path", "detections.class"), expected)


def test_folder_with_inventory_is_decoded_in_jvm_without_copying(
    spark, tmp_path, monkeypatch
):
    root = write_tree(
        tmp_path, {"a/1.png": png(make_image()), "a/unlisted.png": png(make_image())}
    )
    inventory_df = spark.createDataFrame([("a/1.png", 99, NOW)], schemas.INVENTORY)
    for module, name in [
        (file_tree, "_walk"),
        (file_tree, "_store"),
        (photos, "_measure"),
    ]:
        monkeypatch.delattr(module, name)
    outputs = [{"image_path": "a/1.png", "detections": [found("pill")]}]
    detector = recorded_detector(make_dataframe(spark, "detector_outputs", outputs))
    detections_df = detector(Photos.in_folder(spark, root, inventory=inventory_df))
    assert_rows(
        detections_df.select("image_path", "detections.class"), [("a/1.png", ["pill"])]
    )


def test_photo_store_job_matches_detector_outputs(spark, datasets):
    dataset = str(datasets / "sf0.001")
    readable_paths = {
        row[0]
        for row in queries.decode_images(spark, dataset).filter("readable").collect()
    }
    results = {
        row[0].replace("\\", "/"): row[3:6]
        for row in run_reference_sql("enrich_images", dataset)
    }
    defaults = "other", False, 0
    expected = [
        (
            path,
            channel,
            message_id,
            *(results.get(path, defaults) if path in readable_paths else defaults),
            NOW,
        )
        for path, channel, message_id, *_ in run_reference_sql("scan_images", dataset)
    ]
    assert_rows(queries.enrich_photo_store(spark, dataset), expected)


def test_photo_store_job_can_skip_scored_images(warehouse, tmp_path):
    photos_dir = tmp_path / "photos"
    output_dir = tmp_path / "exports"

    def run_job():
        detector = model_detector(make_fake_model_loader())
        config = enrich.PhotoScoringConfig(str(photos_dir), detector, skip_scored=True)
        return enrich.enrich_photo_store(
            warehouse, config, str(output_dir), NOW, ImageRules(0.1)
        )

    assert run_job() == 0 and not any(tmp_path.iterdir())
    for name, colour in [("shop/1.png", RED), ("shop/cover.png", BLUE)]:
        write_tree(photos_dir, {name: png(make_image(colour))})
        os.utime(photos_dir / name, (1, 1))
        assert run_job() == 1
    loaded_df = warehouse.read("image_detections").select(
        "detection_id", "message_id", "category"
    )
    expected = [(1, 1, "lifestyle"), (2, None, "product_display")]
    assert_rows(loaded_df.filter("total_detections = 2"), expected)


def test_exports_replace_previous_output_and_round_trip(spark, tmp_path):
    class_name = ' a "jar",\n\\ '
    outputs = [
        {
            "image_path": "images\\ shop\\1.jpg",
            "detections": [found(class_name), found(class_name, bbox=None)],
        },
        {"image_path": "2.gif", "detections": None},
    ]
    detections_df = make_dataframe(spark, "detector_outputs", outputs)
    paths = enrich.ExportPaths(str(tmp_path))
    rules = ImageRules(product_classes=[class_name], medical_classes=[])
    enrich.export_simple_results(detections_df, paths.folder, rules)
    base_fields = {"message_id": "1", "channel": " shop", "category": "product_display"}
    detection_fields = {
        "total_detections": "2",
        "object_classes": json.dumps([class_name]),
    }
    csv_rows = read_csv_rows(exports.resolve_export_path(spark, paths.csv))
    assert [list(row.items()) for row in csv_rows] == [
        list((base_fields | detection_fields).items())
    ]

    results_df = enrich.export_results(detections_df, paths.folder, rules)
    assert_rows(exports.read_detections_json(spark, paths.json), results_df.collect())
    csv_rows = read_csv_rows(exports.resolve_export_path(spark, paths.csv))
    _, row = sorted(csv_rows, key=lambda row: row["image_path"])
    header = "message_id channel image_path category is_medical total_detections object_counts"
    assert list(row) == [*header.split(), "top_objects_json"]
    assert row["image_path"] == outputs[0]["image_path"]
    assert json.loads(row["object_counts"]) == {class_name: 2}
    assert [detection["bbox"] for detection in json.loads(row["top_objects_json"])] == [
        [0, 0, 4, 4],
        None,
    ]
    (summary_path,) = Path(exports.resolve_export_path(spark, paths.summary)).glob(
        "*.json"
    )
    assert json.loads(summary_path.read_text()) == {
        "total_images_processed": 2,
        "categories": {"product_display": 1, "other": 1},
        "medical_images": 0,
        "total_detections": 2,
        "avg_detections_per_image": 1.0,
    }


@pytest.mark.parametrize("name", ["notes.txt", "part-00000.snappy.parquet"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    write_tree(tmp_path, {name: "keep"})
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            exports.write_detections_json(spark.range(1), str(path))
    assert read_tree(tmp_path) == {name: b"keep"}


def test_export_is_atomic_and_readers_keep_their_snapshot(spark, tmp_path):
    path = str(tmp_path)
    failing_df = spark.range(4).filter(F.assert_true(F.col("id") < 3).isNull())

    def read_export():
        return exports.read_detections_json(spark, path, "id BIGINT")

    def assert_export_fails():
        with pytest.raises(Exception, match="is not true"):
            exports.write_detections_json(failing_df, path)

    assert_export_fails()
    assert read_export().isEmpty()
    exports.write_detections_json(spark.range(1), path)
    assert_export_fails()
    previous_df = read_export()
    exports.write_detections_json(spark.range(5, 6), path)
    assert_rows(previous_df, [(0,)])
    assert_rows(read_export(), [(5,)])


def test_load_detections_replaces_or_appends_atomically(warehouse, tmp_path):
    def load(file_name, mode, days=0):
        return enrich.load_detections(
            warehouse, str(tmp_path / file_name), NOW + timedelta(days), mode
        )

    records = [{"image_path": "a\\1.jpg"}, {"image_path": "a/2.jpg"}]
    write_tree(
        tmp_path, {"both.json": records, "one.json": [{"image_path": "a/1.jpg"}]}
    )
    assert load("missing.json", "append") == 0
    assert [load("both.json", "append") for _ in range(2)] == [2, 2]
    with stopped_before_writing("image_detections"):
        load("one.json", "replace", days=1)
    assert warehouse.read("image_detections").count() == 4
    assert load("one.json", "replace", days=1) == 1
    detections_df = warehouse.read("image_detections")
    detections_df = detections_df.select(
        "detection_id", "image_path", F.day("processed_at")
    )
    assert_rows(
        detections_df, [(1, "a/2.jpg", 1), (3, "a/2.jpg", 1), (5, "a/1.jpg", 2)]
    )


def test_report_logs_missing_table_and_returns_no_rows(spark, tmp_path, caplog):
    assert queries.image_analysis(spark, str(tmp_path)).isEmpty()
    assert "no table image_detections" in caplog.text


def make_fake_decoder():
    """Return a decoder for a fake image format: 'BM', width, height and a single RGB colour."""

    def decode(content):
        width, height, *colour = content[2:]
        return np.full((height, width, 3), colour, np.uint8)

    return decode


def test_custom_decoder_does_not_collect_paths_or_copy_files(
    spark, warehouse, tmp_path, monkeypatch
):
    files = {"shop/1.bmp": b"BM\4\2\xff\0\0", "_odd/[2].bmp": b"BM\1\1\0\0\xff"}
    files |= {
        "shop/cut.bmp": b"BM\4",
        "shop/page.jpg": b"<html>!",
        "shop/empty.png": b"",
    }
    root = write_tree(tmp_path / "photos", files)
    images_df = make_dataframe(
        spark,
        "image_files",
        [{"image_path": p, "content": c} for p, c in files.items()],
    )
    monkeypatch.setattr(type(images_df), "toLocalIterator", None)
    monkeypatch.delattr(file_tree, "store_files")
    expected = [
        ("bmp", True, 4, 85.0),
        ("bmp", True, 1, 85.0),
        ("bmp", False, None, None),
    ]
    expected += [("unknown", False, None, None)] * 2
    for store in (Photos.in_folder(spark, root), Photos.in_table(images_df)):
        decoded_df = photos.decode_images(store.decoded_by(make_fake_decoder()))
        assert_rows(
            decoded_df.select("image_format", "readable", "width", "brightness"),
            expected,
        )
    readable_df = photos.check_readable(store.decoded_by(make_fake_decoder())).filter(
        "readable"
    )
    assert readable_df.count() == 2

    detector = model_detector(make_fake_model_loader())
    config = enrich.PhotoScoringConfig(root, detector, decoder=make_fake_decoder())
    assert enrich.enrich_photo_store(warehouse, config, warehouse.exports, NOW) == 5
    categories_df = (
        warehouse.read("image_detections")
        .filter("total_detections > 0")
        .select("category")
    )
    assert_rows(categories_df, [("lifestyle",), ("product_display",)])
