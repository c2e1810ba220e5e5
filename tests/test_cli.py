"""End-to-end CLI tests, from post ingestion to data quality checks on the marts."""

import pytest

from shelfwatch.cli import main
from shelfwatch.queries.index import all_queries
from tests.building import (
    parse_timestamp,
    make_source_post,
    found,
    make_image,
    png,
    write_dataset,
    write_tree,
)
from tests.comparing import assert_rows
from tests.networks import CLASSES, build_post_nms_model


def test_pipeline_jobs_run_in_sequence(warehouse, tmp_path):
    photo_path = "images/shop/1.jpg"
    tables = {
        "channel_lists": [{"list_id": 1, "channels": "@shop, nobody"}],
        "source_posts": [make_source_post(1, 1, media={"photo": True}, views=-1)],
        "detector_outputs": [{"image_path": photo_path, "detections": [found("box")]}],
    }
    data_dir = write_dataset(tmp_path / "data", tables)
    photo_args = "--photos", write_tree(
        tmp_path / "photos", {photo_path: png(make_image())}
    )
    lake_args = "--lake", str(tmp_path / "lake")
    warehouse_args = "--warehouse", warehouse.folder, "--as-of", "2026-04-01"
    source_args = (
        "--lists",
        f"{data_dir}/channel_lists.parquet",
        "--posts",
        f"{data_dir}/source_posts.parquet",
    )

    main(["collect", *source_args, *photo_args, *lake_args])
    main(
        [
            "enrich",
            *photo_args,
            *warehouse_args,
            "--detected",
            f"{data_dir}/detector_outputs.parquet",
        ]
    )
    main(["refresh", *lake_args, *warehouse_args, "--database", "from_command_line"])
    detections_df = warehouse.spark.table("from_command_line.fct_image_detections")
    assert_rows(
        detections_df.select("image_category", "views"), [("product_display", -1)]
    )
    assert warehouse.read("fct_messages").first().image_path == photo_path
    with pytest.raises(SystemExit, match="2 checks failed"):
        main(["check", *warehouse_args])


def test_cycle_refresh_report_and_update_commands(warehouse, tmp_path):
    posts = [
        make_source_post(
            1, 1, post_text="cream", views=4, fetched_at=parse_timestamp("2026-03-31")
        )
    ]
    data_dir = write_dataset(
        tmp_path / "data", {"source_posts": [*posts, make_source_post(2, 1, views=9)]}
    )
    model_files = {"net.onnx": build_post_nms_model(), "names.txt": "\n".join(CLASSES)}
    root = write_tree(
        tmp_path, model_files | {"photos/shop/1.png": png(make_image((255, 255, 255)))}
    )
    warehouse_args = ("--warehouse", warehouse.folder)
    lake_args = ("--lake", f"{root}/lake")
    cycle_args = (
        "cycle",
        *warehouse_args,
        *lake_args,
        "--posts",
        f"{data_dir}/source_posts.parquet",
        "--as-of",
    )
    model_args = "--network", f"{root}/net.onnx", "--classes", f"{root}/names.txt"
    report_args = (
        "report",
        *warehouse_args,
        "--report",
        "top_products",
        "--channel",
        "shop",
        "--limit",
    )

    main([*cycle_args, "2026-03-31"])
    main(
        [
            "refresh",
            *warehouse_args,
            *lake_args,
            *model_args,
            "--photos",
            f"{root}/photos",
            "--database",
            "daily",
        ]
    )
    main([*report_args, "1", "--output", f"{root}/answer"])
    assert_rows(
        warehouse.spark.read.parquet(f"{root}/answer"), [("Cream", 1, 1, 4.0, 0.0, 1)]
    )
    with pytest.raises(SystemExit, match="from 1 to 50"):
        main([*report_args, "51"])
    main([*cycle_args, "2026-04-01"])
    main(["update", *warehouse_args])
    published_df = warehouse.spark.sql(
        "SELECT image_category, views FROM daily.fct_image_detections"
    )
    assert_rows(published_df, [("promotional", 9)])


def test_query_command_writes_parquet_output(spark, awkward, tmp_path):
    main(
        [
            "query",
            "--name",
            "most_viewed",
            "--dataset",
            awkward,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_list_command_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())
