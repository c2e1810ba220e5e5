"""Tests for table-backed file inventories, which let queries skip directory listing."""

import pytest
from shelfwatch.sources.dataset import read_lake_inventory
from tests.building import NOW, write_dataset
from tests.comparing import assert_rows


def test_inventory_deduplicates_files_and_reports_size_in_bytes(spark, tmp_path):
    contents = [("a/1.json", "é"), ("a/1.json", "é"), ("a/2.json", "")]
    files = [
        {"file_path": path, "modified_at": NOW, "content": text}
        for path, text in contents
    ]
    inventory_df = read_lake_inventory(
        spark, write_dataset(tmp_path, {"lake_files": files})
    )
    assert_rows(inventory_df, [("a/1.json", 2, NOW), ("a/2.json", 0, NOW)])
