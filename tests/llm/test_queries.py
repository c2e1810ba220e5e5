"""Tests for invariants shared by all corpus queries."""

from pathlib import Path

import pytest

from shelfwatch.llm import queries
from shelfwatch.session import temporary_scratch
from shelfwatch.sources.storage import StoragePath

MATERIALIZING_QUERIES = [
    queries.packed_pieces,
    queries.page_texts,
    queries.near_duplicates,
    queries.shard_assignments,
    queries.personal_data_findings,
    queries.predicted_languages,
    queries.vector_clusters,
    queries.top_collocations,
]


@pytest.mark.parametrize("query", MATERIALIZING_QUERIES)
def test_scratch_directory_retains_only_result_inputs(
    spark, dataset, vocabularies, query
):
    with temporary_scratch(spark, "test") as scratch_dir:
        result_df = query(spark, dataset)
        input_dirs = {Path(file).parent.name for file in result_df.inputFiles()}
        assert set(StoragePath(spark, scratch_dir).names()) <= input_dirs
        assert result_df.collect()
