"""Write a stream of fetched posts to the JSON lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.operators.collection import normalize_posts
from shelfwatch.operators.joins import with_keys, without_keys
from shelfwatch.operators.merges import LAKE_KEY, prepare_lake_records
from shelfwatch.operators.ordering import first_per_key
from shelfwatch.plans.warehouse import Warehouse
from shelfwatch.session import checkpoint_table
from shelfwatch.sources.lake import append_records, replace_records
from shelfwatch.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_stream,
)


def land_posts(
    warehouse: Warehouse,
    fetches: DataFrame,
    lake: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Write the earliest fetch of each post to a dedicated lake, partitioned by day and channel.

    The ``first_posts`` table tracks what has been written. New posts only append files. A partition
    is rewritten only when an earlier fetch of an existing post arrives. The table is updated last,
    so a replayed batch writes identical files.
    """
    records = prepare_lake_records(normalize_posts(fetches, "fetch_seq"))
    first_posts_table = warehouse.table("first_posts").create_if_absent(records.schema)
    landed_seq = F.col("landed_seq")

    def apply_batch(batch_df: DataFrame) -> None:
        existing_df = first_posts_table.read(
            [day for (day,) in batch_df.select("lake_day").distinct().collect()]
        )
        landed_df = existing_df.withColumnRenamed("fetch_seq", "landed_seq")
        changes_df = checkpoint_table(
            first_per_key(batch_df, LAKE_KEY, ["fetch_seq"])
            .join(landed_df.select(*LAKE_KEY, landed_seq), list(LAKE_KEY), "left")
            .filter(landed_seq.isNull() | (F.col("fetch_seq") < landed_seq))
        )
        stale_partitions = changes_df.filter(landed_seq.isNotNull()).select(
            "lake_day", "channel_name"
        )
        upserts_df = changes_df.drop("landed_seq")
        keys = changes_df.select(*LAKE_KEY)
        append_records(without_keys(upserts_df, stale_partitions), lake)
        if not stale_partitions.isEmpty():
            merged_df = without_keys(existing_df, keys).unionByName(upserts_df)
            replace_records(
                checkpoint_table(with_keys(merged_df, stale_partitions)), lake
            )
        # The day is part of the key, so a replaced row is in the same partition as its replacement.
        first_posts_table.replace(upserts_df, keys, found=with_keys(existing_df, keys))

    return start_stream(warehouse, "land_posts", records, apply_batch, options)
