"""Read and write the JSON lake, laid out as ``<root>/<day>/<channel>[.<part>].json``.

Each file holds one array of records, and ``<day>`` is ``YYYY-MM-DD`` or ``unknown``. Readers accept
any JSON array file. Writers split high-volume day and channel groups into parts small enough for
one task, and register the files in the lake's manifests.
"""

import logging
import math
from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.dates import EPOCH, UNKNOWN_DAY, to_epoch_micros, to_utc_date
from shelfwatch.operators.joins import join_aggregate, with_keys, without_keys
from shelfwatch.operators.merges import prepare_lake_records, merge_keep_first
from shelfwatch.operators.records import (
    lake_records,
    parse_lake_files,
    record_json,
    unreadable_files,
)
from shelfwatch.schemas import RECORD_FIELDS
from shelfwatch.session import checkpoint_table, temporary_scratch
from shelfwatch.sources import file_tree
from shelfwatch.sources.manifests import (
    KEYS_TYPE,
    MANAGED_SUFFIX_PATTERN,
    FILE_VERSION_COLUMNS,
    Manifests,
)

logger = logging.getLogger(__name__)

RECORDS_PER_FILE = 10_000

# Records are loaded in order of file path, then position within the file.
FILE_ORDER = ("file_path", "record_index")

_GROUP_KEYS = ("lake_day", "channel_name")

# External writers use a numeric suffix for the part files of a day and channel.
_NUMBERED_SUFFIX_PATTERN = r"\.[0-9]+\.json\z"


def is_day_file(path: Column) -> Column:
    """Check whether a relative path is a JSON file exactly one folder below the root."""
    return path.rlike(r"\A(?!\.\.?/)[^/]+/[^/]*\.json\z")


def list_lake(
    spark: SparkSession,
    root: str,
    day: date | str | None = None,
    recursive: bool = False,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """List the JSON files in one or all day folders, or at any depth with ``recursive``.

    A single day is read from its manifests if they are complete. Otherwise each folder is listed by
    a single task. If that is too slow, skip the listing by passing a storage ``inventory`` with
    ``file_path`` (relative to the root), ``size_bytes`` and ``modified_at``.
    """
    folder = (
        day if day in (None, UNKNOWN_DAY) else date.fromisoformat(str(day)).isoformat()
    )
    if inventory is None and folder and not recursive:
        inventory = Manifests(spark, root).files([folder])
    if inventory is None:
        start_folder_df = spark.range(1, numPartitions=1).select(
            F.lit(folder or "").alias("folder")
        )
        files = file_tree.list_folders(
            start_folder_df, root, math.inf if recursive else 1
        )
    else:
        files = inventory.select("file_path", "size_bytes", "modified_at")
        files = files.filter(
            F.col("file_path").startswith(f"{folder}/" if folder else "")
        )
    path = F.col("file_path")
    return files.filter(path.endswith(".json") if recursive else is_day_file(path))


def list_snapshots(
    spark: SparkSession, root: str, first_run: int, last_run: int
) -> DataFrame:
    """List the snapshot files from ``first_run`` to ``last_run`` inclusive, with their ``run``.

    A run is identified by its timestamp in epoch microseconds. Files come from the runs' manifests.
    """
    start, end = (
        to_utc_date(EPOCH + timedelta(microseconds=run))
        for run in (first_run, last_run)
    )
    days = [
        (start + timedelta(offset)).isoformat()
        for offset in range((end - start).days + 1)
    ]
    run = F.regexp_extract("file_path", MANAGED_SUFFIX_PATTERN, 1).try_cast("bigint")
    files = (
        Manifests(spark, root)
        .files(days)
        .select(*FILE_VERSION_COLUMNS, run.alias("run"))
    )
    return files.filter(F.col("run").between(first_run, last_run))


def parse_lake(files: DataFrame, root: str) -> DataFrame:
    """Read and parse listed files. See :func:`shelfwatch.operators.records.parse_lake_files`.

    Spark estimates the result to be as small as the listing and may broadcast it. Materialize it
    with :func:`shelfwatch.session.checkpoint_table` before a join so its actual size is known.
    """
    return parse_lake_files(file_tree.read_files(files, root))


def scan_lake(spark: SparkSession, root: str) -> DataFrame:
    """Read all day folders' records with their file and position. Empty if the lake is missing."""
    return lake_records(parse_lake(list_lake(spark, root), root))


def scan_lake_date(
    spark: SparkSession, root: str, day: date | str, inventory: DataFrame | None = None
) -> DataFrame:
    """Read the records in one day folder, regardless of their dates. No other day is scanned."""
    return lake_records(
        parse_lake(list_lake(spark, root, day, inventory=inventory), root)
    )


def scan_lake_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Read records from JSON files at any depth, including the top level."""
    return lake_records(parse_lake(list_lake(spark, root, recursive=True), root))


def find_corrupt_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the day files that a load must skip: 'empty', 'invalid_json' or 'not_array'."""
    return unreadable_files(parse_lake(list_lake(spark, root), root))


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Summarize JSON file counts and sizes per folder without reading the files."""
    folder = F.col("folder")
    size = F.col("size_bytes")
    return (
        list_lake(spark, root, recursive=True)
        .groupBy(F.regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder"))
        .agg(
            F.count("*").alias("files"),
            F.count_if(size == 0).alias("empty_files"),
            F.sum(size).alias("total_bytes"),
            F.max(size).alias("largest_bytes"),
        )
        .withColumn("is_loaded", (folder != "") & ~folder.contains("/"))
    )


def with_lake_day(records: DataFrame) -> DataFrame:
    """Add ``lake_day``, the day folder that each record was read from."""
    return records.withColumn("lake_day", F.substring_index("file_path", "/", 1))


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """Return ``lake_day`` and the nine record fields for every record in the lake."""
    return with_lake_day(scan_lake(spark, root)).select("lake_day", *RECORD_FIELDS)


def get_lake_counts(spark: SparkSession, root: str) -> DataFrame:
    """Return the distinct message count and maximum ID per day and channel, from the manifests.

    Covers the days this library has written to. Only files without recorded keys are parsed.
    """
    manifests = Manifests(spark, root)
    files = manifests.files(manifests.days())
    keys = files.select("lake_day", "keys")
    if (parsed := _parse_missing_keys(files, root)) is not None:
        keys = keys.union(with_lake_day(parsed).select(*keys.columns))
    grouped = keys.select("lake_day", F.inline("keys")).distinct().groupBy(*_GROUP_KEYS)
    return grouped.agg(
        F.count("message_id").alias("messages"), F.max("message_id").alias("last_id")
    )


def write_lake(
    records: DataFrame, root: str, order: Sequence[str] = ("record_seq",)
) -> int:
    """Write records partitioned by day and channel, and return the number of new records.

    Messages are deduplicated within each day and channel, keeping the existing record or else the
    first by ``order``. Existing keys come from the manifests; a file for an incoming day and
    channel is parsed only if its keys are not recorded there. Existing files are never modified,
    so an interrupted run loses no data and is safe to retry.
    """
    manifests = Manifests(records.sparkSession, root)
    with temporary_scratch(records.sparkSession, "landing"):
        incoming = checkpoint_table(prepare_lake_records(records))
        days = _distinct_days(incoming)
        with manifests.writing(days) as files:
            keys = _load_existing_keys(
                _match_candidate_files(incoming, files), manifests, days
            )
            existing = incoming.limit(0).unionByName(keys, allowMissingColumns=True)
            merged = merge_keep_first(
                existing.withColumn("is_new", F.lit(False)),
                incoming.withColumn("is_new", F.lit(True)),
                order,
            )
            new_records = checkpoint_table(merged.filter("is_new"))
            counts_by_day = dict(new_records.groupBy("lake_day").count().collect())
            if counts_by_day:
                _store(
                    _serialize_to_files(new_records, _file_path()),
                    manifests,
                    counts_by_day,
                )
    count = sum(counts_by_day.values())
    logger.info("landed %d new records in %s", count, root)
    return count


def write_snapshot(records: DataFrame, root: str, as_of: datetime) -> int:
    """Overwrite the records' channels under the ``as_of`` date and return the record count."""
    day = F.lit(to_utc_date(as_of).isoformat())
    with temporary_scratch(records.sparkSession, "snapshot"):
        snapshot = checkpoint_table(records.withColumn("lake_day", day))
        replace_records(snapshot, root, run=to_epoch_micros(as_of))
        count = snapshot.count()
    logger.info("filed a snapshot of %d records in %s", count, root)
    return count


def append_records(records: DataFrame, root: str) -> None:
    """Append records that have a ``lake_day`` column as new files.

    Files are named by content hash, so writing the same records again is idempotent.
    """
    manifests = Manifests(records.sparkSession, root)
    if days := _distinct_days(records):
        with manifests.writing(days):
            _store(_serialize_to_files(records, _file_path()), manifests, days)


def replace_records(records: DataFrame, root: str, run: int | None = None) -> None:
    """Overwrite each ``lake_day`` and channel partition that appears in ``records``.

    New files are written first, named by content hash and ``run`` so that incremental loads detect
    them as new. Superseded files are then overwritten with empty arrays. An interrupted run may
    leave duplicates until it is retried.
    """
    manifests = Manifests(records.sparkSession, root)
    days = _distinct_days(records)
    if not days:
        return
    with manifests.writing(days) as files:
        existing = (
            _match_candidate_files(records, files)
            .filter(F.col("size_bytes") > len("[]"))
            .drop("keys")
        )
        written = _store(_serialize_to_files(records, _file_path(run)), manifests, days)
        superseded = without_keys(
            _filter_owned_files(existing, root), written.select("file_path")
        ).distinct()
        if not superseded.isEmpty():
            empty_file_columns = {
                "content": F.lit("[]"),
                "keys": F.array().cast(KEYS_TYPE),
            }
            _store(superseded.withColumns(empty_file_columns), manifests, days)


def _distinct_days(records: DataFrame) -> list[str]:
    return [day for (day,) in records.select("lake_day").distinct().collect()]


def _store(files: DataFrame, manifests: Manifests, days: Collection[str]) -> DataFrame:
    """Write the files and their manifest in a single job, and return the manifest."""
    contents = files.select("file_path", "keys", "content")
    return manifests.note(
        file_tree.store_files(contents, manifests.root, described=True), days
    )


def _load_existing_keys(
    files: DataFrame, manifests: Manifests, days: Collection[str]
) -> DataFrame:
    """Return the files' record keys, saving newly parsed ones to a manifest to avoid reparsing."""
    keys = files.select("lake_day", "keys")
    if (parsed := _parse_missing_keys(files, manifests.root)) is not None:
        keys = keys.union(manifests.note(parsed, days).select(*keys.columns))
    return keys.select("lake_day", F.inline("keys"))


def _parse_missing_keys(files: DataFrame, root: str) -> DataFrame | None:
    """Parse the record keys of files with null ``keys``, or return ``None`` if there are none."""
    unparsed = files.filter(F.isnull("keys")).select(*FILE_VERSION_COLUMNS).distinct()
    if unparsed.isEmpty():
        return None
    key = F.when(F.isnotnull("record_index"), _record_key())
    return (
        parse_lake(unparsed, root)
        .groupBy(*FILE_VERSION_COLUMNS)
        .agg(F.collect_set(key).alias("keys"))
    )


def _record_key() -> Column:
    return F.struct("channel_name", "message_id")


def _raw_file_stem() -> Column:
    return F.concat_ws("/", "lake_day", "channel_name")


def _file_stem() -> Column:
    """Build ``<day>/<channel>``, hashing channel names that are not safe to use as file names."""
    name = F.col("channel_name")
    hashed = F.concat("lake_day", F.lit("/channel~"), F.md5(name))
    return F.when(name.rlike(r"\A[A-Za-z0-9_@-]{1,100}\z"), _raw_file_stem()).otherwise(
        hashed
    )


def _file_path(run: int | None = None) -> Column:
    part = F.concat_ws(
        "-", F.lit(run).cast("string"), F.substring(F.sha2("content", 256), 1, 24)
    )
    return F.concat_ws(".", _file_stem(), part, F.lit("json"))


def _match_candidate_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the files whose names match the records' days and channels, with the matched ``stem``.

    External writers use the raw channel name, even if it contains unsafe characters.
    """
    suffixes = (
        r"\.json\z",
        rf"{_NUMBERED_SUFFIX_PATTERN}|{MANAGED_SUFFIX_PATTERN}|\.json\z",
    )
    stems = F.array_distinct(
        F.array(*(F.regexp_replace("file_path", suffix, "") for suffix in suffixes))
    )
    record_stems = records.select(
        F.explode(F.array(_raw_file_stem(), _file_stem())).alias("stem")
    )
    return with_keys(files.withColumn("stem", F.explode(stems)), record_stems)


def _filter_owned_files(files: DataFrame, root: str) -> DataFrame:
    """Return the paths from :func:`_match_candidate_files` that don't belong to another channel.

    ``shop.1.json`` is a part file of 'shop', unless it contains a record for channel 'shop.1'.
    """
    path = F.col("file_path")
    numbered = files.filter(path.rlike(_NUMBERED_SUFFIX_PATTERN))
    is_unnumbered = ~path.rlike(_NUMBERED_SUFFIX_PATTERN)
    if numbered.isEmpty():
        return files.select(path)
    has_exact_channel_match = F.max(
        path.eqNullSafe(F.concat(_raw_file_stem(), F.lit(".json")))
    )
    is_exact_stem_match = path == F.concat("stem", F.lit(".json"))
    grouped = with_lake_day(parse_lake(numbered, root)).groupBy(path, "stem")
    owned = grouped.agg(
        (has_exact_channel_match == is_exact_stem_match).alias("is_owned")
    ).filter("is_owned")
    return (
        files.filter(is_unnumbered)
        .select(path)
        .union(checkpoint_table(owned.select(path)))
    )


def _serialize_to_files(records: DataFrame, path: Column) -> DataFrame:
    """Build ``file_path``, ``content`` and ``keys`` for each part file of each day and channel.

    Large groups are hash-partitioned into enough parts that no collected list grows much beyond
    ``RECORDS_PER_FILE`` records.
    """
    num_parts = F.ceil(F.count("*") / RECORDS_PER_FILE).alias("parts")
    large_groups = (
        records.groupBy(*_GROUP_KEYS).agg(num_parts).filter(F.col("parts") > 1)
    )
    part_id = F.pmod(F.xxhash64("message_id"), F.coalesce("parts", F.lit(1))).alias(
        "part"
    )
    lines = F.array_join(F.sort_array(F.collect_list(record_json())), ",\n  ")
    return (
        join_aggregate(records, large_groups, _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, part_id)
        .agg(
            F.concat(F.lit("[\n  "), lines, F.lit("\n]\n")).alias("content"),
            F.collect_list(_record_key()).alias("keys"),
        )
        .withColumn("file_path", path)
    )
