"""Test data builders. All names, texts and images are synthetic."""

import json
import struct
import zlib
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.sources import manifests
from shelfwatch.sources.dataset import TABLES
from tests.networks import CLASSES, build_post_nms_model

NOW = datetime(2026, 4, 1)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_dataset(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write a dataset with the given rows and a tiny detector model. Other tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    model_row = {
        "model_id": 1,
        "class_names": CLASSES,
        "content": build_post_nms_model(),
    }
    tables = {"detector_models": [model_row], **tables}
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_tree(root: Path, files: Mapping[str, bytes | str | list]) -> str:
    """Write the given files under ``root``, serializing lists as JSON."""
    for name, content in files.items():
        text = json.dumps(content, indent=2) if isinstance(content, list) else content
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode() if isinstance(text, str) else text)
    return str(root)


def read_tree(root: Path | str) -> dict[str, bytes]:
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def read_lake_data_files(root: Path | str) -> dict[str, bytes]:
    """Read all files in a data lake, excluding manifests."""
    files = read_tree(root).items()
    return {
        path: content
        for path, content in files
        if not path.startswith(f"{manifests.MANIFEST_DIR}/")
    }


def make_message(message_id: int, text: str | None = "hello", **overrides) -> dict:
    """Build a ``raw_messages`` row."""
    defaults = {
        "channel_name": "shop",
        "message_date": parse_timestamp("2026-03-30 12:00"),
        "views": 10,
    }
    return {
        "message_id": message_id,
        "message_text": text,
        "scraped_at": NOW,
        **defaults,
        **overrides,
    }


def make_record(message_id: int | None, **overrides) -> dict:
    """Build a data lake record."""
    defaults = {"channel_name": "shop", "message_date": "2026-03-30T12:00:00+00:00"}
    return {"message_id": message_id, **defaults, **overrides}


def make_lake_record_row(record_seq: int, message_id: int | None, **overrides) -> dict:
    """Build a ``lake_records`` row."""
    return {
        "record_seq": record_seq,
        "landed_at": NOW,
        **make_record(message_id, **overrides),
    }


def make_source_post(fetch_seq: int, post_id: int, **overrides) -> dict:
    """Build a ``source_posts`` row."""
    defaults = {
        "channel_name": "shop",
        "posted_at": parse_timestamp("2026-03-30 12:00"),
        "fetched_at": NOW,
    }
    return {"fetch_seq": fetch_seq, "post_id": post_id, **defaults, **overrides}


def found(
    class_name: str | None, confidence: float | None = 0.9, bbox=(0.0, 0.0, 4.0, 4.0)
) -> dict:
    """Build a detection struct."""
    return {"class_id": 1, "class": class_name, "confidence": confidence, "bbox": bbox}


def make_image(
    background=(250, 250, 250), rectangles=(), width: int = 48, height: int = 48
) -> np.ndarray:
    """Build a solid-colour image with filled rectangles, each given as ``(colour, bbox)``."""
    pixels = np.full((height, width, len(background)), background, np.uint8)
    for fill_colour, (x1, y1, x2, y2) in rectangles:
        pixels[y1:y2, x1:x2] = fill_colour
    return pixels


def png(pixels: np.ndarray) -> bytes:
    """Encode a greyscale or RGB image, with or without alpha, as PNG."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        checksum = struct.pack(">I", zlib.crc32(chunk_type + data))
        return struct.pack(">I", len(data)) + chunk_type + data + checksum

    height, width, channels = pixels.shape
    bit_depth = 8 * pixels.itemsize
    colour_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    header = struct.pack(">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, 0)
    compressed = zlib.compress(
        b"".join(b"\0" + scanline.tobytes() for scanline in pixels)
    )
    chunks = [
        encode_chunk(b"IHDR", header),
        encode_chunk(b"IDAT", compressed),
        encode_chunk(b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunks)
