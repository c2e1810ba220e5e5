"""A small edge-case dataset. All data, including the corrupt files, is synthetic.

Keys are skewed: one channel and one message id each account for about a third of the rows
in tables that allow them to repeat.
"""

import json
import random

from tests.building import parse_timestamp, found, make_image, png

HOT_CHANNEL = "quelvora_pharma"
HOT_ID = 7

CHANNEL_NAMES = [
    *(
        "",
        "  ",
        " quelvora_pharma ",
        "Quelvora_Pharma",
        "@shop",
        "shop",
        "shop.1",
        "tab\t",
    ),
    *(
        "medical_cosmetics",
        "lobelia",
        "_hidden",
        "a/b",
        "../up",
        "ጤና",
        "😀",
        "￮",
        "it's",
    ),
    *("x" * 100, "x" * 101, "😀" * 100),
]
IDS = [0, -5, 2**62, *range(1, 120)]
TIMES = [
    parse_timestamp(text)
    for text in (
        "2025-12-28 23:00:00",
        "2025-12-29 01:00:00",
        "2026-01-01 00:00:00.5",
        "2026-01-07 00:00:00",
        "2026-03-01 00:00:00",
        "2026-03-08 02:30:00",
        "2026-03-08 03:00:00",
        "2026-03-08 03:30:00.000001",
        "2026-03-09 02:30:00",
        "2026-03-24 23:59:59.999999",
        "2026-03-25 00:00:00",
        "2026-03-29 00:00:00",
        "2026-03-30 18:00:00",
        "2026-03-31 06:00:00.120000",
        "2026-03-31 18:00:00",
        "2026-04-01 00:00:00",
        "2026-04-01 00:00:00.000001",
    )
]
DATE_STRINGS = [
    *(None, "", "yesterday", "2026", "2026-03", "20/03/2026", "2026-02-30", "2026-3-8"),
    *("2026-03-30", "2026-03-30Z", "2026-03-30\n", " 2026-03-30", "2026-03-30T12:00"),
    *(
        "2026-03-30T25:00:00",
        "2026-03-30T24:00:00",
        "2026-03-30T23:59:60",
        "0000-01-01",
    ),
    *("2026-03-08T02:30:00", "2026-03-08 02:30:00Z", "2026-03-30T23:30:00-03:00"),
    *(
        "2026-03-30T00:10:00+23:59",
        "2026-03-30T01:01:25-09:30",
        "2026-03-30T12:00:00+0300",
    ),
    *(
        "2026-03-30T12:00:00.9999999999Z",
        "2026-03-30T12:00:00.5+00:00",
        "2026-03-30T12:00:00.",
    ),
]
TEXTS = [
    *(
        None,
        "",
        " ",
        "x" * 50,
        "😀" * 51,
        "basketball renew wholesale",
        "a_c 50% day\\night",
    ),
    *(
        "MULTIVITAMIN 1,250 Birr",
        "cream ETB 300",
        "Cream 1,2345 birr",
        "cream 42.50etb in stock",
    ),
    *(
        "cream 42.5  birr sold out",
        "CREAM 10 birr not available",
        "cream available 10 birr",
    ),
    "pain\N{KELVIN SIGN}iller 5 birr",
    "ibuprofen 5 b\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}rr",
    *(
        "CRÈME éclat",
        "crème\n😀!",
        "serum 3\tbirr out  of stock",
        "@SHOP @lobelia @nobody me@shop",
    ),
    *("@quelvora_pharma @shop.1", "serum " * 20, "lotion " * 20, "😀" * 99),
]
COUNTS = [None, 0, 1, 2, 201, -1, -201, 2**31 - 1]
CLASSES = [
    None,
    "person",
    "Person",
    "bottle",
    "box",
    "pill",
    "price tag",
    'a "b", c',
    "",
]
CONFIDENCES = [None, -1.0, 0.1, 0.2499, 0.25, 0.5, 0.5, 0.9, 1.0, 1.01, float("nan")]
JSON_STRINGS = [
    *(
        None,
        "",
        "{}",
        "null",
        "[1]",
        "{",
        '{"pill": 1} x',
        "{'pill': 1}",
        '{"pill": 2, "box": 1}',
    ),
    '{"pill": 0, "box": -1, "cup": "3", "mask": 1.5, "Pill": 3000000000, "a.b": null}',
    '{"views": {"views": 1}, "Views": [1], "has_media": true, "": 1e3}',
]
FILE_CONTENTS = [
    *(
        "",
        " \n\t",
        "[]",
        "{}",
        "null",
        "7",
        '"text"',
        "<html>",
        '[{"message_id": 1',
        "[1] x",
    ),
    *(
        "[1][2]",
        "[1],[2]",
        "[{'message_id': 1}]",
        '[1, null, [], "{\\"message_id\\": 1}", {}]',
    ),
]
FILE_NAMES = [
    *(
        "a.json",
        "a.1.json",
        "B.json",
        "_b.json",
        ".json",
        "c d.json",
        "e%20+.json",
        "[f]{g}*.json",
    ),
    *("12:30.json", "ጤና.json", "h.JSON", "i.json.bak"),
]
IMAGE_NAMES = [
    *(
        "7.jpg",
        "007.png",
        "1.2.jpg",
        "_3.jpg",
        ".jpg",
        "4 (1).gif",
        "5.JPG",
        "6.jpg.tmp",
        "8",
    ),
    *(f"{'9' * 18}.jpeg", f"{'9' * 19}.bmp", "1:2.jpg"),
]
SEARCH_TERMS = [
    *(
        None,
        "",
        " ",
        "%",
        "_",
        "cream",
        "CREAM",
        "crème",
        "CRÈME",
        "a_c",
        "50%",
        "\\",
        "y\\n",
    ),
    *("😀_", "me_😀", "cream%birr%out", "k", "(", ".", "@shop"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for each table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_channel(*extra_values: object) -> str:
        return (
            HOT_CHANNEL
            if rng.random() < 1 / 3
            else choice([*CHANNEL_NAMES, *extra_values])
        )

    def random_message_id(*extra_values: object) -> int:
        return (
            HOT_ID
            if rng.random() < 1 / 3
            else choice([*IDS[:40], 500, 501, *extra_values])
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[::9], len(rows) + len(rows[::9]))

    image_dirs = ["", "images/shop/", "images/_old/ጤና/"]
    image_paths = [directory + name for directory in image_dirs for name in IMAGE_NAMES]
    image_paths += [f"images/{HOT_CHANNEL}/{i}.jpg" for i in range(25)]
    scored_paths = [
        *image_paths[::2],
        *(path.replace("/", "\\") for path in image_paths[20::3]),
    ]

    def random_fields() -> dict:
        return {
            "message_text": choice(TEXTS),
            "has_media": choice([None, True, False]),
            "image_path": choice([None, "", "images/gone/1.jpg", *image_paths[:12]]),
            **{metric: choice(COUNTS) for metric in ("views", "forwards", "replies")},
        }

    def random_record() -> dict:
        key = {
            "message_id": random_message_id(None),
            "channel_name": random_channel(None),
        }
        return {**key, "message_date": choice(DATE_STRINGS), **random_fields()}

    def corrupt_record(record: dict) -> dict:
        bad_values = [
            "12",
            "-3",
            " 4",
            "n/a",
            "true",
            1.5,
            2**31,
            2**70,
            True,
            [1],
            {"count": 7},
            1,
        ]
        record[choice([*record, "extra"])] = choice(bad_values)
        del record[choice(list(record))]
        return record

    def make_file_content(index: int) -> str:
        if index < len(FILE_CONTENTS):
            return FILE_CONTENTS[index]
        return json.dumps(
            [corrupt_record(random_record()) for _ in range(8)],
            ensure_ascii=index % 2 == 0,
        )

    def random_detections() -> list[dict] | None:
        boxes = [None, [], [1.0, None], [0.0, 0.5, 4.0, 4.0], [1.0, 2.0, 3.0, 4.0, 5.0]]
        detections = [
            found(choice(CLASSES), choice(CONFIDENCES), choice(boxes))
            for _ in range(20)
        ]
        return choice([None, [], [None], detections[:2], detections[:4], detections])

    lake_dirs = [
        "2026-03-28/",
        "2026-03-29/",
        "2026-03-30/",
        "unknown/",
        "_late/",
        "",
        "a/b/",
    ]
    file_paths = [directory + name for directory in lake_dirs for name in FILE_NAMES]
    image_contents = [
        b"",
        b"<html>",
        b"\xff\xd8\xff\xe0\x00",
        png(make_image()),
        png(make_image((9, 9, 9))),
    ]
    channel_lists = [
        *(
            None,
            "",
            " , ,",
            "@",
            "@@shop",
            f"\t{HOT_CHANNEL}\n,@shop,shop,nobody",
            "a/b,../up,ጤና",
        ),
        "https://t.example/s/abc,t.example/,t.example//t.example/lobelia/7,T.EXAMPLE/x",
        f"tXexample/y,t.example/abc?x=1,{'x' * 100},{'x' * 101},_hidden,shop.1",
    ]
    return {
        "raw_messages": [
            {
                "message_id": message_id,
                "channel_name": random_channel(),
                "message_date": choice([None, *TIMES]),
                **random_fields(),
                "scraped_at": choice(TIMES),
                "raw_data": choice(JSON_STRINGS),
            }
            for message_id in [*IDS, *range(1000, 1200)]
        ],
        "source_posts": add_duplicates(
            [
                {
                    "fetch_seq": i,
                    "fetched_at": choice(TIMES),
                    "channel_name": random_channel(),
                    "post_id": random_message_id(),
                    "posted_at": choice([None, *TIMES]),
                    "post_text": choice(TEXTS),
                    "media": choice(
                        [None, {"photo": None}, {"photo": False}, {"photo": True}]
                    ),
                    "views": choice(COUNTS),
                    "forwards": choice(COUNTS),
                    "replies": choice([None, {"replies": None}, {"replies": 3}]),
                }
                for i in range(300)
            ]
        ),
        "lake_records": add_duplicates(
            [
                {"record_seq": i, "landed_at": choice(TIMES), **random_record()}
                for i in range(200)
            ]
        ),
        "lake_files": [
            {
                "file_path": path,
                "modified_at": choice(TIMES),
                "content": make_file_content(i),
            }
            for i, path in enumerate(file_paths)
        ],
        "image_files": [
            {
                "image_path": path,
                "modified_at": choice(TIMES),
                "content": choice(image_contents),
            }
            for path in image_paths
        ],
        "detector_outputs": [
            {"image_path": path, "detections": random_detections()}
            for path in scored_paths
        ],
        "image_detections": [
            {
                "detection_id": i,
                "message_id": random_message_id(None),
                "channel_name": random_channel(None),
                "image_path": choice([*image_paths, *scored_paths]),
                "category": choice(
                    [None, "promotional", "Promotional", "lifestyle", "unsorted"]
                ),
                "is_medical": choice([None, True, False]),
                "total_detections": choice(COUNTS),
                "object_counts": choice(JSON_STRINGS),
                "top_objects": choice([None, "[]"]),
                "processed_at": choice(TIMES),
            }
            for i in range(-3, 90)
        ],
        "channel_lists": [
            {"list_id": i, "channels": channels}
            for i, channels in enumerate(channel_lists)
        ],
        "search_requests": [
            {
                "request_id": i,
                "query_text": query,
                "channel_name": choice([None, None, "", HOT_CHANNEL, "  "]),
                "max_results": choice([None, None, 0, 1, 3, 100, 100, 101]),
            }
            for i, query in enumerate(SEARCH_TERMS * 2)
        ],
    }
