"""Edge-case and empty variants of the standard tables. Added rows are synthetic and deliberately malformed."""

from datetime import datetime, timezone
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tallyplane.sources.tables import SCHEMAS

FIRST_ID = 2**62


def listing(price, district="Northgate", room_type="Own room", title="Flat"):
    return f"1,{title},2,Host,{district},Area,1.5,2.5,{room_type},{price},2,16,2024-06-13,0.6,1,318"


LISTING_LINES = [
    "",
    "\t",
    ",,,,,,",
    "7,1,2,3,4,5,6",
    "\t7,1,2,3,4,5,6\t",
    ",7,1,2,3,4,5,6",
    "7,2,3,4,5,6",
    *map(
        listing, ["0", "007", "-7", "+7", "7.0", " 7", "7 ", "", "٧", "7 ", "1e3", "7d"]
    ),
    listing(12, title='"Big, bright, ' + "long " * 2000 + '"'),
    listing(15, district=""),
    listing(16, district="northgate ", room_type=""),
    *[listing(99, district="Flatland")] * 30,
]

ARTIST_LINES = [
    "",
    " ",
    ",,,,,,,,,",
    "odd-1,First,First,A,A,,rock,1,2,TRUE",
    "odd-1,Second,Second,A,A,,rock; pop,+3,-4,fAlSe",
    'odd-1,"Third, shifted",x,A,A,,rock,5,6,true',
    "odd-2,Big,Big,A,United Kingdom,, ; ;rock,2147483648,2147483647,yes",
    "odd-3,Pad,Pad,A,,,rock, 5,5 ,true ",
    "odd-4,Zeros,Zeros,A,,,rock,-2147483648,0000000000000000007,1",
    "odd-5,Short",
]

REVIEW_LINES = [
    "",
    "   ",
    "\t",
    ",5",
    '"",5',
    '"',
    '"the room, the staff',
    '"the \\"room\\", hotel","4"',
    '"the room \\",3',
    ' "the room, hotel",2',
    'the "room" staff,"1,5",extra',
    '"the room hotel\x01staff\x00",2',
    "Review,Rating",
]

MEASUREMENT_LINES = [
    "",
    ",x1,x2,y",
    "1,2,3",
    "1,2,3,4,",
    "1, +2. ,.5,-4E+1",
    "1,2,3,1e999",
    "1,2,3,4d",
    "1,0x2,3,4",
    "1,\t2,3,4",
    "1,2,3,4 ",
    "1,٢,3,4",
    "1,.,3,4",
    "1,2,3,NaN",
]

ARTISTS = [
    (None,) * 10,
    (
        "odd-1",
        "Old",
        "Old",
        "A",
        "A",
        "",
        "rock;rock; rock;\trock; rock;Rock",
        1,
        9,
        True,
    ),
    ("odd-1", "Old", "Old", "A", "A", "", "café;café;only nulls", None, None, None),
    ("", "\U0001f3b8", None, "", "", "", ";;", 2**31 - 1, 2**31 - 1, False),
    ("odd-6", "Ａ", "Ａ", "", "", "", "rock", 2**31 - 1, 2**31 - 1, False),
    ("odd-7", None, "Nameless", None, None, "", " rock", 2**31 - 1, 2**31 - 1, False),
    *[("same", "Same", "Same", "B", "United Kingdom", "", " ;pop; pop", 5, 7, False)]
    * 300,
]

_MONTH_END_TIMESTAMP = datetime(2024, 1, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc)

EDGE_CASE_REVIEWS = [
    (None, "5", _MONTH_END_TIMESTAMP),
    ("", "1", _MONTH_END_TIMESTAMP),
    ("  a ! ", " 2", None),
    ("\tCafé 5! İstanbul Kelvin ", None, _MONTH_END_TIMESTAMP),
    ("room\nROOM\r\nroom " + "long " * 5000 + "ending", "3", _MONTH_END_TIMESTAMP),
    *[("The room, the staff", "4", _MONTH_END_TIMESTAMP)] * 50,
]

EDGE_CASE_POINTS = [
    (None, 1.0, _MONTH_END_TIMESTAMP),
    ([], 1.0, None),
    ([0.1, 0.2], 1.0, _MONTH_END_TIMESTAMP),
    ([0.1, 0.2, 0.3, 0.4], 1.0, _MONTH_END_TIMESTAMP),
    *[
        ([0.1, invalid, 0.3], 1.0, _MONTH_END_TIMESTAMP)
        for invalid in (None, nan, inf, -inf)
    ],
    *[
        ([0.1, 0.2, 0.3], invalid, _MONTH_END_TIMESTAMP)
        for invalid in (None, nan, inf, -inf)
    ],
    *[([0.5, 0.5, 0.5], 4.0, None)] * 100,
]

_NOISE = np.random.RandomState(0).randint(-32, 33, (20, 32)) / 1024

EDGE_CASE_VECTORS = [
    *[(features, 1.0) for features in (None, [], [0.125] * 31, [0.125] * 33)],
    *[([0.125] * 31 + [invalid], 1.0) for invalid in (None, nan, inf, -inf)],
    *[([zero] * 32, None) for zero in (0.0, -0.0)],
    *[([2.0**100] * 32, None)] * 2,
    *[(noise_vector.tolist(), None) for noise_vector in _NOISE],
    *[([0.125, -0.125] * 16, 0.5)] * 80,
    ([0.375, -0.125] + [0.125, -0.125] * 15, 0.5),
]

EDGE_CASE_SUMMARIES = [
    ("Void", 0, None, None),
    ("Void", -3, 5.0, 1.0),
    ("Void", None, 5.0, 1.0),
    (None, 2, 5.0, 1.0),
    ("", 2, 5.0, 1.0),
    *[
        ("Northgate", 4, mean, variance)
        for mean, variance in [(nan, 1.0), (1.0, inf), (None, 1.0)]
    ],
    *[("Costly", 3 + step, 1e9 + step / 4, 0.25) for step in range(30)],
]

EDGE_CASE_PAIRS = [
    (None, None),
    (FIRST_ID, 1),
    *[(FIRST_ID + 40, FIRST_ID + i) for i in range(100)],
] * 2


def _make_line_rows(lines):
    numbered_lines = [
        ("odd.csv", line_no, line) for line_no, line in enumerate(["header", *lines], 1)
    ]
    return _add_row_ids(numbered_lines)


def _add_row_ids(rows):
    return [(FIRST_ID + index, *row) for index, row in enumerate(rows)]


EDGE_CASE_ROWS = {
    "listing_lines": _make_line_rows(LISTING_LINES),
    "artist_lines": _make_line_rows(ARTIST_LINES),
    "review_lines": _make_line_rows(REVIEW_LINES),
    "measurement_lines": _make_line_rows(MEASUREMENT_LINES),
    "artists": ARTISTS,
    "price_summaries": _add_row_ids(EDGE_CASE_SUMMARIES),
    "reviews": _add_row_ids(EDGE_CASE_REVIEWS),
    "labelled_points": _add_row_ids(EDGE_CASE_POINTS),
    "feature_vectors": _add_row_ids(EDGE_CASE_VECTORS),
    "incoming_vectors": _add_row_ids(
        [row[:1] for row in reversed(EDGE_CASE_VECTORS)] + [([0.25] * 32,)] * 9
    ),
    "vector_pairs": EDGE_CASE_PAIRS,
}


def write_edge_case_tables(source_dir, target_dir):
    """Copy the tables to ``target_dir`` with the edge-case rows appended."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS.get(name, [])
        ]
        output_table = pa.concat_tables(
            [table, pa.Table.from_pylist(rows, table.schema)]
        )
        pq.write_table(output_table, f"{target_dir}/{name}.parquet")


def write_empty_tables(source_dir, target_dir):
    """Copy the hyperplane and probe vector tables, and write all others empty with the same schema."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        output_table = (
            table if name in ("hyperplanes", "probe_vectors") else table.slice(0, 0)
        )
        pq.write_table(output_table, f"{target_dir}/{name}.parquet")
