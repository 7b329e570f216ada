"""Synthetic edge-case rows that conform to the table schemas. Many are deliberately corrupted."""

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

OLD_TIMESTAMP = datetime(1999, 12, 31, 23, 59, 59)
VALID_BODY = (
    '{"age": "61", "note": "\\u00e9", "bmi": 4.1e1, "insulin": " nan ", "glucose": 180}'
)
RAW_LINE = "2,120,70,20,0,30.5,0.4,33,1"

# Values map to columns by position; short rows are padded with nulls.
# Negative keys avoid collisions with existing rows.
EDGE_CASE_ROWS = {
    "screenings": [
        (-1,),
        (-2, 7, None, 0, 0, 0, 0, 0, -0.0, 0.0, 0, 0),
        (-3, -1, None, -1, -90, None, None, -1, inf, nan, None, 1),
        (-4, -2, OLD_TIMESTAMP, 99, 5000, 1, 1, 90_000, -inf, 1e-300, 130, -1),
        (-5, -3, None, None, None, None, None, 55, nan, inf, None, 1),
        *(
            (-10 - i, 7, None, 2, 120, 70, 20, 0, 30.5, 0.4, 33, i % 2)
            for i in range(500)
        ),
    ],
    "cohort": [
        (-1,),
        (-2, inf, nan, -inf, 40, 1),
        (-3, -0.0, -1.0, 0.0, 0, 1),
        (-4, 0.0, -1.0, -0.0, 0, 0),
        (-5, 4000.0, 1e-9, 30.0, 50, 0),
        (-6, 100.0, 100.0, 30.0, 50, -1),
        *((-10 - i, 120.0, 125.0, 30.5, 33, int(i % 3 == 2)) for i in range(300)),
    ],
    "patient_vectors": [
        (-1,),
        (-2, []),
        (-3, [None] * 4),
        (-4, [inf, -inf, nan, -0.0]),
        (-5, [1e6, -3.0, 0.0, 20.5]),
        (-6, [120.0, 0.0, 30.5, 33.0, 1.0]),
    ],
    "score_requests": [
        (-1, None, OLD_TIMESTAMP),
        (-2, 7, OLD_TIMESTAMP, VALID_BODY + " and more"),
        (
            -3,
            7,
            OLD_TIMESTAMP,
            '{"glucose": true, "insulin": [], "bmi": "1e999", "age": 3e9}',
        ),
        *[(-4, None, OLD_TIMESTAMP, VALID_BODY)] * 1000,
    ],
    "form_entries": [
        (-1,),
        (-2, 7, None, "\t+1.5e2\n", ".05", "NAN", " -7 "),
        (-3, 7, None, "1e", ".", "0x10", "4 4"),
    ],
    "raw_files": [
        (-1, "odd.csv", OLD_TIMESTAMP),
        (
            -2,
            "odd.csv",
            OLD_TIMESTAMP,
            "header\r\n,,,,,,,,\r\n\r\n \n-1,-2,0,0,+3,-0.0,1e3,0,9",
        ),
        (-3, "Odd.csv", OLD_TIMESTAMP, "\n".join([RAW_LINE] * 300)),
        (-4, "odd.csv", OLD_TIMESTAMP, f"\n{RAW_LINE}\n9999999999{RAW_LINE}\n"),
    ],
    "cleaned_files": [
        (-1, "odd.csv"),
        (-2, "odd.csv", "\n0,1,2,3,4,1.0\n1,2,3,4,1\n-1,-1e2,0,.5,4.,-0"),
    ],
    "lineitem": [
        (-1,),
        (-1, None, None, None, nan, inf, -0.0, -1.0, "", "f"),
    ],
    "embeddings": [
        (-1, None, 3),
        (-2, [0.5] * 64),
        (-3, [0.5] * 63, 3),
        (-4, [None, *[0.5] * 63], 3),
        (-5, [nan] * 64, 3),
        (-6, [0.5] * 64, -1),
    ],
}


def write_with_edge_case_rows(source_dir: str, target_dir: Path) -> None:
    """Copy each Parquet table from ``source_dir`` to ``target_dir``, appending its edge-case rows."""
    for path in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(path)
        rows = [
            dict(zip(table.column_names, row))
            for row in EDGE_CASE_ROWS.get(path.stem, [])
        ]
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(pa.concat_tables([table, edge_cases]), target_dir / path.name)
