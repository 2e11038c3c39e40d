"""Edge-case rows and files for every rule. All data is synthetic and deliberately corrupted."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coursehouse.entities import (
    ACTIVITY,
    COURSES,
    ENROLLMENTS,
    ENTITIES,
    INSTRUCTORS,
    PAYMENTS,
    STUDENTS,
)
from tests.helpers import arrow_table, line_table, raw_table, write_parquet

NAN = float("nan")
INT_MAX = 2**31 - 1
BIGINT_MIN, BIGINT_MAX = -(2**63), 2**63 - 1
MONEY_MAX = "9999999999999999.99"

TEXTS = [
    "comma, inside",
    'say "hi"',
    '"',
    '""',
    '"opened',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nkinds",
    "ends in return\r",
    "\n",
    "\ttab",
    " ",
    "  padded  ",
    "#hash first",
    "\ufeffmark first",
    "nul\x00inside",
    "Zoe\u0308 \U0001f393 \u5b66\u751f",
    "none",
    "N/A ",
    "${env:HOME}",
    "long " * 3000,
]

ROWS = {
    STUDENTS: [
        (1, "NA", None, "", "NA", "null"),
        (1, "Corrected Name", 30, "F", "DE", "basic"),
        (0, "Zero", -1),
        (BIGINT_MIN, "Lowest", INT_MAX),
        (BIGINT_MAX, "Highest", 40),
        (None,),
        (None,),
        *((100 + n, text, 18 + n, text, text) for n, text in enumerate(TEXTS)),
    ],
    INSTRUCTORS: [
        (1, None, "nan", NAN),
        (1, "None", None, None),
        (2, "Twin", "Art", 0.0),
        (2, "Twin", "Art", -0.0),
        (3, "Twin", "Art", 1e-7),
        (0, "Zero", "Art", 1e22),
    ],
    COURSES: [
        (1, None, 1, None, "", NAN, None),
        (2, "N/A", 2, "Art", "Advanced", 1.5, MONEY_MAX),
        (3, "No teacher", None, "Art", "advanced ", 0.0, -1),
        (4, "Unknown teacher", 999, "Art", None, None, 10),
        (0, "Zero", 0, "Art", None, None, 10),
        *((100 + n, text, 3, text, text, 1.0, 5) for n, text in enumerate(TEXTS)),
    ],
    ENROLLMENTS: [
        (1, 1, 1, date(1, 1, 1), None, None),
        (1, 0, 2, date(2024, 2, 29), "completed", 100),
        (2, 1, 1, date(9999, 12, 31), "NULL", INT_MAX),
        (3, 1, 2, date(1582, 10, 10), "completed", INT_MAX),
        (4, None, 2, None, "dropped", -1),
        (5, 0, None, date(1970, 1, 1)),
        (6, 0, 777, date(2023, 12, 31)),
        (7, 888, 4, date(2024, 1, 1)),
        (8, BIGINT_MIN, 0, date(2020, 5, 5)),
        (None, 1, 1),
    ],
    ACTIVITY: [
        (1, 1, 1, INT_MAX, INT_MAX, None),
        (2, 1, 2, INT_MAX, INT_MAX, -5),
        (2, 1, 2, INT_MAX, INT_MAX, -5),
        (3, None, None),
        (4, 0, 0, -5, None, 101),
        (5, 888, 777, 10, 10, 10),
        *((100 + n, 100 + n, 100 + n, n) for n in range(len(TEXTS))),
    ],
    PAYMENTS: [
        (1, 1, 1, MONEY_MAX, None, "completed"),
        (2, 1, 1, MONEY_MAX, "n/a", "completed"),
        (3, 1, 2, None, "usd", "pending"),
        (3, 1, 2, 20, "usd", "completed"),
        (4, None, 2, "-0.01", "EUR", "Completed"),
        (5, 0, None, 7, "EUR", "completed "),
        (6, 888, 777, 9, "EUR", "completed"),
        (7, 0, 0, 1, "EUR", None),
        (None, 1, 1, 3, "EUR", "completed"),
        *(
            (100 + n, 100 + n, 100 + n, 5, "USD", "completed")
            for n in range(len(TEXTS))
        ),
    ],
}

FILES = {
    "odd/a/students_raw.csv": [
        '\ufeff"age",name,student_id,name',
        '31.0,"Quoted, ""twice""", 201 ,ignored',
        '18.5,literal "quote",202',
        'NA,"NA",203',
        "",
        "20,too,204,many,fields",
        '20,"never closed,205',
        '20,"closed"early,206',
        "2147483648, ,+207",
        '"age",name,student_id,name',
        "20,No id",
        "20,Stored already,1",
        ",,,",
    ],
    "odd/a/courses_raw.csv": [
        "course_id,course_title,price,duration_hours",
        "777,Late course,0.005,1.",
        "778,Negative half,-0.005,.5",
        '779,Too dear,9999999999999999.995,"1,5"',
        "780,Exponent,1e3,1e3",
    ],
    "odd/a/enrollments_raw.csv": [
        "enrollment_id,enrollment_date,progress_percent",
        "201,2025-02-30,45%",
        "202, 2024-02-29 ,\t45",
        "203,2025-1-7,45\t",
        "204,0000-01-01,\u0664\u0665",
        "9223372036854775808,0001-01-01,-0.0",
    ],
    "odd/a/payments_raw.csv": [
        "payment_id,student_id,course_id,amount",
        "201,1,777,1.005",
        "201,1,777,2",
        "1,1,1,3",
    ],
    "odd/b/payments_raw.csv": ["payment_id,amount", "201,4", "202.00"],
    "odd/b/students_raw.csv": ["", "student_id", "301"],
    "odd/b/courses_raw.csv": ['"course_id', "301"],
    "odd/b/activity_raw.csv": [",".join(ACTIVITY.columns)],
    "odd/b/instructors_raw.csv": ["Instructor_ID,name,", "1,Respelled,"],
    "odd/b/old_students_raw.csv": ["student_id", "302"],
    "odd/c/notes.txt": ["not an extract"],
    "students_raw.csv": ["student_id", "303"],
}

REQUEST_TYPES = {"request_id": "bigint", "student_id": "bigint", "request_date": "date"}


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Write the sample tables plus two copies of each edge-case row, in reverse row order."""
    edge_cases = {
        entity.raw_name: [raw_table(entity, ROWS[entity])] * 2 for entity in ENTITIES
    }
    edge_cases["erasure_requests"] = [
        arrow_table(REQUEST_TYPES, [(-1, 1), (-2, 1), (-3, None)])
    ]
    for name, extra_tables in {
        **edge_cases,
        "extract_lines": [line_table(FILES)],
    }.items():
        sample_table = pq.read_table(f"{sample_dir}/{name}.parquet").cast(
            extra_tables[0].schema
        )
        write_parquet(
            pa.concat_tables([sample_table, *extra_tables])[::-1],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for entity in ENTITIES:
        write_parquet(raw_table(entity, []), output_dir / f"{entity.raw_name}.parquet")
    write_parquet(line_table({}), output_dir / "extract_lines.parquet")
    write_parquet(
        arrow_table(REQUEST_TYPES, []), output_dir / "erasure_requests.parquet"
    )
    return str(output_dir)
