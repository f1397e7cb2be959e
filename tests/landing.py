"""Landing files for the tests, and a pure-Python reference parser for the expected results."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa

from erario.schemas import BRONZE_TABLES
from tests.support import load_sample_table


def make_landing_file(
    file_id: int, module: str, content: bytes, file_format: str = "csv", day: int = 1
) -> dict:
    return {
        "file_id": file_id,
        "source_name": module.partition("_")[0],
        "module_name": module,
        "file_format": file_format,
        "downloaded_at": datetime(2026, 7, day),
        "content": content,
    }


def make_landing_table(files: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(files, load_sample_table("landing_files").schema)


def make_zip(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


# Synthetic test data; several of these files are intentionally malformed.
EDGE_CASE_FILES = [
    make_landing_file(101, "odd_empty", b""),
    make_landing_file(102, "odd_blank", b"\xef\xbb\xbf\r\n\n"),
    make_landing_file(103, "odd_header_only", b"a;b\r\n"),
    make_landing_file(
        104,
        "odd_tokens",
        b'\na,b\n, \nNA,NULL\nnull,N/A\nna,  \n"NA",""\n1\n1,2,3\n\n1,2\n1,2',
    ),
    make_landing_file(
        105, "odd_quotes", b'"a;x";b\n"1;2";3\n"say ""hi""";5"6\n1,2;\\\n'
    ),
    make_landing_file(106, "odd_windows", b"A\xf1o,b\n\x80\x81,\xf1\n"),
    make_landing_file(107, "odd_late_accent", b"a\n" + b"x" * 4093 + "ñ😀\n".encode()),
    make_landing_file(108, "odd_again", b"a,b\n1,NA\n1,NA\n2,2\n3,3\n", day=3),
    make_landing_file(109, "odd_again", b"B;A\n3;3\n1;\n2;2 \n3;3\n", day=3),
    make_landing_file(110, "odd_again", b"a\nolder, with a higher id\n", day=2),
    make_landing_file(
        111, "income_lines_odd", b"Rubro,other,SEC_EJEC,rubro\nfirst,x,7,second\n"
    ),
    make_landing_file(112, "odd_emptied", b"a\na\n"),
    make_landing_file(113, "odd_emptied", b"", day=2),
]


def get_all_files() -> list[dict]:
    return load_sample_table("landing_files").to_pylist() + EDGE_CASE_FILES


@dataclass
class ParsedCsv:
    charset: str
    header: list[str]
    rows: list[tuple]
    dropped: int

    def records(self) -> list[dict]:
        """Return rows as dicts keyed by lowercase header, keeping the first duplicate column."""
        names = [name.lower().replace("año", "anio") for name in self.header]
        return [dict(reversed(list(zip(names, row)))) for row in self.rows]


def parse_csv(content: bytes) -> ParsedCsv:
    try:
        charset, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        charset, text = "cp1252", content.decode("cp1252", errors="replace")
    lines = [line for line in re.split("\r?\n", text) if line]
    if not lines:
        return ParsedCsv(charset, [], [], 0)
    header, *raw_rows = csv.reader(lines, delimiter=";" if ";" in lines[0] else ",")
    null_tokens = ("", " ", "NA", "NULL", "null", "N/A")
    valid_rows = [row for row in raw_rows if len(row) == len(header)]
    rows = [
        tuple(None if cell in null_tokens else cell for cell in row)
        for row in valid_rows
    ]
    return ParsedCsv(charset, header, rows, len(raw_rows) - len(rows))


def group_by_module(
    files: list[dict], file_format: str = "csv"
) -> dict[tuple, list[dict]]:
    """Group files of the given format by source and module, oldest first."""
    modules = {}
    for file in sorted(
        files, key=lambda file: (file["downloaded_at"], file["file_id"])
    ):
        if file["file_format"] == file_format:
            modules.setdefault((file["source_name"], file["module_name"]), []).append(
                file
            )
    return modules


def get_expected_landed_rows(
    files: list[dict], known_modules: set[tuple] = frozenset()
) -> dict[str, list[dict]]:
    """Return the rows that each new module's latest CSV file should add, by bronze table."""
    return {
        table: [
            {**record, "module_name": key[1]}
            for key, versions in group_by_module(files).items()
            if key[1].startswith(table) and key not in known_modules
            for record in parse_csv(versions[-1]["content"]).records()
        ]
        for table in BRONZE_TABLES
    }
