"""Pure-Python reference implementation of the CSV import, used to verify the Spark version."""

import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

from tallycart.sources.schemas import CORE_TABLES, TRUNCATED_COLUMN_NAMES

FULL_NAMES = {truncated: full for full, truncated in TRUNCATED_COLUMN_NAMES.items()}


def split(line):
    """Split a line into fields, or return None if it is not valid CSV."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def value(text, dtype):
    if dtype.typeName() == "string":
        return text or None
    text = text.strip(" ")
    if dtype.typeName() == "date":
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
                else None
            )
        except ValueError:
            return None
    if dtype.typeName() == "decimal":
        match = re.fullmatch(r"-?\d+(\.\d{1,2})?", text, re.A)
        return (
            Decimal(text)
            if match and abs(Decimal(text)) < 10 ** (dtype.precision - 2)
            else None
        )
    limit = 2**63 if dtype.typeName() == "long" else 2**31
    return (
        int(text)
        if re.fullmatch(r"-?\d+", text, re.A) and -limit <= int(text) < limit
        else None
    )


def run(lines):
    """Return typed rows per table (file name and line number first) and import counts per file."""
    lines_by_file = defaultdict(dict)
    for file_name, line_no, text in lines:
        lines_by_file[file_name][line_no] = text
    tables = {table: [] for table in CORE_TABLES}
    file_stats = []
    for file_name, file_lines in lines_by_file.items():
        folder, slash, _ = file_name.partition("/")
        schema = CORE_TABLES.get(folder) if slash else None
        header = split((file_lines.get(1) or "").removeprefix("\ufeff")) or []
        header = [FULL_NAMES.get(name, name) for name in header]
        has_valid_header = schema and all(
            header.count(name) == 1 for name in schema.names
        )
        records = {
            line_no: split(text)
            for line_no, text in file_lines.items()
            if line_no > 1 and text
        }
        rows = [
            (
                file_name,
                line_no,
                *(value(fields[header.index(c.name)], c.dataType) for c in schema),
            )
            for line_no, fields in records.items()
            if has_valid_header and fields and len(fields) == len(header)
        ]
        rows = [row for row in rows if row[2] is not None]
        if rows:
            tables[folder] += rows
        file_stats.append(
            (
                file_name,
                schema and folder,
                len(records),
                len(rows),
                len(records) - len(rows),
            )
        )
    return tables, file_stats
