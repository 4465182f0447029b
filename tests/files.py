"""Helpers for building small input files and reading exports without Spark."""

import csv
from pathlib import Path

from shelfmark.schema import FIELDS

csv.field_size_limit(1 << 24)


def dump_line(title: str, date: str = "", **extra_fields: str) -> str:
    """Build a well-formed catalogue dump line."""
    values = {"title": title, "date": date, **extra_fields}
    return "   " + "\t".join(
        f"{field.capitalize()}: {values.get(field, '')}" for field in FIELDS
    ).rstrip(" ")


def write_dump(folder: Path, files: dict[str, list[str]]) -> str:
    """Write each list of lines to its file, and return the folder."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
        )
    return str(folder)


def read_csv(path: Path, separator: str = ",") -> list[list[str]]:
    """Read all rows of a delimited file, including the header."""
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file, delimiter=separator))


def read_export(folder: Path | str) -> tuple[list[str], list[list[str]]]:
    """Read all part files under a folder and return their shared header and sorted rows."""
    parts = [read_csv(part, "\t") for part in Path(folder).rglob("part-*")]
    assert parts and all(part[0] == parts[0][0] for part in parts)
    return parts[0][0], sorted(row for part in parts for row in part[1:])


def to_export_rows(rows: list) -> list[list[str]]:
    """Convert result rows to their exported string form and sort them."""
    return sorted(
        ["" if value is None else str(value) for value in row] for row in rows
    )


def snapshot_folder(folder: Path) -> dict[Path, tuple[int, bytes]]:
    """Map every file under a folder to its modification time and content."""
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in folder.rglob("*")
        if path.is_file()
    }
