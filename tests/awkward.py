"""A small warehouse of edge cases. All names, titles and corrupted lines are synthetic.

Values are sampled from short lists to produce ties, duplicates, near matches and one heavily skewed title.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfmark.schema import FIELDS, REQUIRED_HEADERS
from shelfmark.sources.tables import SCHEMAS

WORDS = "the of tides salt sea atlas harbour lantern orchard marsh ledger annual report society".split()
EDGE_CASE_TITLES = [
    None,
    "",
    " ",
    "NA",
    "1984",
    "Война и мир",
    "Atlas vol2",
    "İstanbul \u212aelvin n 5",
    "cancio\u0301n de la canción",
    "R&D &AMP; salt &amp;amp; sea",
    "Miller’s \u00a0\u2003 tale\u001c",
    '"Tides" [Microform]\tvols 3 - 4',
    "\U0001d400n atlas ٣٤ x_vol_y \\ #",
    " ".join(WORDS * 30) + " end",
]
DATES = [
    *(
        "1863",
        "1863.",
        "c1864",
        "[1862?]",
        "1865",
        "1861",
        "1837",
        "1886",
        "1863-64",
        "1850-1870",
    )
    * 2,
    *(
        None,
        "",
        " ",
        "[186-?]",
        "[18--]",
        "0000",
        "9999",
        "1600-1900",
        "5623 [1863]",
        "c1850 c1870",
        "1557",
    ),
    *(
        "Dec 1863",
        "18631864",
        "12345",
        "١٨٦٣",
        "1870? 1850?",
        "1899-1901",
        "2262",
        "2263",
    ),
]
PUBLISHERS = [
    "Marlow & Pell",
    "Marlow and Pell",
    "Marlov & Pell",
    "Marlov & Pel",
    "Pell",
    "Orr & Sons",
    "???",
]
CREATORS = [
    None,
    "",
    " ",
    "Marlow, Anne,1801-1870.",
    "Pell, T.",
    " Orr, Jean. Pell, Tom,editor.",
    "Анна",
]
REGISTER_LABELS = [
    *("1863b", "1864b", "1837") * 4,
    " 1863B",
    "l837",
    None,
    "1900",
    "18631",
]
NUMBERS = [*"1123459", "07", " 3 ", "0", "7a", "7.0", "?", None, "9000", "1234567890"]
DUMP_FILES = [
    "dump_01.txt",
    "x_134.txt",
    "x_7.txt",
    "late additions.txt",
    "_early.txt",
    "é 100% [new]+.txt",
]
XML_LINES = [
    '<?xml version="1.0"?>',
    "<records>",
    "<record><title> Salt  &amp; sea\t</title><date>1863</date><title/><title>&#233;t&#xe9;</title></record>",
    "<record><title><![CDATA[a<b]]></title><shelf><mark>7</mark></shelf><type> </type></record> <!-- end -->",
    '<record><title lang="en">Tides</title><Title>other</Title></record>',
    "<record></record>",
    "<record><title>cut sho",
    "<record><title>a</title></record",
    "<record><title>a</titl></record>",
    "<record><title>a &nbsp; b</title></record>",
    "<record><title>a & b</title></record>",
    "<record><title>a</title></record>junk",
    "<record><title>a</title></record><record></record>",
    "<record><title>a</title></record></record>",
    " <record><title>indented</title></record>",
]
START = datetime(2024, 3, 30, 23)


class _TestDataGenerator(random.Random):
    def title(self) -> str | None:
        random_value = self.random()
        if random_value < 0.3:
            return self.choice(
                [
                    "Annual report",
                    "ANNUAL REPORT.",
                    "Annual report, vol 2",
                    "Annual report 03",
                ]
            )
        if random_value < 0.45:
            return self.choice(EDGE_CASE_TITLES)
        start = self.randrange(4)
        title = " ".join(WORDS[start : start + self.randint(2, 8)])
        for _ in range(self.choice([0, 0, 0, 1, 2])):
            position = self.randrange(len(title))
            title = (
                title[:position]
                + self.choice(["", "e", " ", "rn"])
                + title[position + 1 :]
            )
        return title

    def fields(self) -> dict:
        publisher = self.choice(PUBLISHERS)
        return {field: self.choice([None, "", " "]) for field in FIELDS} | {
            "title": self.title(),
            "creator": self.choice(CREATORS),
            "type": self.choice(["text", " Text", None]),
            "publisher": self.choice(
                [None, publisher, f"Leith : {publisher},", f"{publisher}, c1850 1870"]
            ),
            "date": self.choice(DATES),
            "language": self.choice(["eng", " ENG", "fre", "und", "engfre", None]),
            "identifier": self.choice(
                [None, "pending", f"W{self.randrange(90)}", f" W{self.randrange(90)} "]
            ),
            "relation": self.choice(
                [
                    None,
                    "Continues: ",
                    "continues: W1",
                    f" Continues: W{self.randrange(90)}",
                ]
            ),
            "description": self.choice(
                [None, 'Cut to 8" wide: a\ttab', '"Quoted"', "x" * 40_000]
            ),
            "subject": self.choice([None, "Law.", " History. Sea", "."]),
        }

    def moment(self) -> datetime:
        return START + timedelta(minutes=30 * self.randrange(12))

    def delay(self) -> timedelta:
        return timedelta(
            hours=self.choice([0, 0, 24, 24, 700]), microseconds=self.choice([0, 1])
        )

    def dump_line(self) -> str:
        cells = [
            f"{field.capitalize()}: {value or ''}"
            for field, value in self.fields().items()
        ]
        cells[0] = "   " + cells[0]
        malformed_rows = [
            cells[:4],
            cells + ["", ""],
            cells + ["lost"],
            ["", *cells],
            ["no colon", *cells[1:]],
        ]
        return _format_delimited([self.choice([cells] * 20 + malformed_rows)], "\t", "")

    def register_file(self) -> str:
        headers = [
            *REQUIRED_HEADERS,
            *self.sample(["creator", "Creator", "Notes", "", "Publisher"], 2),
        ]
        self.shuffle(headers)
        rows = [headers]
        for _ in range(self.randrange(30)):
            title = self.choice(
                [self.title()] * 5 + ["two\nlines", "two\r\n\r\nlines", 'a, "b"']
            )
            cells = {"Register Year": self.choice(REGISTER_LABELS), "Book Title": title}
            row = [
                cells.get(header, self.choice(NUMBERS + PUBLISHERS))
                for header in headers
            ]
            rows.append(
                self.choice(
                    [row] * 12
                    + [row[:3], row + ["surplus"], [], ["  "], [""] * 6, headers]
                )
            )
        text = self.choice(["", "\ufeff", "\ufeff\n \n"]) + _format_delimited(
            rows, ",", self.choice(["\n", "\r\n"])
        )
        return self.choice([text, text.rstrip("\r\n")])


def _format_delimited(rows: list[list], separator: str, line_terminator: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator=line_terminator).writerows(
        rows
    )
    return buffer.getvalue()


def _generate_catalogue_lines(rng: _TestDataGenerator) -> list[dict]:
    line_pool = [rng.dump_line() for _ in range(150)] + ["", " \t "] * 4
    files = {
        name: rng.choices(line_pool, k=40)
        for name in [*DUMP_FILES, "UPPER.TXT", "dump_01.bak"]
    }
    files |= {
        "blank.txt": ["", "\t"],
        "notes_34.txt": ["not\ta\trecord\tat all\tDate: 1700"],
        "part.xml": XML_LINES,
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in zip(
            sorted(rng.sample(range(-5_000, 30_000), len(lines))), lines
        )
    ]


def _generate_register_files(rng: _TestDataGenerator) -> list[dict]:
    files = {f"page {number}.csv": rng.register_file() for number in range(10)} | {
        "_draft [1].csv": rng.register_file(),
        "empty.csv": "",
        "mark.csv": "\ufeff",
        "header.only.csv": ",".join(REQUIRED_HEADERS),
        "wrong.csv": ',Register Block,Page in PDF,line number,"Book Title",Publisher \n1863b,1,1,1,Tides,Pell\n',
    }
    return [
        {"file_name": name, "received_at": rng.moment(), "csv_text": text}
        for name, text in files.items()
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every warehouse table."""
    rng = _TestDataGenerator(seed)

    def generate_payload() -> dict:
        library = rng.choice(["BTL", "BTL", "CAL", "NLS", "unlisted"])
        local_id = rng.randrange(40 if library == "CAL" else 10**9)
        return {"library": library, "local_id": str(local_id), **rng.fields()}

    payloads = [generate_payload() for _ in range(300)]
    payloads += [row for row in payloads if row["library"] == "CAL"][:15]
    records = [
        {"record_id": record_id, **row}
        for record_id, row in zip(rng.sample(range(50_000), 315), payloads)
    ]
    entries = [
        {
            "entry_id": entry_id,
            "file_name": rng.choice(["a.csv", "a.csv", "b.csv", "c.csv"]),
            "register_year": rng.choice(REGISTER_LABELS),
            "page_in_pdf": rng.choice(NUMBERS),
            "line_number": rng.choice(NUMBERS),
            "book_title": rng.title(),
            "publisher": rng.choice(
                [*PUBLISHERS, "do", " Do. ", "DITTO", '"', "do", "do", None, " "]
            ),
            "creator": rng.choice([None, "A. Marlow"]),
        }
        for entry_id in rng.sample(range(90_000), 240)
    ]
    target_records = records[:60] + [
        {"record_id": -1, **generate_payload()},
        {"record_id": -2, **generate_payload()},
    ]
    changes, reviews = [], []
    for change_id in rng.sample(range(1_000), 150):
        record = rng.choice(target_records)
        event_time = rng.moment()
        change_kind = rng.choice(["upsert"] * 5 + ["delete", "delete", "Upsert"])
        edits = [{}, {"date": "1837"}, {"rights": "x"}, generate_payload()]
        edit = dict.fromkeys(FIELDS) if change_kind == "delete" else rng.choice(edits)
        timestamps = {"changed_at": event_time, "received_at": event_time + rng.delay()}
        changes.append(
            {
                **record,
                **edit,
                **timestamps,
                "change_id": change_id,
                "change_kind": change_kind,
            }
        )
    for review_id in rng.sample(range(5_000), 700):
        event_time = rng.moment()
        reviews.append(
            {
                "review_id": review_id,
                "entry_id": rng.choice([*entries[:25], {"entry_id": -1}])["entry_id"],
                "record_id": rng.choice(target_records)["record_id"],
                "reviewer": rng.choice(["rv01", "rv02", "", None]),
                "decision": rng.choice(
                    ["rejected"] * 7 + ["confirmed", "unsure", "Confirmed", None]
                ),
                "reviewed_at": event_time,
                "received_at": event_time + rng.delay(),
            }
        )
    years = {
        "1837": 1837,
        "1863b": 1863,
        "1864a|1864b": 1864,
        "1900/01: [x]": 1900,
        "far": 20_000,
        "n.d.": None,
    }
    return {
        "catalogue_lines": _generate_catalogue_lines(rng),
        "library_records": records,
        "record_changes": changes + changes[:20],
        "register_files": _generate_register_files(rng),
        "register_entries": entries,
        "match_reviews": reviews + reviews[:50],
        "register_years": [
            {"register": name, "year": year} for name, year in years.items()
        ],
        "libraries": [
            {"library": code, "library_name": f"{code} Library"}
            for code in ("NLS", "BTL", "CAL", "TCD")
        ],
    }


def write_warehouse(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the tables as Parquet with their rows in random order. Omitted tables are written empty."""
    arrow_types = {
        "string": pa.string(),
        "bigint": pa.int64(),
        "int": pa.int32(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, arrow_types[sql_type])
            for column, sql_type in map(str.split, ddl.split(","))
        )
        rows = tables.get(name, [])
        shuffled = random.Random(0).sample(rows, len(rows))
        pq.write_table(
            pa.Table.from_pylist(shuffled, schema), folder / f"{name}.parquet"
        )
    return str(folder)
