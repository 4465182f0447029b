"""Tests for title cleaning and creator parsing. All titles and names are synthetic."""

import re

from pyspark.sql.functions import array

from shelfmark.functions.titles import clean_title, normalise_text, strip_metadata
from shelfmark.operators.creators import explode_creators
from shelfmark.queries.cleaning import split_creator_names
from tests.awkward import EDGE_CASE_TITLES
from tests.comparison import evaluate, fetch_sql_rows

STRIP_CASES = {
    "THE SALT LEDGER": "the salt ledger",
    "\t\nsalt  and   sea \r": "salt and sea",
    "salt\tand \u00a0sea\u001c": "salt\tand sea",
    "Tides [Microform] [illustrated] [A Novel] [plates] [map]": "tides [map]",
    "Tides n 4, nos 5-6, ed 2, vol 1, vols 2 - 14, volume 3, volumes 10-12": "tides , , , , , ,",
    "Tides no 7": "tides no",
    "Atlas vol2": "atlas vol",
    "x_vol_y evolved": "x_vol_y evolved",
    "canción cancio\u0301n \U0001d400n": "canción cancio\u0301 \U0001d400n",
    "123456-7 ٣٤": "",
    "1-2-3": "-",
    None: None,
}
NORMALISE_CASES = {
    "The Ferryman's `Tale`": "the ferrymans tale",
    "Marlow &amp; Pell & Orr &AMP; Co": "marlow and pell and orr andamp co",
    "R&D 2": "randd 2",
    "a&#39;b &quot;c": "aand 39 b andquot c",
    "Miller’s tale": "miller s tale",
    '\tØ[tides]/of:"£%"the_sea \r': "tides of the sea",
    "Война": "",
    None: None,
}
CLEAN_CASES = {
    "Tides [Microform] vols 3 - 4": "tides",
    "Atlas 2nd ed.": "atlas nd",
    "abc123def": "abcdef",
    "Salt &AMP; Sea, No 7": "salt and sea no",
    "Rock 'n' roll": "rock roll",
    "canción": "canci n",
    "cancio\u0301n": "cancio",
    "İstanbul \u212aelvin": "i stanbul kelvin",
    "1984": "",
    "NA": "na",
    None: None,
}


def test_strips_metadata(spark):
    assert evaluate(spark, strip_metadata("text"), list(STRIP_CASES)) == list(
        STRIP_CASES.values()
    )


def test_normalises_text(spark):
    assert evaluate(spark, normalise_text("text"), list(NORMALISE_CASES)) == list(
        NORMALISE_CASES.values()
    )


def test_cleans_titles(spark):
    assert evaluate(spark, clean_title("text"), list(CLEAN_CASES)) == list(
        CLEAN_CASES.values()
    )


def test_clean_title_equals_strip_then_normalise(spark):
    titles = [
        title
        for title in [*STRIP_CASES, *NORMALISE_CASES, *CLEAN_CASES, *EDGE_CASE_TITLES]
        if title is not None
    ]
    variants = array(
        clean_title("text"),
        normalise_text(strip_metadata("text")),
        normalise_text(clean_title("text")),
    )
    for direct, composed, renormalised in evaluate(spark, variants, titles):
        assert direct == composed == renormalised
        assert re.fullmatch("([a-z]+( [a-z]+)*)?", direct)


def test_cleans_long_title_without_truncation(spark):
    assert evaluate(
        spark, clean_title("text"), ["Salt, vol 2 & " * 50_000 + "END"]
    ) == ["salt and " * 50_000 + "end"]


def test_splits_creators_into_people_and_organisations(spark):
    society = ("Leith Tide Society", None, None, None, [], "leith tide society")
    cases = {
        " Marlow, Anne,1801-1870. Pell, T.,editor.": [
            ("Marlow", "Anne", 1801, 1870, [], "a marlow"),
            ("Pell", "T.", None, None, ["editor"], "t pell"),
        ],
        "Orr, Jean,1950- Thrale-Vosk, É. de la Pole, Hugh,former owner.": [
            ("Orr", "Jean", 1950, None, [], "j orr"),
            ("Thrale-Vosk", "É.", None, None, [], "thrale vosk"),
            ("de la Pole", "Hugh", None, None, ["former owner"], "h de la pole"),
        ],
        "St. Orr, J. Edward,d. 1790.": [
            ("St. Orr", "J. Edward", None, 1790, [], "j st orr")
        ],
        "Leith Tide Society; Pell, Tom,b. 1802.": [
            society,
            ("Pell", "Tom", 1802, None, [], "t pell"),
        ],
        "Pell, Tom. Leith Tide Society.": [
            ("Pell", "Tom", None, None, [], "t pell"),
            society,
        ],
        "Pell, T. W. Leith Tide Society.": [
            ("Pell", "T. W.", None, None, [], "t pell"),
            society,
        ],
        "Orr, Jean,editor. Leith Tide Society.": [
            ("Orr", "Jean", None, None, ["editor"], "j orr"),
            society,
        ],
        "Pell, Tom,author,illustrator.": [
            ("Pell", "Tom", None, None, ["author", "illustrator"], "t pell")
        ],
        "Pell, Tom,active 1850-1870.": [("Pell", "Tom", None, None, [], "t pell")],
        "Orr &amp; Pell (Firm) d'Orr, E. W.(Ena Wold),Dame,1928-editor": [
            ("Orr &amp; Pell (Firm)", None, None, None, [], "orr and pell firm"),
            ("d'Orr", "E. W.", 1928, None, ["editor"], "e dorr"),
        ],
        "Tide Congress(1841- :Leith, Fife),sponsor. Friends of St. Orr.Board of Salt.": [
            (
                "Tide Congress(1841- :Leith, Fife)",
                None,
                None,
                None,
                ["sponsor"],
                "tide congress 1841 leith fife",
            ),
            (
                "Friends of St. Orr.Board of Salt",
                None,
                None,
                None,
                [],
                "friends of st orr board of salt",
            ),
        ],
        " ": [],
        None: [],
    }
    rows = explode_creators(
        spark.createDataFrame(list(enumerate(cases)), "record_id long, creator string")
    ).collect()
    for record_id, expected in enumerate(cases.values()):
        assert [
            (*row[3:8], row.name_key) for row in rows if row.record_id == record_id
        ] == expected
    assert [(row.active_from, row.active_to) for row in rows if row.active_from] == [
        (1850, 1870)
    ]
    assert all(row.is_person == bool(row.forenames) for row in rows)


def test_split_creators_round_trip_to_original_field(spark, sample):
    headings = {}
    for row in sorted(split_creator_names(spark, sample).collect()):
        headings.setdefault(row.record_id, []).append(row.heading)
        assert row.surname and row.forenames and row.heading.count(", ") == 1
    expected = fetch_sql_rows(
        sample,
        "SELECT record_id, trim(creator) FROM library_records WHERE trim(creator) <> ''",
    )
    assert {
        record_id: " ".join(parts) for record_id, parts in headings.items()
    } == dict(expected)
