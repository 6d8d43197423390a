"""Tests for column functions. Personal names and corrupted values are synthetic test data."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import utc_datetime, collect_column, create_df
from waymark import presets
from waymark.functions import geo, markup, parsing, privacy, records, text

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_df(spark, f"i int, value {data_type}", enumerate(values))
        return collect_column(
            df.withColumn("value", column_fn(F.col("value"))), "value", "i"
        )

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_outputs(column_fn, expected, data_type="string"):
        assert (
            dict(zip(expected, apply(column_fn, list(expected), data_type))) == expected
        )

    return assert_outputs


@pytest.mark.parametrize("strip", [text.strip, text.strip_value])
def test_strip_handles_all_unicode_whitespace(check, strip):
    padded = f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}"
    check(
        strip,
        {
            padded: "a b",
            f"a{NBSP}": "a",
            "\té": "é",
            "é": "é",
            "a": "a",
            " ": "",
            "": "",
            None: None,
        },
    )


def test_has_text(check):
    check(
        text.has_text,
        {"a": True, " a": True, "é": True, "": False, f" {NBSP}\n": False, None: False},
    )


def test_split_once(check):
    expected = {
        "29200#Brest": ["29200", "Brest"],
        "29200": ["29200", None],
        "1#a#b": ["1", "a#b"],
        "#": ["", ""],
    }
    check(lambda value: F.array(*text.split_once(value, "#")), expected)


def test_category_names(check):
    check(
        text.category_names,
        {
            "u#Park|v#Park": "Park; Park",
            "a#b# Bay |Inn|": "Bay; Inn; ",
            " ": "Autre",
            "u#": "Autre",
            None: "Autre",
        },
    )


def test_distinct_items_keep_first_seen_order(check):
    check(text.distinct_items, {"b; a;; b": ["b", "a"], "a;A": ["a", "A"], "; ": []})


def test_normalize_name(check):
    check(
        text.normalize_name,
        {
            "Canoë-Kayak 29 !": "canoë kayak",
            "L'ÎLE": "l île",
            "Señor": "se or",
            None: "",
        },
    )


def test_keywords_match_substrings(check):
    def is_activity(name):
        return text.contains_any(text.normalize_name(name), presets.ACTIVITY_KEYWORDS)

    check(
        is_activity,
        {
            "Supermarche": True,
            "VENTE-DIRECTE": True,
            "Marché": False,
            "Phare": False,
            None: False,
        },
    )


def test_parse_number(check):
    valid_cases = {
        "48.1": 48.1,
        f"{NBSP}-4.5\t": -4.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1e2": 100.0,
    }
    invalid_inputs = [
        "48,1",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x1p3",
        "4 8",
        "",
        None,
    ]
    check(parsing.parse_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_point(check):
    invalid_cases = dict.fromkeys(
        ["48.1,y", "48,1, 4,5", "48.1 4.5", None], [None, None]
    )
    check(
        lambda value: F.array(*parsing.parse_point(value)),
        {" 48.1 , -4.5": [48.1, -4.5], **invalid_cases},
    )


def test_parse_flag(check):
    expected = dict.fromkeys([" VRAI", "yes", "1", "True"], True) | dict.fromkeys(
        ["oui", "faux", "", None], False
    )
    check(parsing.parse_flag, expected)


def test_parse_instant(check):
    valid_cases = {
        "2024-03-01": utc_datetime("2024-03-01"),
        "2024-03-01 10:30": utc_datetime("2024-03-01T10:30"),
        "2024-03-01T10:30+01:00": utc_datetime("2024-03-01T09:30"),
        "2024-03-10T02:30:15": utc_datetime("2024-03-10T02:30:15"),
        "2024-03-01T10:30:15.25Z": utc_datetime("2024-03-01T10:30:15.25"),
        "2024-03-01T00:30:00+0200": utc_datetime("2024-02-29T22:30"),
    }
    invalid_inputs = [
        "2024",
        "2024-3-1",
        "2024-02-30",
        "0000-00-00",
        "2024-03-01T25:00",
        "10:30",
        "now",
        "",
        None,
    ]
    check(parsing.parse_instant, valid_cases | dict.fromkeys(invalid_inputs))


def test_local_dates_convert_to_utc_timestamp_strings(check):
    valid_cases = {
        "2024-03-01": "2024-02-29T23:00:00+00:00",
        "2023-07-14": "2023-07-13T22:00:00+00:00",
    }
    invalid_inputs = [
        "2024-02-30",
        "01/02/2024",
        "2024-03-01 ",
        "2024-03-01T00:00",
        None,
    ]
    check(
        lambda day: parsing.format_utc_timestamp(
            parsing.local_midnight(day, "Europe/Paris")
        ),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_floor_divide_is_exact(check):
    numbers = [0, 999, 1000, -1, -1000, 2**62 + 999]
    check(
        lambda number: parsing.floor_divide(number, 1000),
        {n: n // 1000 for n in numbers},
        "bigint",
    )


def test_person_name_patterns(check):
    matching_names = [
        "Jean Dupont",
        "Grand Aquarium",
        "musée école",
        f"Émile{NBSP}Zola",
    ]
    non_matching_names = ["JEAN DUPONT", "Saint-Malo", "Phare de Brest", None]
    check(
        privacy.names_a_person,
        dict.fromkeys(matching_names, True) | dict.fromkeys(non_matching_names, False),
    )
    ascii_pattern_cases = {"chez Jean\nDupont": True, "Émile Zola": False}
    check(
        lambda name: privacy.names_a_person(name, presets.PERSON_NAME_ASCII),
        ascii_pattern_cases,
    )


def test_identifiable_usernames(check):
    identifiable = ["abc", "Abcd", "a.b@c", "a" * 21, "abcd\n", "élan", ""]
    check(
        privacy.is_identifiable,
        {"abcd": False, "user_12": False} | dict.fromkeys(identifiable, True),
    )


def _parse_fields(record):
    return F.transform(records.split_raw_fields(record, ";"), records.field_value)


def test_record_fields(check):
    expected = {
        'a;"b;c";;""': ["a", "b;c", None, None],
        '"say ""hi""";x "y" z': ['say "hi"', 'x "y" z'],
        '"two\nlines"; padded ;back\\;': ["two\nlines", " padded ", "back\\", None],
    }
    check(_parse_fields, expected)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(';"\\\n\r aé', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_quoted_records_round_trip(apply, rows):
    lines = [
        ";".join('"' + field.replace('"', '""') + '"' for field in row) for row in rows
    ]
    assert apply(_parse_fields, lines) == [
        [field or None for field in row] for row in rows
    ]


def test_very_long_values_are_not_truncated(apply):
    long_text = 'a"; ' * 50_000
    assert apply(_parse_fields, ['"' + long_text.replace('"', '""') + '"']) == [
        [long_text]
    ]
    assert apply(markup.list_item_texts, ["<li>" + "<b>x</b>" * 50_000]) == [
        ["x" * 50_000]
    ]
    assert apply(privacy.names_a_person, [long_text + "Jean Dupont"]) == [True]


def test_decode_entities_matches_html_unescape(check):
    encoded_values = [
        "&eacute;&#235;&#x27;&apos;",
        "&amp;lt;",
        "a & b &nope; &",
        "&#146;&#128512;",
        "&#0;&#xD800;",
        "&copy 1",
    ]
    check(
        markup.decode_entities,
        {value: html.unescape(value) for value in encoded_values},
    )


def test_list_items(check):
    expected = {
        '<LI class="a>b">one <b>bold</b></LI><link rel=x>no': ["one bold"],
        "<ul><li>open<li>next</ul>outside<li>last": ["open", "next", "last"],
        "<li>outer<ul><li>inner</li></ul>tail</li>": ["outer", "inner"],
        "<script>'<li>no</li>'</script><!-- <li>no --><style>li{}</style><li>a<!-- x -->b</li>": [
            "ab"
        ],
        "<li>a&nbsp; \n b &lt;i&gt; 1 < 2</li>": ["a b <i> 1 < 2"],
        "": [],
    }
    check(markup.list_item_texts, expected)


def test_distances(spark):
    endpoints = [
        (0, 48.0, -4.0, 49.0, -4.0),
        (1, 10.0, 179.9, 10.0, -179.9),
        (2, 45.0, 10.0, -45.0, -170.0),
    ]
    endpoints_df = create_df(
        spark, "i int, a double, b double, c double, d double", endpoints
    )
    distances_m = collect_column(
        endpoints_df.withColumn("m", geo.distance_m("a", "b", "c", "d")), "m", "i"
    )
    assert distances_m == pytest.approx([111_194.93, 21_901.12, 20_015_086.8], abs=0.5)
