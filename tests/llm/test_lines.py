import random

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows, create_df, collect_sorted_rows
from tests.llm.corpus import (
    assert_extras_unchanged,
    create_documents_df,
    replace_random_words,
    native_only,
    prose,
)
from waymark.llm.lines import drop_boilerplate, extract_host


def test_drops_line_only_on_sites_where_page_frequency_exceeds_max_ratio(spark):
    rows = [
        (1, "Menu\nfirst\n\n Menu\r\nlast", "a"),
        (2, "second\nMenu", "a"),
        (3, "Menu", "a"),
        (4, "half\nhalf\nhalf\n", "a"),
        (5, "Menu\nown", "b"),
        (6, "Menu\n\n", "b"),
        (7, None, "b"),
        (8, "", "b"),
        (9, "a lone page", "c"),
    ]
    cleaned_df = drop_boilerplate(
        create_documents_df(spark, rows), max_ratio=0.5, min_pages=2, count_col="n"
    )
    expected = [
        (1, "first\n\nlast", 2),
        (2, "second", 1),
        (3, "", 1),
        *((row[0], row[1], 0) for row in rows[3:]),
    ]
    assert_rows(cleaned_df.select("doc_id", "text", "n"), expected)
    assert_extras_unchanged(cleaned_df)
    filtered_df = drop_boilerplate(
        create_documents_df(spark, rows), max_ratio=0.5, min_pages=2, drop_emptied=True
    )
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [row[:2] for row in expected if row[0] != 3],
    )


def test_handles_null_keys_duplicate_rows_and_long_pages(spark):
    unique_lines = [f"line {index}" for index in range(50_000)]
    rows = [
        (None, "x\nads", None),
        (None, "x\nads", None),
        (1, "\nads\n".join(unique_lines), None),
        (1, "ads\ny", None),
    ]
    cleaned_df = drop_boilerplate(
        create_documents_df(spark, rows), max_ratio=0.5, min_pages=2
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (None, "x"),
        (None, "x"),
        (1, "\n".join(unique_lines)),
        (1, "y"),
    ]
    assert drop_boilerplate(create_documents_df(spark, [])).count() == 0


def test_groups_pages_by_url_host(spark):
    urls = [
        "https://A.example/1",
        "http://a.example:80/2?x",
        "https://b.example/",
        "not a url",
    ]
    pages_df = create_df(
        spark,
        "url string, body string",
        [(url, f"Home\n{index}") for index, url in enumerate(urls)],
    )
    cleaned_df = drop_boilerplate(pages_df, extract_host("url"), "body", min_pages=2)
    assert collect_sorted_rows(cleaned_df, "body") == [
        ("0",),
        ("1",),
        ("Home\n2",),
        ("Home\n3",),
    ]


def test_exact_and_near_duplicates_lose_only_lines_shared_with_unrelated_pages(spark):
    rng = random.Random(16)
    duplicate_text, revision_base, template = (
        "\n".join(prose(rng, 40) for _ in range(n_lines)) for n_lines in (3, 4, 4)
    )
    bodies = (
        [duplicate_text] * 20
        + [replace_random_words(rng, revision_base, 2) for _ in range(20)]
        + [prose(rng, 150) for _ in range(20)]
    )
    pages = [(body, "Contact us", "a") for body in bodies] + [
        (prose(rng, 40), template, "b") for _ in range(10)
    ]
    docs_df = create_documents_df(
        spark,
        [
            (index, f"{body}\n{footer}", site)
            for index, (body, footer, site) in enumerate(pages)
        ],
    )
    expected = [(index, page[0]) for index, page in enumerate(pages)]
    with native_only(spark):
        assert_rows(
            drop_boilerplate(docs_df, spare_revisions=True).select("doc_id", "text"),
            expected,
        )


@pytest.mark.parametrize("spare_revisions", [False, True])
def test_drops_template_from_pages_with_little_unique_content(spark, spare_revisions):
    rng = random.Random(18)
    template = "\n".join(prose(rng, 10) for _ in range(20))
    bodies = [prose(rng, 3 + index % 18) for index in range(200)]
    docs_df = create_documents_df(
        spark, [(index, f"{template}\n{text}") for index, text in enumerate(bodies)]
    )
    assert_rows(
        drop_boilerplate(docs_df, spare_revisions=spare_revisions).select(
            "doc_id", "text"
        ),
        enumerate(bodies),
    )


def test_drops_lines_on_more_than_one_percent_of_pages_by_default(spark):
    footers = ["\nLicence"] * 6 + ["\nThanks"] * 5 + [""] * 489
    rows = [(index, f"page {index}{footer}") for index, footer in enumerate(footers)]
    expected = [(index, text.removesuffix("\nLicence")) for index, text in rows]
    assert_rows(
        drop_boilerplate(create_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )
