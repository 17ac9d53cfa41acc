from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from standpipe.llm.boilerplate import (
    find_boilerplate_lines,
    drop_boilerplate,
    extract_host,
)
from standpipe.llm.jobs import page_contents, page_texts
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_records,
    table,
)
from tests.support import assert_rows, collect_rows

LONG_TEXT = "\n".join(f"line {n}" for n in range(30_000))
# Site "a" has seven pages: four contain "Menu" and three contain "Notice".
PAGES = [
    (1, "Menu\nfirst\n\nMenu\nNotice", "a"),
    (2, "  Menu\r\nsecond\nsecond\nsecond\nsecond\n\nNotice", "a"),
    (3, f"Notice\n\n{LONG_TEXT}\nMenu", "a"),
    (None, "Menu", "a"),
    (4, "fourth", "a"),
    (5, None, "a"),
    (6, "", "a"),
    (7, "Menu\nis content here", "b"),
    (7, "the same id\nFooter", "b"),
    (8, "a repeated row\nFooter", "b"),
    (8, "a repeated row\nFooter", "b"),
    (9, "Menu\non a site of one page", "c"),
    *((10, "Menu\nwithout a site", None),) * 2,
]


def test_drops_lines_only_from_sites_where_they_are_frequent(spark):
    pages = documents(spark, PAGES, ", site string")
    cleaned = collect_records(
        drop_boilerplate(pages, col("site"), max_ratio=0.5, min_pages=2)
    )
    assert_conflicting_columns_preserved(cleaned)
    assert_rows(
        [(row["doc_id"], row["text"], row["n_dropped_lines"]) for row in cleaned],
        [
            (1, "first\n\nNotice", 2),
            (2, "second\nsecond\nsecond\nsecond\n\nNotice", 1),
            (3, f"Notice\n\n{LONG_TEXT}", 1),
            (None, "", 1),
            (4, "fourth", 0),
            (5, None, 0),
            (6, "", 0),
            (7, "Menu\nis content here", 0),
            (7, "the same id", 1),
            *((8, "a repeated row", 1),) * 2,
            (9, "Menu\non a site of one page", 0),
            *((10, "Menu\nwithout a site", 0),) * 2,
        ],
    )
    boilerplate_lines = find_boilerplate_lines(
        pages, col("site"), max_ratio=0.5, min_pages=2
    )
    assert_rows(boilerplate_lines, [("a", "Menu", 4, 4 / 7), ("b", "Footer", 3, 3 / 4)])


def test_drops_site_wide_lines_from_small_and_duplicate_heavy_sites(spark):
    pages = [(n, f"Banner\n{'Log in' if n >= 3 else n}", "a") for n in range(93)]
    pages += [(n, f"{n}\nFooter", "b") for n in range(100, 104)]
    cleaned = drop_boilerplate(documents(spark, pages, ", site string"), col("site"))
    expected = [(n, "" if "Log in" in text else str(n)) for n, text, _ in pages]
    assert_rows(cleaned.select("doc_id", "text"), expected)


def test_spare_copies_keeps_duplicate_content_and_drops_boilerplate(spark):
    articles = [
        (n, f"Menu\n{generate_text(n, 9)}" + "\nAdvert" * (n < 15), "a")
        for n in range(20)
    ]
    duplicates = [
        (n, "Menu\nmuch copied" + " " * (n % 7), "a") for n in range(100, 300)
    ]
    duplicates += [
        (n, f"Menu\n{generate_text(99, 50)}\nposted {n}", "a") for n in range(300, 330)
    ]
    pages = documents(spark, articles + duplicates, ", site string")
    cleaned = drop_boilerplate(pages, col("site"), spare_copies=True)
    expected = [(n, generate_text(n, 9)) for n in range(20)]
    expected += [(n, text.removeprefix("Menu\n")) for n, text, _ in duplicates]
    assert_rows(cleaned.select("doc_id", "text"), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_page_contents_matches_reference_implementation(spark, test_data, scale):
    data_dir = str(test_data / scale)
    texts = collect_rows(page_texts(spark, data_dir), "page_id", "url", "text")
    pages = [
        (page_id, urlsplit(url).hostname, text.split("\n"))
        for page_id, url, text in texts
    ]
    n_pages = Counter(host for _, host, _ in pages)
    doc_freq = Counter(
        (host, line)
        for _, host, page_lines in pages
        for line in {*map(str.strip, page_lines)}
    )
    frequent = {
        key
        for key, n in doc_freq.items()
        if key[1] and n > max(1, n_pages[key[0]] / 20)
    }
    expected = []
    for page_id, host, lines in pages:
        content_lines = [line for line in lines if (host, line.strip()) not in frequent]
        expected.append(
            (page_id, host, "\n".join(content_lines), len(lines) - len(content_lines))
        )
    assert frequent
    assert_rows(page_contents(spark, data_dir), expected)


def test_extract_host(spark):
    # The URLs and credentials are fake test data.
    cases = [
        ("https://User:pw@WWW.Example.com.:8080/a?b=c@d", "www.example.com"),
        ("http://example.org#top", "example.org"),
        ("//example.net/a b|c", "example.net"),
        ("example.com/path", "example.com"),
        ("http://[2001:db8::1]:80/", "[2001:db8::1]"),
        ("/only/a/path", None),
        ("", None),
        (None, None),
    ]
    assert_rows(
        table(spark, "url string, host string", cases).select(
            "url", extract_host("url")
        ),
        cases,
    )


def test_handles_empty_input(spark):
    assert (
        drop_boilerplate(documents(spark, [], ", site string"), col("site")).count()
        == 0
    )
