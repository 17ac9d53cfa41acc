import random
import re
import time
from itertools import count, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from standpipe.llm.html_text import extract_text, render_html
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    collect_records,
    table,
    add_conflicting_columns,
)

LAYOUT_CASES = {
    "blocks": (
        "<h1>A</h1>b <i>c</i>d\n  e<div>f</div><div>g<p>h",
        "A\n\nb cd e\nf\ng\n\nh",
    ),
    "breaks": ("<br>a<br>b<br><br>c<br><p>d</p></br>", "a\nb\n\nc\n\nd"),
    "entities": (
        "&lt;p&gt; &copy;&nbsp;x &#x1F600; &bogus; 1 < 2",
        "<p> © x 😀 &bogus; 1 < 2",
    ),
    "preformatted": ("a<pre>\n  x  y\n\n\n z</pre>b", "a\n\n  x  y\n\n\n z\n\nb"),
    "raw text": (
        "<script>if (a<b) x='</p>'</script><style>p{}</style>a<!-- <p>b -->c",
        "ac",
    ),
    "unclosed comment": ("a<!-- b <p>c", "a"),
    "quoted bracket": ('<a title="a > b" href=x>c</a>', "c"),
    "implied paragraph end": ("<p hidden>a<p>b<div>c</div>", "b\n\nc"),
    "implied item end": (
        "<ul><li hidden>a<li>b<ul><li>c<li>d</ul><li>e</ul>",
        "- b\n  - c\n  - d\n- e",
    ),
    "numbers": (
        "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=3>d</ol>",
        "9. a\n10. b\n    c\n3. d",
    ),
    "reversed": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "display": ("a<span style='color:red; DISPLAY : none'>b<p>c</span>", "a"),
    "display changes": (
        "a<div style=display:inline>b</div><b style=display:block>c</b>",
        "ab\nc",
    ),
    "visibility": (
        "<p style=visibility:hidden>a<b style=visibility:visible>b</b>c",
        "b",
    ),
    "not hiding": ("<p class=hidden aria-hidden=true data-style=display:none>a", "a"),
    "inline over sheet": (
        "<style>p{display:none}</style><p>a<p style=display:block>b",
        "b",
    ),
    "sheet for print": ("<style media=print>p{display:none}</style><p>a", "a"),
    "inert sheet": ("<template><style>p{display:none}</style></template><p>a", "a"),
    "widgets": (
        "<details><summary>a</summary>b</details><dialog>c</dialog><template>d",
        "a",
    ),
    "graphics": ("<svg><title>a</title><path/><style/><text>b</text></svg>c", "bc"),
    "misnested": ("<b>a<p>b</b>c</p>d</div></td>e", "a\n\nbc\n\nde"),
    "columns": (
        "<table><caption>Wells<tr><th>Town<th>n<tr><td>Longer name<td>12<tr><td>水<td>3</table>",
        "Wells\nTown         n\nLonger name  12\n水           3",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>b<td>c<tr><td>dd<td hidden>x<td>e<td>f</table>",
        "a  b      c\n   dd  e  f",
    ),
    "stray text": (
        "<table>a<form><tr><td>b<br>c<td>d</form></table>e",
        "a\nb  d\nc\n\ne",
    ),
    "layout table": ("<table><td><p>a<p>b<td>c</table>", "a\n\nb\n\nc"),
    "page in a table": (
        "<table><td>a<td><h1>b</h1>c<tr><td>d</table>",
        "a\n\nb\n\nc\n\nd",
    ),
    "paragraphs in a cell": (
        "<table><td><p>a<p>b<td>c<tr><td>dd<td>e",
        "a   c\n\nb\ndd  e",
    ),
    "table in a cell": (
        "<table><td><table><td>a<td>b<tr><td>cc<td>d</table><td>e<tr><td>f<td>g",
        "a   b  e\ncc  d\nf      g",
    ),
    "table in an item": ("<ol><li><table><td>a<td>b<tr><td>c<td>d", "1. a  b\n   c  d"),
    "long span": (
        "<table><td rowspan=40>a<td>b" + "<tr><td>c" * 40,
        "a  b" + "\n   c" * 39 + "\nc",
    ),
    "span of a row group": (
        "<table><thead><td rowspan=0>a<td rowspan=9>b<tr><td>c<tbody><td>d<td>e<td>f",
        "a  b\n      c\nd  e  f",
    ),
    "long word": (
        f"<table><td>{'x' * 61}<td>a<tr><td>b<td>c",
        f"{'x' * 61}  a\n{'b':61}  c",
    ),
    "long cell": (
        f"<table><td>{'word ' * 13}<td>{'more ' * 13}<tr><td>b<td>c",
        f"{'word ' * 12}{' more' * 13}\nword\n{'b':59}  c",
    ),
    "long cell without spaces": (f"<table><td>{'水' * 31}<td>a", f"{'水' * 30}  a\n水"),
    "hidden body": ("<html><body hidden><p>a", ""),
    "hidden at any depth": ("<div>" * 5000 + "<div hidden><p>a</p></div>b", "b"),
    "layout at any depth": (
        "<font>" * 5000
        + "<i style=display:none><b>x</b></i><ol><li>y</ol><table><td>a<td>b",
        "1. y\n\na  b",
    ),
}


@pytest.mark.parametrize("html, text", LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_renders_layout(html, text):
    assert render_html(html)[1] == text


STYLED_HTML = (
    "<p class=x>a <b class=z>b</b><p class='x y md:on' id=k>c<div class=X>d</div>"
)
STYLESHEET_CASES = {
    "class": (".x { color: red; DISPLAY: none }", "d"),
    "tag and list": ("DIV , #k{display:none}", "a b"),
    "all names needed": ("p.x.y, div.x {display:none}", "a b d"),
    "more specific": (".x.y{display:block} .x{display:none} p{display:block}", "c d"),
    "later": (".y{display:block} .x{display:none}", "d"),
    "important": (".x{display:none !important} #k{display:block}", "d"),
    "doubt doesn't hide": (
        "nav .x, p:hover, p[lang], p::after {display:none}",
        "a b c d",
    ),
    "doubt shows": (".z, .y {display:none} p:hover > .z{display:inline}", "a b d"),
    "descendant": ("body .x .z, div .x, .z p {display:none}", "a c d"),
    "child": ("body > .z, html > body > div {display:none}", "a b c"),
    "shown below another": (".z{display:none} div .z{display:inline}", "a c d"),
    "siblings don't hide": ("p + p, p ~ div {display:none}", "a b c d"),
    "visibility": (".x{visibility:hidden} .z{visibility:visible}", "b d"),
    "media don't hide": (
        "@media print { .x{display:none} } div{display:none}",
        "a b c",
    ),
    "media show": (
        r".x{display:none} @media (min-width:9em){.md\:on{display:block}}",
        "c d",
    ),
    "noise": (
        "@import 'a'; /* p{display:none} */ b{content:'}'} .z{display:none",
        "a c d",
    ),
}


@pytest.mark.parametrize("css, words", STYLESHEET_CASES.values(), ids=STYLESHEET_CASES)
def test_applies_stylesheets(css, words):
    assert render_html(f"{STYLED_HTML}<style>{css}</style>")[1].split() == words.split()


@pytest.mark.parametrize(
    "piece", ["{", "}", "a{", "/*", "'", "(", "[", ".", " ", "\\", "a,", ":"]
)
def test_handles_pathological_stylesheets(piece):
    assert (
        render_html(f"<style>{piece * 50_000} i{{display:none}}</style><p>kept")[1]
        == "kept"
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<a b='", "<!-"]
)
def test_handles_deep_nesting_and_unterminated_markup(opening):
    assert render_html("kept " + opening * 3000 + "&#" + "9" * 5000)[1].startswith(
        "kept"
    )


@pytest.mark.parametrize(
    "level",
    [
        "<div>w ",
        "<b><div>w </b>",
        "<span>w </p></a>",
        "<table><td>w ",
        "<table><td>w<td>",
        "<dd>w",
    ],
)
def test_deep_nesting_keeps_every_word_and_takes_linear_time(level):
    def time_render(depth):
        page = (
            "<style>div div i{display:none}</style>"
            + level * depth
            + "<p hidden>secret"
        )
        start = time.process_time()
        assert render_html(page)[1].split() == ["w"] * depth
        return time.process_time() - start

    assert min(time_render(20_000) for _ in range(2)) < 40 * time_render(2000)


HIDING_ATTRIBUTES = ("hidden", "style=display:none", "class=off", "class=sub")
NESTING_TEMPLATES = [
    "<div {}>|</div>",
    "<span {}>|</span>",
    "<blockquote {}>|</blockquote>",
]
NESTING_TEMPLATES += [
    "<ol><li {}>|</ol>",
    "<table><tr {}><td>|</table>",
    "<table><td {}>|</table>",
]


def random_tree(rng, words, depth, in_menu=False, is_visible=True):
    """Return randomly nested HTML and its visible words in document order."""
    html, visible = "", []
    for _ in range(rng.randint(1, 3)):
        if not depth or rng.random() < 0.3:
            html += f" {(word := next(words))} "
            visible += [word] * is_visible
            continue
        attribute = rng.choice([*HIDING_ATTRIBUTES, *[""] * 12, *["class=menu"] * 4])
        is_hidden = attribute in HIDING_ATTRIBUTES and (
            in_menu or attribute != "class=sub"
        )
        child_state = in_menu or attribute == "class=menu", is_visible and not is_hidden
        child_html, child_words = random_tree(rng, words, depth - 1, *child_state)
        html += rng.choice(NESTING_TEMPLATES).format(attribute).replace("|", child_html)
        visible += child_words
    return html, visible


def test_random_trees_render_only_visible_words_in_order():
    for seed in range(300):
        html, visible = random_tree(random.Random(seed), (f"w{n}" for n in count()), 6)
        text = render_html(f"<style>.off, .menu .sub {{display:none}}</style>{html}")[1]
        assert [word for word in text.split() if word != "1."] == visible


def random_table(rng, n_rows, n_columns):
    """Return a fully tiled HTML table with random spans. Each cell starts with its row and column."""
    free_slots = set(product(range(n_rows), range(n_columns)))
    html = "<table>"
    for row, column in sorted(free_slots):
        html += "<tr>" * (column == 0)
        if (row, column) in free_slots:
            rowspan, colspan = (rng.choice([1, 1, 1, 2, 3]) for _ in range(2))
            area = set(
                product(range(row, row + rowspan), range(column, column + colspan))
            )
            rowspan, colspan, area = (
                (rowspan, colspan, area)
                if area <= free_slots
                else (1, 1, {(row, column)})
            )
            free_slots -= area
            filler = rng.choice(
                ["", " x" * rng.randrange(70), "<p>y<p>z", "<ul><li>item</ul>"]
            )
            html += f"<td rowspan={rowspan} colspan={colspan}>r{row}c{column}{filler}"
    return html


def test_random_tables_preserve_row_and_column_alignment():
    for seed in range(300):
        html = random_table(random.Random(seed), 6, 5)
        cell_positions = [
            ((int(cell[1]), line_number), (int(cell[2]), cell.start()))
            for line_number, line in enumerate(render_html(html)[1].splitlines())
            for cell in re.finditer(r"(?<!\S)r(\d)c(\d)(?!\S)", line)
        ]
        assert len(cell_positions) == html.count("<td")
        for axis_positions in zip(*cell_positions, strict=True):
            indices, positions = zip(*sorted(set(axis_positions)), strict=True)
            assert len(set(indices)) == len(indices)
            assert list(positions) == sorted(set(positions))


TAG_SOUP_NAMES = "p div b ul ol li table tr td th tbody caption h1 pre dl dd br a form select option".split()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAG_SOUP_NAMES for slash in ("", "/")]
        )
    )
)
def test_tag_soup_never_drops_or_duplicates_text(tags):
    text = render_html("".join(f"{tag} w{n} " for n, tag in enumerate(tags)))[1]
    words = [word for word in text.split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{n}" for n in range(len(tags)))


def test_extract_text_handles_edge_case_pages(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, "<title> A &amp;\nB</title><p>c"),
        (2, None),
        (3, ""),
        *[(None, f"<p>{long_text}")] * 2,
    ]
    pages = add_conflicting_columns(table(spark, "page_id long, html string", rows))
    rendered = collect_records(extract_text(pages.withColumn("text", pages["page_id"])))
    assert_conflicting_columns_preserved(rendered)
    expected = [
        ("A & B", "c"),
        (None, None),
        (None, ""),
        (None, long_text),
        (None, long_text),
    ]
    assert [(row["title"], row["text"]) for row in rendered] == expected
    assert collect_records(extract_text(pages.limit(0))) == []
