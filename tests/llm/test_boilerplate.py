"""Test text extraction against Python's HTML parser, and boilerplate removal against a pure-Python reference."""

import html
import re
from collections import Counter
from html.entities import html5
from html.parser import HTMLParser
from urllib.parse import urlsplit

from pyspark.sql.functions import col

from tallyframe.llm.boilerplate import drop_boilerplate, extract_host
from tallyframe.llm.html_text import unescape_html, extract_visible_text
from tallyframe.llm.jobs import page_texts_without_boilerplate, read_corpus_table
from tests.builders import values
from tests.llm.corpus import conflicting_columns_preserved, with_conflicting_columns

BLOCK_TAGS = "article aside br div footer form h1 h2 h3 header hr li main nav ol p pre section table td th title tr ul"


class TextParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.parts = []

    def handle_starttag(self, tag, attributes=None):
        self.parts.append("\0" * (tag in BLOCK_TAGS.split()))

    handle_endtag = handle_starttag

    def handle_data(self, data):
        self.parts.append("" if self.cdata_elem in ("script", "style") else data)


def parsed_text(page):
    parser = TextParser()
    parser.feed(page)
    parser.close()
    return re.sub(r"\0[\0\s]*", "\n", "".join(parser.parts), flags=re.ASCII).strip(
        " \t\r\n"
    )


def evaluate_on_texts(spark, column, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "number int, html string")
    return [text for _, text in values(df.select("number", column.alias("text")))]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, host string, text string")


def test_job_matches_python_reference(spark, sample_tables):
    raw_pages = read_corpus_table(spark, sample_tables, "pages")
    rows = [
        (page_id, urlsplit(url).hostname, parsed_text(source))
        for page_id, url, source in values(raw_pages)
    ]
    pages_per_host = Counter(host for _, host, _ in rows)
    line_counts = Counter(
        (host, line)
        for _, host, text in rows
        for line in {line.strip() for line in text.split("\n")}
    )

    def remove_boilerplate(host, text):
        counted_lines = [
            (line, line_counts[host, line.strip()]) for line in text.split("\n")
        ]
        return "\n".join(
            line
            for line, count in counted_lines
            if count < 3 or count / pages_per_host[host] <= 0.1
        )

    result = page_texts_without_boilerplate(spark, sample_tables)
    assert values(result, "page_id", "text") == [
        (page_id, remove_boilerplate(host, text)) for page_id, host, text in rows
    ]
    assert 0 < sum(values(result, "n_dropped")) < sum(values(result, "n_lines"))


def test_counts_lines_per_host_and_keeps_lines_at_max_ratio(spark):
    rows = [
        (1, "a", "menu\nhalf\n\none"),
        (2, "a", " menu\r\nhalf\n\nhalf\nhalf"),
        (3, "a", "menu"),
        (4, "a", None),
    ]
    rows += [
        (5, "b", "menu\nmenu"),
        (6, None, "menu"),
        (7, None, "menu"),
        (8, "c", ""),
        (3, "a", "menu"),
    ]
    rows += [(None, "a", "half")]
    result = drop_boilerplate(
        with_conflicting_columns(pages(spark, rows), "n_lines"),
        max_ratio=0.5,
        min_pages=2,
    )
    assert values(result, "page_id", "text", "n_lines", "n_dropped") == [
        (1, "half\n\none", 4, 1),
        (2, "half\n\nhalf\nhalf", 5, 1),
        (3, "", 1, 1),
        (4, "", 0, 0),
        (5, "menu\nmenu", 2, 0),
        (6, "menu", 1, 0),
        (7, "menu", 1, 0),
        (8, "", 0, 0),
    ]
    assert conflicting_columns_preserved(result)


def test_handles_very_long_pages_and_empty_input(spark):
    boilerplate = "\n".join(map(str, range(50_000)))
    result = drop_boilerplate(
        pages(
            spark,
            [(page_id, "a", f"{boilerplate}\nend {page_id}") for page_id in range(3)],
        )
    )
    assert values(result, "text") == ["end 0", "end 1", "end 2"]
    assert drop_boilerplate(pages(spark, [])).isEmpty()


def test_extracts_host_and_visible_text(spark):
    page = "<title>T</title><script>x='</p>'</script><!-- <p>no --><P class=a>1 < 2 &amp;lt; <b>b</b><br/>c</P>"
    urls = ["HTTPS://u:p@Example.ORG:8080/a?b#c", "//example.org?x", "not a url", None]
    df = spark.createDataFrame([(url, page) for url in urls], "url string, html string")
    assert values(df.select(extract_host("url").alias("host"))) == [
        None,
        None,
        "example.org",
        "example.org",
    ]
    assert values(df.select(extract_visible_text("html").alias("text")).distinct()) == [
        "T\n1 < 2 &lt; b\nc"
    ]


def test_tag_boundaries_match_html_parser_regardless_of_attribute_values(spark):
    sources = [
        '<a title="a>b" href=x>link</a>',
        "one<p data-x = '<b>' class=\"<!--\">two</p >three<!-- > -->four",
        "<img alt=it's>it's <i x=\"'\" y='\"'>so</i>",
        '<script type="a>b">if (a<b) s = "</scripts>"</SCRIPT >after<style>p>a{}</style>',
        "<p-card>inline</p-card><pre>block</pre><br />x <3 y<!DOCTYPE z><?php ?>",
        "caf&eacute; it&#8217;s &lt;p&gt; &#x1F600;",
        f"<a {'x=1 ' * 100_000}>many</a>",
    ]
    assert evaluate_on_texts(spark, extract_visible_text("html"), sources) == list(
        map(parsed_text, sources)
    )


def test_drops_text_after_unclosed_markup(spark):
    sources = [
        f"seen{opening * 200_000}" for opening in ("<a ", "<p x=", "<!-- ", "<script>")
    ]
    assert evaluate_on_texts(
        spark, extract_visible_text("html"), [*sources, 'seen<a x="y>z', None]
    ) == ["seen"] * 5 + [None]


def test_character_reference_decoding_matches_html_unescape(spark):
    code_points = [
        *range(300),
        0xD7FF,
        0xD800,
        0xDFFF,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1FFFF,
        0x10FFFD,
        0x110000,
        10**30,
    ]
    texts = [f"a&{name}b" for name in html5] + [
        f"&#{code};&#x{code:X} &#0{code}z" for code in code_points
    ]
    texts += [
        "&",
        "&&;",
        "&#;&#x;&#xg",
        "&unknown; &notit; &amp;amp;",
        "AT&T; x",
        "&#0000000000065;",
    ]
    assert evaluate_on_texts(spark, unescape_html(col("html")), texts) == list(
        map(html.unescape, texts)
    )
