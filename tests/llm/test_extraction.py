"""Tests that main text extraction preserves the article and removes boilerplate. All pages are synthetic."""

import html
import re
from random import Random
from statistics import median, mode

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from meterhouse.llm.extraction import TemplateSettings, extract_main_text
from meterhouse.llm.html_blocks import FURNITURE, extract_visible_blocks
from meterhouse.llm.queries import page_main_text
from meterhouse.llm.suffix_array import max_page_count_per_token, build_suffix_array
from meterhouse.sources.datasets import read_input
from meterhouse.sources.frames import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import prose, with_clashing_columns

TOP, BOTTOM = prose(1000, 20), prose(1001, 15)


def pages(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string, html string")


def extract_texts(
    spark, bodies, host=lambda _page_id: "a.example.org", **settings
) -> list[str]:
    rows = [
        (page_id, f"https://{host(page_id)}/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    return [
        row.text
        for row in sorted(
            extract_main_text(
                pages(spark, rows), TemplateSettings(**settings)
            ).collect()
        )
    ]


def unmarked(article: str) -> str:
    return f"<div>Home</div><div>{TOP}</div><div>{article}</div><div>{BOTTOM}</div>"


@pytest.mark.parametrize("depth", [1, 2, 3, 5, 8])
def test_shared_ngram_page_counts_match_brute_force(depth):
    rng = Random(depth)
    for _ in range(40):
        streams = [
            rng.choices(range(2), k=rng.randint(1, 25))
            for _ in range(rng.randint(1, 5))
        ]
        tokens = sum(streams, [])
        prefixes = [
            tokens[start : start + depth]
            for start in build_suffix_array(np.array(tokens), depth)[0]
        ]
        assert prefixes == sorted(prefixes)
        ngrams_by_page = [
            [tuple(stream[pos : pos + depth]) for pos in range(len(stream) - depth + 1)]
            for stream in streams
        ]
        expected = [
            max(
                (
                    sum(ngram in other for other in ngrams_by_page)
                    for ngram in page_ngrams[max(pos - depth + 1, 0) : pos + 1]
                ),
                default=1,
            )
            for stream, page_ngrams in zip(streams, ngrams_by_page, strict=True)
            for pos in range(len(stream))
        ]
        token_page_ids = np.repeat(range(len(streams)), list(map(len, streams)))
        assert (
            max_page_count_per_token(
                np.array(tokens), token_page_ids, np.arange(len(streams)), depth
            ).tolist()
            == expected
        )


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<p>a &amp;\n <b>b</b>c&nbsp;d<br>e<p>&#x41;&lt;p&gt;",
            ["a & bc d e", "A<p>"],
        ),
        (
            '<title>t</title><script>x="</p><p>y"</script><style>p{}</style><!-- <p>z --><p>text',
            ["text"],
        ),
        (
            '<div class="cookie-notice"><div>a</div>b</div><p id=adSlot>c<p>text<form><p>d</form>',
            ["text"],
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>title</h1>lead</header>text",
            ["title", "lead", "text"],
        ),
        (
            '<body class="menu"><div class="has-sidebar">text</div><ul><li><a href="/">link</a></ul>',
            ["text"],
        ),
        (
            '<p>text</p><section id="comments"><article>first!</article></section><p hidden>a',
            ["text"],
        ),
        ("</div></b><![odd]><p>text", ["text"]),
        (
            '<div class="content-sidebar"><main>1 < 2 &lt;</main>teaser</div>',
            ["1 < 2 <"],
        ),
        (
            '<div id="header">site</div><pre>x <span class="comment"># why</span></pre>',
            ["x # why"],
        ),
        ("&#xD800;&#" + "9" * 5000 + ";", ["\ufffd\ufffd"]),
        ("<p>text" + "<a " * 50_000, ["text"]),
        ("<p>text" + "<!--" * 50_000, ["text"]),
        ("<b>" * 50_000 + "text", ["text"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_html_parsing_matches_browser_behavior(markup, texts):
    assert [
        block.text
        for block in extract_visible_blocks(markup)
        if block.zone != FURNITURE
    ] == texts


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>{body}<h3>3 Comments</h3><p>first!<p>nice post", ["{body}"]),
        (
            "<p>{body}<div><h3>Kommentare (2)</h3><p>toll</div><p>postscript",
            ["{body}", "postscript"],
        ),
        (
            "<article>{body}</article><section><h2>Comments</h2><article>first!</article></section>",
            ["{body}"],
        ),
        (
            "<article>{body}<h2>Comments</h2><p>begin with #</article>",
            ["{body}", "Comments", "begin with #"],
        ),
        (
            "<p>{body}<h2>Comments</h2><p>begin with #",
            ["{body}", "Comments", "begin with #"],
        ),
        (
            "<h1>title</h1><h6>3 comments</h6><p>{body}",
            ["title", "3 comments", "{body}"],
        ),
    ],
)
def test_detects_comments_by_heading_except_possible_section_titles_and_bylines(
    markup, texts
):
    blocks = extract_visible_blocks(markup.format(body=prose(0)))
    assert [
        block.text.replace(prose(0), "{body}")
        for block in blocks
        if block.zone != FURNITURE
    ] == texts


def test_detects_template_by_repetition_without_semantic_markup(spark):
    articles = [f"The {prose(seed, 40)}" for seed in range(6)]
    assert extract_texts(spark, map(unmarked, articles)) == articles
    assert all(
        TOP in text
        for text in extract_texts(
            spark, map(unmarked, articles), host="host{}.example.org".format
        )
    )


def test_removes_site_wide_text_within_block_but_keeps_infrequent_quotation(spark):
    articles = [
        f"{prose(seed, 60)} {BOTTOM}" if seed < 3 else prose(seed, 60)
        for seed in range(8)
    ]
    assert (
        extract_texts(
            spark,
            [
                f"<p>{prose(1002, 9)}<article><p>{TOP} {text}</article>"
                for text in articles
            ],
        )
        == articles
    )


def test_preserves_text_of_duplicate_and_near_duplicate_pages(spark):
    articles = [prose(0), prose(0), prose(0) + " Updated.", *map(prose, range(1, 6))]
    assert extract_texts(spark, map(unmarked, articles)) == articles
    versions = [f"{prose(0)} {i}" for i in range(6)]
    assert (
        extract_texts(spark, map("<article>{}</article>".format, versions)) == versions
    )


def test_partitions_large_host_and_removes_its_template(spark):
    articles = [prose(seed, 30) for seed in range(300)]
    assert (
        extract_texts(spark, map(unmarked, articles), part_pages=50, cohort_chars=5000)
        == articles
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    single_host_df = pages(
        session,
        [(page_id, f"http://a.example.org/{page_id}", "") for page_id in range(300)],
    )
    partition_counts_df = (
        extract_main_text(single_host_df, TemplateSettings(part_pages=10))
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 100


def test_single_page_partitions_are_compared_with_entire_host(spark):
    articles = [prose(seed, 60) for seed in range(8)]
    assert (
        extract_texts(
            spark,
            [f"<article>{TOP} {text}</article>" for text in articles],
            cohort_chars=100,
        )
        == articles
    )


def test_removes_template_from_all_pages_when_host_is_mostly_duplicates(spark):
    articles = [*[prose(0, 60)] * 2000, *(prose(seed, 60) for seed in range(1, 6))]
    assert (
        extract_texts(spark, [f"<article>{TOP} {text}</article>" for text in articles])
        == articles
    )


def test_partitioning_host_does_not_change_results(spark):
    bodies = [
        *(
            f"<nav>{prose(500 + seed // 2, 12)}</nav>{unmarked(prose(seed, 40))}"
            for seed in range(30)
        ),
        *(
            f"<nav>{prose(510 + seed, 12)}</nav>{unmarked(prose(seed % 2, 40))}"
            for seed in range(30)
        ),
        *(unmarked(f"{prose(seed, 40)} {prose(600, 10)}") for seed in range(30, 35)),
        *["", "short"] * 6,
    ]
    rows = [
        (page_id, f"http://a.example.org/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    rows += [
        (seed, f"http://b.example.org/{seed}", prose(seed, 40)) for seed in range(10)
    ]
    unpartitioned_rows = extract_main_text(pages(spark, rows)).collect()
    assert_same_rows(
        extract_main_text(pages(spark, rows), TemplateSettings(part_pages=4)),
        unpartitioned_rows,
    )


def test_ngrams_rare_within_partition_use_host_wide_counts(spark):
    """Each teaser is repeated only in the middle of one article, and the notice just meets the frequency threshold."""
    teasers = [" ".join(prose(seed).split()[30:45]) for seed in range(200)]
    bodies = [
        (
            f"<p>{teasers[seed + 100]}<article>{prose(seed)}</article>"
            if seed < 60
            else f"<p>{prose(seed)} {TOP if seed >= 180 else BOTTOM if seed > 160 else ''} {prose(seed + 300, 20)}"
        )
        for seed in range(200)
    ]
    pages_df = pages(
        spark,
        [
            (page_id, f"http://a.example.org/{page_id}", body)
            for page_id, body in enumerate(bodies)
        ],
    )
    partitioned_rows = sorted(
        extract_main_text(pages_df, TemplateSettings(part_pages=50)).collect()
    )
    assert [row.n_template_words for row in partitioned_rows] == [15] * 60 + [
        0
    ] * 120 + [20] * 20
    assert_same_rows(extract_main_text(pages_df), partitioned_rows)


def test_partitioned_host_shuffle_size_is_below_text_size(spark, capsys):
    articles = [prose(seed, 600) for seed in range(300)]
    rows = [
        (page_id, f"http://a.example.org/{page_id}", unmarked(text))
        for page_id, text in enumerate(articles)
    ]
    result_df = extract_main_text(pages(spark, rows), TemplateSettings(part_pages=100))
    assert [row.text for row in sorted(result_df.collect())] == articles
    result_df.explain("formatted")
    # Deduplicate because the plan lists a shuffle once for each operator that reads it.
    shuffle_sizes = set(
        re.findall(
            r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w)", capsys.readouterr().out
        )
    )
    assert (
        0
        < sum(float(size) * 1024 ** "BKM".index(unit) for size, unit in shuffle_sizes)
        < sum(map(len, articles))
    )


def test_extracts_text_from_edge_case_pages(spark, awkward_rows):
    urls = [None, "no scheme", "http://a.example.org/"]
    rows = [
        (page_id, url, text and html.escape(text))
        for page_id, text in awkward_rows
        for url in urls
    ]
    expected_texts = {
        row: " ".join(html.unescape(row[2] or "").split()) for row in rows
    }
    result_df = extract_main_text(
        with_clashing_columns(pages(spark, rows)).withColumn("text", lit(1))
    )
    assert_same_rows(
        result_df,
        [(*row[:2], expected_texts[row], len(expected_texts[row]), 0) for row in rows],
    )


def test_extracts_articles_from_sample(spark, sample_dir):
    def extract_article_text(page_html: str) -> str:
        paragraphs = re.search("<article>(.*)</article>", page_html, re.DOTALL)[
            1
        ].split("<p>")
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", paragraph)).split())
                    for paragraph in paragraphs
                ),
            )
        )

    expected = [
        (page.page_id, extract_article_text(page.html))
        for page in read_input(spark, sample_dir, "pages").collect()
    ]
    extracted_pages = page_main_text(spark, sample_dir).collect()
    assert_same_rows([(page.page_id, page.text) for page in extracted_pages], expected)
    largest_host = mode(page.url.split("/")[2] for page in extracted_pages)
    assert (
        median(
            page.n_template_words
            for page in extracted_pages
            if f"/{largest_host}/" in page.url
        )
        > 0
    )
