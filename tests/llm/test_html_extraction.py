"""Tests for main text extraction, using synthetic pages with known content."""

import html
import random
import re

import pytest
from pyspark.sql.functions import regexp_replace

from orrery.llm.html_extraction import (
    FeatureWeights,
    find_max_subarray,
    extract_main_text,
    learn_weights,
    main_text,
    page_main_texts,
)
from tests.llm.support import make_df, in_order, prose
from tests.support import values

_PAGE_SCHEMA = "page_id bigint, url string, html string"

_BLOCKS = ["A title", prose(1, 40), "Short.", prose(2, 60)]
_BODY = "<h1>{}</h1><p>{}<p>{}</p>\n<p>{}</p>".format(*_BLOCKS)
_MENU = "<ul>" + "<li><a href='/a>b'>Menu entry</a>" * 6 + "</ul>"
_COMMENT_HTML = f"<p>{prose(3, 300)}</p>"


def test_max_subarray_matches_brute_force():
    rng = random.Random(1)
    for size in range(60):
        scores = [rng.randint(-5, 4) for _ in range(size)]
        max_sum = max(
            sum(scores[low:high]) for high in range(size + 1) for low in range(high + 1)
        )
        assert sum(scores[find_max_subarray(scores)]) == max_sum
    assert find_max_subarray([2, -9, 2]) == slice(0, 1)


@pytest.mark.parametrize(
    "page",
    [
        f"<title>Site</title><nav>{_MENU}</nav><article>{_BODY}</article><footer>{_COMMENT_HTML}",
        f"<header><h1>Site</h1></header><main>{_BODY}<div id=comments>{_COMMENT_HTML}</div></main>",
        f"<div>{_MENU}</div><div><div class=c3ad9f>{_BODY}</div></div><div>{_MENU}</div>© Site",
        f"<body class='has-sidebar'><form><div>{_BODY}</div><div class=sideBar-widget>{_COMMENT_HTML[:90]}",
        f"<article><h2><a>Teaser</a></h2></article><article>{_BODY}</article><div>{_COMMENT_HTML}</div>",
        f"<article>{_BODY}<section class=comment-list><article>{_COMMENT_HTML}</article></section>",
        f"<p class='cookie-notice'>We use cookies<div hidden>{_COMMENT_HTML}</div><ARTICLE>{_BODY}",
        "<article><header><h1>{}</h1>By someone</header><p>{}<div class='ad'><b>Buy</div>"
        "<script>let end = '</p></article>'</script><!-- <p>old --><p>{}<form>Sign up<input></form>"
        "<style>p {{}}</style><aside>More</aside>{}</article>".format(*_BLOCKS),
    ],
    ids=range(8),
)
def test_extracts_article_across_layouts(page):
    assert main_text(page, FeatureWeights()) == "\n\n".join(_BLOCKS)


@pytest.mark.parametrize(
    "layout",
    [
        "<main><h1>{}</h1><p>{}</p><article><p>{}</p></article>"
        + f"<div>{_COMMENT_HTML}</div></main>",
        "<main><header><h1>{}</h1>By someone</header><p>{}</p><article><p>{}</p></article></main>",
        "<article><h1>{}</h1><p>{}</p></article><article><p>{}</p></article>",
        "<article><h2>{}</h2><p>{}</p></article><article><p>{}</p></article>"
        f"<article><h2><a>Teaser</a></h2><p>{prose(4, 30)}</p></article>",
        f"<article><h1>Teaser</h1></article>{_MENU}"
        + "<main><h1>{}</h1><p>{}<p>{}</main>",
        f"<article><h1>Teaser</h1></article>{_MENU}"
        + "<div><h1>{}</h1><p>{}<p>{}</div>",
    ],
    ids=range(6),
)
def test_extracts_full_content_not_contained_in_single_article_element(layout):
    blocks = ["A title", prose(1, 40), prose(2, 400)]
    assert main_text(layout.format(*blocks), FeatureWeights()) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "layout",
    [
        "<article class='post comments-open'><h2>{}</h2><p>{}<p>{}</article>",
        "<h1>{}</h1><div class='content-sidebar-wrap'><p>{}<p>{}</div>",
        "<article><h1>{}</h1><p>{}<section id='related-work'><p>{}</section></article>",
        "<article><h1>{}</h1><section id='social-impact'>{}</section><div id='binary-search'>{}",
        "<article><h1>{}</h1><p>{}<pre><span class='hljs-comment'>{}</span></pre></article>",
        "<article><h1>{}</h1><p>{}<p>{}" + "<li><a href=x>Another fine story</a>" * 20,
    ],
    ids=range(6),
)
def test_keeps_partial_boilerplate_name_matches_and_drops_link_lists(layout):
    blocks = ["The headline of a made-up story", prose(1, 40), prose(2, 30)]
    assert main_text(layout.format(*blocks), FeatureWeights()) == "\n\n".join(blocks)


def test_learned_weights_also_apply_to_pages_with_semantic_tags():
    page = f"<article><p>{prose(1, 40)}</p><div>Filed under news</div></article>"
    counts = {(kind, "unmarked", "bare"): (0, 10**6) for kind in ("word", "container")}
    assert (
        main_text(page, FeatureWeights(counts))
        == prose(1, 40)
        != main_text(page, FeatureWeights())
    )


def test_decodes_entities_once_and_merges_inline_text():
    page = "<article><p> x &lt;b&gt; &amp;amp;\n\t&#233;<b>t</b>é <i>a</i> < b<br>c<li><a>d</a>"
    assert main_text(page, FeatureWeights()) == "x <b> &amp; été a < b c\n\nd"


def test_decodes_numeric_entities_of_any_length():
    page = f"<p>a &#{'0' * 5000}66; &#{'9' * 5000}; &#{'0' * 5000}; &#233;"
    assert main_text(page, FeatureWeights()) == "a B \ufffd \ufffd é"


@pytest.mark.parametrize("heading", ["Comments", " 2 Responses\n", "Kommentare (2)"])
@pytest.mark.parametrize(
    "thread",
    [f"<div>{_COMMENT_HTML}</div>" * 2, f"<ol><li>{_COMMENT_HTML}</ol>"],
    ids="ab",
)
def test_detects_comments_by_heading_without_semantic_tags(heading, thread):
    page = f"<div><div>{_BODY}</div><h3>{heading}</h3>\n{thread}</div>"
    assert main_text(page, FeatureWeights()) == "\n\n".join(_BLOCKS)


def test_keeps_content_section_titled_comments():
    page = (
        f"<div>{_BODY}<h2>Comments</h2><p>{prose(7)}</p><ul><li>{prose(8)}</ul></div>"
    )
    assert main_text(page, FeatureWeights()) == "\n\n".join(
        [*_BLOCKS, "Comments", prose(7), prose(8)]
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "</b>", "<a x='", "<!--", "<script>", "<p><b>", "<a "]
)
def test_parses_long_malformed_html_in_linear_time(unit):
    assert main_text(unit * 20_000, FeatureWeights()) == ""


def test_training_labels_change_extracted_text(spark):
    def make_page(seed: int) -> tuple[str, str]:
        return f"<div>{prose(-seed, 25)}</div><p>{prose(seed, 60)}</p>", prose(seed, 60)

    rows = [*map(make_page, range(1, 60)), (None, ""), ("x", None)]
    pages = make_df(spark, rows, "html string, main string")
    weights, (held_out, expected) = learn_weights(
        pages, "main", training_pages=40
    ), make_page(99)
    assert (
        main_text(held_out, weights)
        == expected
        != main_text(held_out, FeatureWeights())
    )
    assert all(
        (weights[feature] > 0) == (feature[0] == "word") for feature in weights.counts
    )
    assert weights.counts["word", "unmarked", "prose"][0] <= 40 * 60


def test_returns_text_for_every_edge_case_row(spark):
    paragraphs = [prose(seed, 50) for seed in range(2000)]
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", f"<nav>{_MENU}</nav><footer>Site</footer>", ""),
        *[(3, "u", "plain 🪐", "plain 🪐")] * 2,
        (4, "u", "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    pages = make_df(spark, [case[:3] for case in cases], _PAGE_SCHEMA)
    expected = in_order(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert values(extract_main_text(pages, learn_weights(pages))) == expected
    assert (
        extract_main_text(pages.limit(0), learn_weights(pages.limit(0))).collect() == []
    )


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(page: str) -> str:
        inner = re.sub(
            "</?b>|<br>", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner)
        )
        return "\n\n".join(filter(None, blocks))

    pages = values(spark.read.parquet(f"{sample}/pages.parquet"), "page_id", "html")
    expected = [(page_id, extract_article(page)) for page_id, page in pages]
    assert values(page_main_texts(spark, sample), "page_id", "text") == expected


def test_learned_weights_generalize_to_pages_without_semantic_tags(spark, sample):
    weights = learn_weights(spark.read.parquet(f"{sample}/pages.parquet"))
    for tag in ("p", "div"):
        content = "".join(f"<{tag}>{block}</{tag}>" for block in _BLOCKS[1:])
        page = f"{_MENU}<div>{prose(5, 12)}</div><div>{content}</div><div>{prose(6, 12)}</div>"
        assert main_text(page, weights) == "\n\n".join(_BLOCKS[1:])


def test_max_subarray_finds_articles_with_semantic_tags_removed(spark, sample):
    pages = spark.read.parquet(f"{sample}/pages.parquet")
    weights = learn_weights(pages)
    non_semantic_html = regexp_replace("html", "<(/?)(article|main)>", "<$1div>")
    texts = values(
        extract_main_text(pages.withColumn("html", non_semantic_html), weights)
    )
    assert not weights.heed_marks
    assert texts == values(extract_main_text(pages, FeatureWeights()))


def test_learns_css_class_weights_from_semantic_tags_on_other_pages(spark):
    def make_page(seed: int, tag: str) -> str:
        article = (
            f"<{tag}><div class='story-{seed}'><p>{prose(seed, 80)}</p></div></{tag}>"
        )
        return f"{article}<div class=readerVoices><p>{prose(-seed, 200)}</p></div>"

    pages = make_df(
        spark, [(make_page(seed, "article"),) for seed in range(1, 40)], "html string"
    )
    weights = learn_weights(pages)
    assert main_text(make_page(99, "div"), weights) == prose(99, 80)
    assert main_text(make_page(99, "article"), weights) == prose(99, 80)
    assert prose(-99, 200) in main_text(make_page(99, "div"), FeatureWeights())
