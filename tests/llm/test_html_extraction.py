"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import random
import re

from grantlake.llm import queries
from grantlake.llm.html_extraction import (
    extract_main_text,
    extract_page_outlines,
    build_site_style_tree,
)
from grantlake.llm.page_outline import outline
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_site_pages(spark, pages, host="news.example"):
    rows = [(n, f"https://{host.format(n)}/{n}", page) for n, page in enumerate(pages)]
    return make_df(spark, PAGES_SCHEMA, rows)


def extract_texts(pages_df):
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text"
        )
    ]


def unlabelled_page(n):
    """Build a page with no semantic markup to identify the article."""
    return (
        f"<div>Welcome to our site</div><div><p>{generate_text(n, 20)}<p>The end."
        f"<div class=k>Try our other stories</div></div><div class=z>{generate_text(n % 2, 200)}</div>"
    )


def test_extracts_articles_from_sample_pages(spark, data_root):
    def extract_article(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    data_dir = str(data_root / "sf0.01")
    pages = collect_sorted_rows(queries.read_corpus_table(spark, data_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, data_dir)) == expected


def test_removes_site_template_using_entropy_alone(spark):
    pages = [unlabelled_page(n) for n in range(2, 10)]
    assert extract_texts(make_site_pages(spark, pages)) == [
        f"{generate_text(n, 20)}\nThe end." for n in range(2, 10)
    ]
    assert all(
        "Welcome" in text
        for text in extract_texts(make_site_pages(spark, pages, host="site{}.example"))
    )


def test_importance_is_zero_for_constant_nodes_and_one_for_page_specific_nodes(spark):
    pages = [
        "<div id=a><p>same</div><div id=b>"
        + "".join(f"<p>{n} {i}" for i in range(n))
        + "</div>"
        for n in range(1, 5)
    ]
    tree_df = build_site_style_tree(
        extract_page_outlines(make_site_pages(spark, pages))
    )
    assert collect_sorted_rows(tree_df.drop("node", "is_outlying")) == [
        (4, 0.0, 0.0, 0.0),
        (4, 1.0, 1.0, 1.0),
    ]


def test_heavily_duplicated_article_is_not_treated_as_template(spark):
    seeds = [2] * 40 + list(range(3, 9))
    actual = extract_texts(make_site_pages(spark, map(unlabelled_page, seeds)))
    assert actual == [f"{generate_text(n, 20)}\nThe end." for n in seeds]


def test_removes_boilerplate_repeated_in_nearly_all_site_articles(spark):
    notice = "Our offices are closed on public holidays."
    templates = [
        "<article><h1>#{0}</h1><p>{1}<p>{2}</article>",
        "<main><p>{2}<h1>#{0}</h1><div class=text><p>{1}</div></main>",
    ]
    pages = [
        templates[n % 2].format(n, generate_text(n, 30), notice * (n > 1))
        for n in range(1, 12)
    ]
    assert extract_texts(make_site_pages(spark, pages)) == [
        f"#{n}\n{generate_text(n, 30)}" for n in range(1, 12)
    ]


def test_duplicates_and_quotations_are_not_treated_as_boilerplate(spark):
    articles_by_host = {
        "near-copies": [
            [generate_text(1, 40), generate_text(2, 10), f"Read {n} times"]
            for n in range(12)
        ],
        "copies": [
            [generate_text(n, 40 * n), f"By writer {n}"] for n in [1] * 30 + [20, 21]
        ],
        "quotations": [[generate_text(n, 40), f"Saying {n % 2}"] for n in range(12)],
    }
    articles = [
        (host, blocks) for host, texts in articles_by_host.items() for blocks in texts
    ]
    rows = [
        (
            n,
            f"//{host}",
            f"<nav>Page {n}</nav><article><p>{'<p>'.join(blocks)}</article>",
        )
        for n, (host, blocks) in enumerate(articles)
    ]
    assert extract_texts(make_df(spark, PAGES_SCHEMA, rows)) == [
        "\n".join(blocks) for _, blocks in articles
    ]


def test_site_statistics_distinguish_unlabelled_comments_from_short_article(spark):
    def make_page(n, num_words):
        comments = "".join(
            f"<div class=c><p>{generate_text(n * 9 + i, 30)}</div>" for i in range(3)
        )
        return f"<div class=a><h1>#{n}</h1><p>{generate_text(n, num_words)}</div><div class=b>{comments}</div>"

    word_counts = dict(enumerate([200, 60, 300, 3, 150], 1))
    actual = extract_texts(
        make_site_pages(spark, [make_page(*item) for item in word_counts.items()])
    )
    assert actual == [
        f"#{n}\n{generate_text(n, num_words)}" for n, num_words in word_counts.items()
    ]


def test_uses_markup_heuristics_for_single_page_sites(spark):
    body = "<h1>Title</h1><p>One &amp;\n <a href=x>two</a>&#33;<ul><li>a<li>b</ul><p>Last<br>words"
    noise = (
        "<div class='cookie-notice'>Accept</div><aside><p>Side</aside><form><p>Name<input></form>"
        "<script>x = '</p>'</script><!-- note --><p hidden>Unseen<div id=topAd>Buy</div>"
    )
    comments = (
        f"<section id=comments><article><p>{generate_text(1, 99)}</article></section>"
    )
    menu = "<header><h1>Logo</h1></header><ul><li><a href=1>Home</a><li><a href=2>News</a></ul>"
    pages = [
        f"<title>T</title>{menu}{noise}<article>{body}</article>{comments}<footer>End",
        f"{menu}<main><article>{body}{noise}{comments}</article><div>More</div></main>",
        f"{menu}<div class=with-sidebar><div class=x>{body}</div><div class=sidebar>S</div></div>",
        f"<form><div>{body}</div></form>",
        f"{menu}<div class=post><header>{body.replace('</h1>', '</h1></header>')}</div>",
        f"{menu}{noise}{body}{comments}",
        f"{menu}<div class=x>{body}</div>{noise}{comments}",
    ]
    actual = extract_texts(make_site_pages(spark, pages, host="site{}.example"))
    assert actual == ["Title\nOne & two!\na\nb\nLast\nwords"] * len(pages)


def test_keeps_article_body_outside_headline_container(spark):
    page = f"<div class=top><h1>Title</h1><p>Lead</div><div class=rest><p>{generate_text(1, 50)}</div>"
    assert extract_texts(make_site_pages(spark, [page])) == [
        f"Title\nLead\n{generate_text(1, 50)}"
    ]


def test_parses_arbitrary_malformed_html():
    rng = random.Random(0)
    fragments = "<p> </p> <div> </div> <li> </b> <b> <svg> </svg> <td> <tr> <![x <!-- < &#x0; a".split()
    for _ in range(2000):
        page = outline("host", "".join(rng.choices(fragments, k=20)))
        assert all(0 <= branch < len(page["branches"]) for branch, _ in page["blocks"])


def test_unterminated_markup_produces_no_text():
    for unterminated in ("<a " * 50_000, "<!--" * 50_000, '<a href="cut'):
        assert outline("host", f"<p>1 < 2 &amp; 3{unterminated}")["blocks"] == [
            (0, "1 < 2 & 3")
        ]
    assert outline("host", "<p>R&D")["blocks"] == [(0, "R&D")]


def test_parsing_resumes_after_comment_terminators_accepted_by_browsers():
    for comment in (
        "<!-->",
        "<!--->",
        "<!-- ad --!>",
        "<!---->",
        "<!--!> a\n-> b --->",
    ):
        for suffix in ("", "<!-- later -->"):
            page = f"<p>Before{comment}<article><p>After</article>{suffix}"
            assert outline("host", page)["blocks"] == [(0, "Before"), (1, "After")]


def test_handles_edge_cases(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "plain text"),
        *[(4, "//a", "<p>x")] * 2,
    ]
    rows += [
        (5, None, "<div>" * 5000 + long_text),
        (6, "//b", "<div class=x>y</div>" * 5000),
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    assert extract_texts(pages_df) == [
        "plain text",
        "",
        "",
        "x",
        "x",
        long_text,
        "\n".join("y" * 5000),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
