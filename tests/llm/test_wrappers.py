"""Test main-text extraction from HTML. All pages and sites are synthetic."""

import html
import json
import random
import re

import pytest

from reachledger.llm import queries, tree_matching, wrappers
from tests.llm.support import add_conflicting_columns, random_words, table
from tests.support import values

PAGES = "page_id long, url string, html string"

SINGLE_PAGES = {
    None: "",
    "": "",
    "bare\n text": "bare text",
    "<p>a&nbsp;&amp;lt; b&#233; 1 < 2<br>c<p><b>d</b>e<h2>f</h2>": "a &lt; bé 1 < 2 c\n\nde\n\nf",
    "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- <p>c --><P title='a>b'>kept": "kept",
    "<header><h1>site</h1></header><nav>m</nav><article><header><h1>t</h1></header><p>a <span class=ad>buy</span>b"
    "<ul><li>x<li>y</ul><form><p>f</form><div id=comments><article><p>me too</article></div></article>"
    "<aside>s</aside><div>stray stray stray stray</div><footer>f</footer>": "t\n\na b\n\nx\n\ny",
    "<form><div class='has-sidebar'><h1>t</h1><div><p>long body text</div></div></form>": "t\n\nlong body text",
    "<main><section><p>long long long part</section><section><p>end</section></main>": "long long long part\n\nend",
    "<table><tr><td><a href=/>home</a><td><p>the story<p hidden>no</table>": "the story",
    "<div>" * 5000 + "deep": "deep",
    "<p>cut <a href='": "cut",
    "<article>" + "<p>w" * 50_000: "\n\n".join("w" * 50_000),
}


def run_extraction(pages_df):
    return wrappers.extract_main_text(pages_df, wrappers.induce_wrappers(pages_df))


def test_extracts_text_from_pages_without_a_wrapper(spark):
    rows = [
        (page_id, f"//host{page_id}" if page_id % 2 else None, page)
        for page_id, page in enumerate(SINGLE_PAGES)
    ]
    pages_df = add_conflicting_columns(
        table(spark, PAGES, [*rows, rows[2], (None, "", "x")]),
        "host",
        "template",
        "text",
        "content",
    )
    expected = [*enumerate(SINGLE_PAGES.values()), (2, "bare text"), (None, "x")]
    assert values(run_extraction(pages_df), "page_id", "text") == expected


@pytest.mark.parametrize("plan", ["spark", "without_broadcasts"])
def test_learns_template_without_semantic_markup(request, spark, plan):
    request.getfixturevalue(plan)
    rng, rows, articles = random.Random(0), [], []
    boilerplate = "These terms are far longer than any article here. " * 40
    for page_id in range(12):
        title, *paragraphs = (
            " ".join(random_words(rng, 9)) for _ in range(rng.randrange(3, 7))
        )
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        banner = "<div class=z>Sale!</div>" * (page_id % 3 == 0)
        page = f"""{banner}<div class=a>Gazette</div>
            <div class="b{page_id}"><h2>{title}</h2>{body}<p>Tell a friend.</div>
            <div class=c>{page_id} visits</div><div class=d><p>{boilerplate}</div>"""
        rows.append(
            (
                page_id,
                f"https://{'NEWS' if page_id % 2 else 'news'}.example:80/{page_id}",
                page,
            )
        )
        articles.append("\n\n".join([title, *paragraphs]))
    duplicates = [(12 + i, "https://news.example/copy", rows[0][2]) for i in range(100)]
    result_df = run_extraction(
        table(
            spark,
            PAGES,
            [*rows, *duplicates, (112, "https://other.example/", rows[0][2])],
        )
    )
    assert values(result_df.orderBy("page_id"), "text") == [
        *articles,
        *[articles[0]] * 100,
        boilerplate.strip(),
    ]


def test_preserves_article_revisions_and_removes_boilerplate_and_teasers(spark):
    story, *unique_texts = (
        " ".join(random_words(random.Random(seed), 60)) for seed in range(6)
    )
    sites = {
        "revised": (
            "<article><p>{story}<p>Update {number}</article>",
            "{story}\n\nUpdate {number}",
        ),
        "recrawled": (
            "<div>{number} visits</div><article><h1>Title</h1><p>{story}</article>",
            "Title\n\n{story}",
        ),
        "signed": ("<article><p>{own}<p>Tell a friend.</article>", "{own}"),
        "pinned": (
            "<article><p>{story}</article><div class=post><p>{own}</div>",
            "{own}",
        ),
    }
    cases = [
        (
            f"//{host}/{i}",
            *(
                template.format(story=story, own=unique_text, number=i)
                for template in templates
            ),
        )
        for host, templates in sites.items()
        for i, unique_text in enumerate(unique_texts)
    ]
    result_df = run_extraction(
        table(
            spark,
            PAGES,
            [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)],
        )
    )
    assert dict(values(result_df, "url", "text")) == {
        url: text for url, _, text in cases
    }


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(table(spark, PAGES, [])).collect() == []


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    expected = {}
    for page_id, url, source in values(
        queries.read_corpus_table(spark, sample_dir, "pages")
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected[page_id] = (url, text, len(text))
    assert {
        row[0]: row[1:] for row in values(queries.page_texts(spark, sample_dir))
    } == expected


def test_tree_matching_size_equals_brute_force_maximum():
    rng = random.Random(1)

    def random_layout(depth):
        return [
            rng.choice("aab"),
            [random_layout(depth - 1) for _ in range(rng.randrange(4) if depth else 0)],
        ]

    def max_match_size(left, right):
        if not left or not right:
            return 0
        (left_label, left_children), (right_label, right_children) = left[0], right[0]
        subtree_matches = (
            1 + max_match_size(left_children, right_children)
            if left_label == right_label
            else 0
        )
        return max(
            max_match_size(left[1:], right),
            max_match_size(left, right[1:]),
            subtree_matches + max_match_size(left[1:], right[1:]),
        )

    for _ in range(200):
        layouts = random_layout(3), random_layout(3)
        left, right = (tree_matching.tree_of(json.dumps(layout)) for layout in layouts)
        matches = dict(sorted(tree_matching.match_trees(left, right).items()))
        assert len(matches) == max_match_size([layouts[0]], [layouts[1]])
        assert list(matches.values()) == sorted(set(matches.values()))
        assert all(
            matches.get(left.parents[a], -1) == right.parents[b]
            for a, b in matches.items()
        )
