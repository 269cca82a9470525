"""The pages in this module are synthetic test data."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadloom.cluster import BROADCAST_LIMIT_KEY
from broadloom.llm.dom import Page, TreeMatcher
from broadloom.llm.wrappers import extract_main_text, extract_article_text
from tests.llm.support import collect_sorted, generate_text, make_df_with_conflicts

LAYOUTS = {
    "marked": """<title>{title}</title><script>x="</p>"</script><header><h1>Site</h1></header><nav>{noise}</nav>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad-box">{noise}</div></article>
        <section id=comments><article><p>{noise} {noise}</article></section></main><footer>{noise}</footer>""",
    "bare": """<div><a href=/>Home</a> <a href=/x>{noise}</a></div>{optional}<div><h1>{title}</h1>{body}
        <p>Sign up for our letter.</p><div>{rotating}</div></div><div>{legal}</div>""",
    "table": "<table><tr><td>{legal}<tr><td><a href=/>{noise}</a><td><h2>{title}</h2>{body}<td>{rotating}</table>",
    "framed": """<form><div class='page sidebar-left'><h1>{title}</h1><div>{body}</div>
        <aside>{noise}</aside></div></form>""",
}


def make_pages(spark, urls, html_docs):
    columns = {
        "url": pa.array(urls, pa.string()),
        "html": pa.array(html_docs, pa.string()),
    }
    return make_df_with_conflicts(
        spark,
        {
            "page_id": pa.array(range(len(urls)), pa.int64()),
            **columns,
            "text": columns["url"],
        },
    )


def page(layout: str, article_seed: int, boilerplate_seed: int) -> tuple[str, str]:
    lines = [
        generate_text(article_seed, 4),
        *(
            generate_text(1000 * line + article_seed, 25)
            for line in range(1, 3 + article_seed % 3)
        ),
    ]
    markup = LAYOUTS[layout].format(
        title=lines[0],
        body="".join(f"<p>{line}</p>" for line in lines[1:]),
        noise=generate_text(500 + boilerplate_seed, 40),
        optional="<div><ul><li>Sale today</ul></div>" * (boilerplate_seed % 3 == 0),
        rotating=generate_text(600 + boilerplate_seed % 2, 12),
        legal=generate_text(700, 300),
    )
    return markup, "\n".join(lines)


def test_simple_tree_matching_preserves_order_and_depth():
    def make_tree(label, *children):
        return label, children

    left = make_tree(
        "r",
        make_tree("a", make_tree("x"), make_tree("y")),
        make_tree("b"),
        make_tree("a", make_tree("z")),
    )
    right = make_tree(
        "r",
        make_tree("b"),
        make_tree("a", make_tree("y"), make_tree("x"), make_tree("z")),
    )
    matcher = TreeMatcher()
    assert (
        matcher.size(left, left),
        matcher.size(left, right),
        matcher.size(left, make_tree("s")),
    ) == (7, 4, 0)
    left_slots = matcher.slots(left, left)
    right_slots = matcher.slots(right, left)
    assert [
        left_slots.index(slot) if slot in left_slots else None for slot in right_slots
    ] == [0, 4, 5, None, None, 6]


@cache
def most_pairs(ones: tuple, others: tuple) -> int:
    if not ones or not others:
        return 0
    (label, children), (other_label, other_children) = ones[0], others[0]
    n_matched = (label == other_label) * (1 + most_pairs(children, other_children))
    return max(
        most_pairs(ones[1:], others),
        most_pairs(ones, others[1:]),
        n_matched + most_pairs(ones[1:], others[1:]),
    )


SIBLING_TREES = st.recursive(
    st.just(()),
    lambda children: st.lists(st.tuples(st.sampled_from("abcd"), children)).map(tuple),
)


@given(SIBLING_TREES, SIBLING_TREES, SIBLING_TREES)
@settings(deadline=None, max_examples=200)
def test_tree_matching_agrees_with_brute_force(shared_siblings, ones, others):
    left, right = (
        ("r", shared_siblings + middle + shared_siblings) for middle in (ones, others)
    )
    matcher = TreeMatcher()
    shared_slots = set(matcher.slots(left, right)) & set(matcher.slots(right, right))
    assert (
        matcher.size(left, right) == len(shared_slots) == most_pairs((left,), (right,))
    )


def test_aligns_pages_with_many_named_sections():
    def make_sections(prefix):
        return tuple((f"h2.{prefix}{n}", ()) for n in range(20_000))

    left, right = (
        (
            "r",
            (
                *make_sections("both"),
                *make_sections(prefix),
                ("p", ()),
                *make_sections(prefix),
            ),
        )
        for prefix in "xy"
    )
    assert TreeMatcher().size(left, right) == 20_002


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a &amp;\n <b>b</b>c&#33;<br>d &lt;p&gt; 1 < 2<!-- <p>no -->",
            "a & bc!\nd <p> 1 < 2",
        ),
        (
            "<P title='a>b'>x<span hidden>no<span>no</span>no</span>y<button>no</button><STYLE>p{}</style>",
            "xy",
        ),
        (
            "<article><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table></article>",
            "a\nb\nc\nd\ne",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("</p></div>plain <script>open", "plain"),
        (
            "<div><div>a</div><div>the longest paragraph</div><div>c</div></div>",
            "a\nthe longest paragraph\nc",
        ),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(7),
)
def test_malformed_and_edge_case_html(markup, text):
    assert extract_article_text(Page(markup), set(), set()) == text


@pytest.mark.parametrize("limit", [0, 1 << 26])
def test_removes_boilerplate_and_preserves_articles(spark, setting, limit):
    cases = [
        (f"https://{layout}.example.org/{n}", *page(layout, n, n))
        for layout in LAYOUTS
        for n in range(8)
    ]
    # When every page has the same article, its paragraphs are indistinguishable from the trailing boilerplate.
    duplicates = (page("bare", 1, n // 2) for n in range(12))
    cases += [
        ("http://copies.example.org/", markup, f"{text}\nSign up for our letter.")
        for markup, text in duplicates
    ]
    long_text = generate_text(9, 100_000)
    cases += [
        (None, *page("marked", 1, 1)),
        ("no address", f"<p>{long_text}", long_text),
        ("http://x.example/", None, ""),
        ("", "", ""),
    ]
    cases += [("http://deep.example/", "<div>" * 500 + "deep", "deep")] * 2
    urls, html_docs, texts = zip(*cases)
    with setting(BROADCAST_LIMIT_KEY, limit):
        rows = collect_sorted(
            extract_main_text(make_pages(spark, urls, html_docs)), "page_id"
        )
    for row, url, text in zip(rows, urls, texts, strict=True):
        assert (row.url, row.text, row.n_chars) == (url, text, len(text))


@pytest.mark.parametrize("by_slot", [False, True])
def test_removes_boilerplate_from_small_section_of_large_host(
    spark, monkeypatch, by_slot
):
    if by_slot:
        monkeypatch.setattr("broadloom.llm.wrappers.INLINE_RULES", 1)
    section_template = """<article><h1>{}</h1><p>{}</p><p>{}</p><p>Prices may change.</p>
        <div class="terms">Offer {} ends soon.</div></article>"""
    cases = [page("marked", n, n) for n in range(1000)]
    for n in range(6):
        lines = [generate_text(9000 + 3 * n + line, 25) for line in range(3)]
        cases.append((section_template.format(*lines, n % 2), "\n".join(lines)))
    html_docs, texts = zip(*cases, cases[-1])
    rows = collect_sorted(
        extract_main_text(
            make_pages(spark, ["https://large.example/"] * len(texts), html_docs)
        ),
        "page_id",
    )
    for row, text in zip(rows, texts, strict=True):
        assert row.text == text


def test_empty_table(spark):
    assert extract_main_text(make_pages(spark, [], [])).collect() == []
