import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayhouse.llm import queries
from assayhouse.llm.common import joins
from assayhouse.llm.html import extract_main_text, learn_wrappers
from assayhouse.llm.html.extraction import extract_page_text
from assayhouse.llm.html.markup import parse_page
from assayhouse.llm.html.wrappers import Term, align
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import bag, make_df, read_input_rows, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def induce_wrapper(*pages):
    return reduce(align, (parse_page(page)[0] for page in pages))


def make_non_semantic_page(seed):
    """Return a synthetic page with no semantic tags or class names, and its article text."""
    rng = random.Random(seed)
    title = generate_text(rng, 5)
    paragraphs = [generate_text(rng, 40) for _ in range(rng.randint(1, 6))]
    links = "".join(
        f'<li><a href="/{i}">{generate_text(rng, 3)}</a>'
        for i in range(rng.randint(2, 6))
    )
    comment_indices = range(rng.randint(0, 20))
    comments = "".join(
        f'<div class="r"><b>{generate_text(rng, 1)}</b><p>{generate_text(rng, 30)}</div>'
        for _ in comment_indices
    )
    ad = f'<div class="o">{generate_text(rng, 20)}</div>' * (seed % 2)
    page = (
        f'<div class="w"><ul>{links}</ul>{ad}<div class="c"><div class="m{1000 + seed}"><h2>{title}</h2>'
        f'{"".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)}<div class="s">Tell your friends about us</div>'
        f'<ul>{links}</ul></div><div class="k">{comments}</div></div><div class="f">{"Small print. " * 200}</div></div>'
    )
    return page, " ".join([title, *paragraphs])


def test_alignment_generalizes_mismatches_to_fields_optionals_and_repeats():
    wrapper = induce_wrapper(
        "<h1>Books</h1><h2>Ann</h2><dl><dt>A<dd>1<dt>B<dd>2</dl>",
        "<h1>Books</h1><h2>Bo</h2><p>New<dl><dt>C<dd>3</dl>",
    )
    assert wrapper.expression() == (
        "<body><h1>#constant</><h2>#text</>(<p>#constant</>)?<dl>(<dt>#text</><dd>#text</>)+</></>"
    )
    assert Term.from_json(wrapper.to_json()).expression() == wrapper.expression()


html_trees = st.recursive(
    st.just("<p>x</p>"),
    lambda subtrees: st.tuples(
        st.sampled_from(["div", "section", "figure"]),
        st.lists(subtrees, min_size=1, max_size=7),
    ).map(lambda node: f"<{node[0]}>{''.join(node[1])}</{node[0]}>"),
    max_leaves=12,
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(html_trees, max_size=6).map("".join), min_size=1, max_size=3))
def test_wrapper_regex_matches_training_pages(pages):
    wrapper = induce_wrapper(*pages)
    for page in pages:
        tokens = re.sub(r"</\w+>", "</>", page).replace(">x<", ">#text<")
        assert re.fullmatch(wrapper.expression(constants=False), f"<body>{tokens}</>")
    assert sum(len(term.blocks) for term in wrapper.walk()) == sum(
        page.count(">x<") for page in pages
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        ("", ""),
        ("just  text &amp; 1 < 2", "just text & 1 < 2"),
        (
            "<p>un<b>bro</b>ken<br>line<P>next\n&#x41;&#66;&nbsp;&lt;p&gt;",
            "unbroken line next AB <p>",
        ),
        (
            '<title>t</title><script>a="</p>"</script><!-- <p>c --><p title="a>b">text<style>p{}</style>',
            "text",
        ),
        (
            "<nav>menu</nav><div class='ad'>buy</div><article></article><footer>bye</footer>",
            "",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Text</article>",
            "Title Text",
        ),
        (
            "<article><p>a<aside>b</aside><div id=userComments>c</div><form>d</form><p hidden>e<p>f</article>",
            "a f",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>Text</div><div role=banner>x</div></form>",
            "Title Text",
        ),
        (
            "<main><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e<tr><td>f</table></main><div>lengthy</div>",
            "a b c d e f",
        ),
        (
            "<div><section><p>first part</section><section><p>second part</section></div>",
            "first part second part",
        ),
        ("<p>cut <a href='x", "cut"),
        (
            "<p>a <span class=ad>b <span>c</span> d</span>e <b hidden>f</b><span class=comment>g</span>",
            "a e g",
        ),
        (
            "<p>a <span class=ad>never closed<p>b <span class='ad'/>c <img class=ad>d",
            "a b c d",
        ),
        (
            "<article><h2 id=social-life>Life</h2><p>a<h2 id=comments-title>Replies</h2></article>",
            "Life a",
        ),
        ("<div class=overflow-hidden><p>Text</div>", "Text"),
        ("<h1>Site</h1><article><h2>Title</h2><p>Text</article>", "Title Text"),
        ("<article><h1>Title</h1><article><p>Text</article></article>", "Title Text"),
        (
            "<form><h2>Sign in</h2><p>Name</form><div class=sidebar-content><div><h3>About</h3><p>Us</div></div>",
            "",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("<p>&#" + "9" * 5000 + ";", "\ufffd", id="overlong reference"),
        pytest.param("<p>word" * 20_000, " ".join(["word"] * 20_000), id="long"),
    ],
)
def test_extracts_page_text_without_wrapper(page, expected):
    assert extract_page_text(page) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_learns_host_template_from_non_semantic_markup(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    samples = [make_non_semantic_page(seed) for seed in range(30)]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, "http://a.test/", page)
            for page_id, (page, _) in enumerate(samples)
        ],
    )
    assert dict(collect_rows(extract_main_text(pages_df), "page_id", "text")) == dict(
        enumerate(text for _, text in samples)
    )
    assert extract_page_text(samples[0][0]) != samples[0][1]


LAYOUTS = {
    "bare": "<div>{menu}</div>{notice}<div><h1>{title}</h1>{paragraphs}</div><div>{remarks}</div><div>{line}</div>",
    "table": "<table><tr><td>{line}<tr><td>{menu}<td><h2>{title}</h2>{lines}<td><p>{line}<tr><td>{line}</table>",
    "loose": "<div>{menu}</div>{notice}<h1>{title}</h1>{paragraphs}<div class=k>{remarks}</div><div>{line}</div>",
    "boxes": "<div class=c1>{line}</div><div class=c2><h1>{title}</h1>{boxes}</div><div class=c3>{remarks}</div>",
    "title apart": "<div><h2>{title}</h2><div class=b>{paragraphs}</div><div class=k>{remarks}</div></div>",
    "inserts": "<article><h1>{title}</h1><div class=x>{stock}</div>{paragraphs}<p class=y>{menu}<div>{remarks}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_articles_from_non_semantic_layouts(layout):
    rng, samples = random.Random(11), []
    for _ in range(60):
        title, texts = generate_text(rng, 5), [
            generate_text(rng, rng.randint(3, 90)) for _ in range(rng.randint(1, 8))
        ]
        comment_indices = range(rng.randint(0, 9))
        page = layout.format(
            title=title,
            paragraphs="".join(f"<p>{text}</p>" for text in texts),
            boxes="".join(f"<div>{text}</div>" for text in texts),
            lines="<br><br>".join(texts),
            menu=" | ".join(f"<a href=/>{generate_text(rng, 2)}</a>" for _ in range(5)),
            notice="<div><p>We use cookies</p></div>" * rng.randint(0, 1),
            remarks="".join(
                f"<div><h4>{generate_text(rng, 1)}</h4><p>{generate_text(rng, 40)}</div>"
                for _ in comment_indices
            ),
            line=generate_text(rng, 12),
            stock=generate_text(random.Random(rng.randrange(4)), 12),
        )
        samples.append((page, " ".join([title, *texts])))
    wrapper = Term.from_json(induce_wrapper(*(page for page, _ in samples)).to_json())
    assert [extract_page_text(page, wrapper) for page, _ in samples] == [
        article for _, article in samples
    ]


MISLEADING_LAYOUTS = {
    "teaser": "<div><h1>{title}</h1>{paragraphs}</div><div><article><h3><a href=/>{line}</a></h3><p>{line}</article>",
    "article header": "<article><header><h2>{title}</h2></header>{paragraphs}</article>",
    "named header": "<div><div class=entry-header><h1>{title}</h1></div><div class=entry-content>{paragraphs}</div>",
    "main header": "<header><h2>Site</h2></header><main><header><h1>{title}</h1></header>{paragraphs}</main>",
    "title above": "<main><h1>{title}</h1><article>{paragraphs}</article><p>{line}</main>",
    "sidebar frame": "<div class='layout sidebar-right'><div><h2>{title}</h2>{paragraphs}</div><aside>{line}</aside>",
    "form frame": "<form><div><a href=/>{line}</a></div><div><h2>{title}</h2>{paragraphs}</div></form>",
    "nested reply": "<article><h1>{title}</h1>{paragraphs}<article><h4>{line}</h4><p>{line}</article></article>",
}


@pytest.mark.parametrize("host_pages", [1, 3, 40])
@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS.values(), ids=MISLEADING_LAYOUTS)
def test_extracts_articles_from_misleading_layouts(layout, host_pages):
    rng, samples = random.Random(12), []
    for _ in range(host_pages):
        title, texts = generate_text(rng, 5), [
            generate_text(rng, rng.randint(20, 90)) for _ in range(rng.randint(1, 8))
        ]
        page = layout.format(
            title=title,
            paragraphs="".join(f"<p>{text}</p>" for text in texts),
            line=generate_text(rng, 12),
        )
        samples.append((page, " ".join([title, *texts])))
    wrapper = Term.from_json(induce_wrapper(*(page for page, _ in samples)).to_json())
    assert [extract_page_text(page, wrapper) for page, _ in samples] == [
        article for _, article in samples
    ]


def test_wrappers_do_not_depend_on_partitioning(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, "http://a.test/", make_non_semantic_page(page_id)[0])
            for page_id in range(30)
        ],
    )
    assert collect_rows(learn_wrappers(pages_df.coalesce(1))) == collect_rows(
        learn_wrappers(pages_df.repartition(5))
    )


def test_wrapper_covers_all_pages_of_host_with_many_layouts(spark):
    # Synthetic pages: 40 have a unique menu and 20 share one layout.
    rng, samples = random.Random(13), []
    for page_id in range(60):
        title, texts = generate_text(rng, 5), [generate_text(rng, 40) for _ in range(3)]
        menu = "".join(
            f"<li class=m{min(page_id, 40)}-{i}><a href=/>{generate_text(rng, 2)}</a>"
            for i in range(80)
        )
        paragraphs = "".join(f"<p>{text}</p>" for text in texts)
        notice = "Tell your friends about us"
        article = f"<div class=c{min(page_id, 40) // 8}><h1>{title}</h1>{paragraphs}<p class=n>{notice}</div>"
        samples.append(
            (
                f"<ul>{menu}</ul>{article}<div class=f>{'Small print. ' * 200}</div>",
                " ".join([title, *texts]),
            )
        )
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, "http://a.test/", page)
            for page_id, (page, _) in enumerate(samples)
        ],
    )
    wrappers_df = learn_wrappers(pages_df)
    reference_wrapper = induce_wrapper(*(page for page, _ in samples))

    [(n_pages, wrapper_json)] = collect_rows(wrappers_df, "n_pages", "wrapper")
    terms = list(Term.from_json(wrapper_json).walk())
    assert n_pages == 60 and len(terms) > 2000
    texts = [
        text
        for _, text in sorted(
            collect_rows(extract_main_text(pages_df, wrappers_df), "page_id", "text")
        )
    ]
    assert [
        page_id
        for page_id, (_, article) in enumerate(samples)
        if texts[page_id] != article
    ] == []
    assert sum(term.chars for term in terms) == sum(
        term.chars for term in reference_wrapper.walk()
    )
    restored_reference = Term.from_json(reference_wrapper.to_json())
    assert texts == [extract_page_text(page, restored_reference) for page, _ in samples]


def test_page_specific_boilerplate_does_not_outweigh_article():
    # Synthetic pages: each has small sidebar blocks with class names unique to that page.
    rng, samples = random.Random(14), []
    for page_id in range(250):
        title = generate_text(rng, 5)
        text = generate_text(rng, 120)
        sidebar_blocks = "".join(
            f"<div class=b{page_id}-{i}>{generate_text(rng, 3)}</div>" for i in range(5)
        )
        page = f"<div class=c><h1>{title}</h1><p>{text}</div><div class=s><h3>More</h3>{sidebar_blocks}</div>"
        samples.append((page, f"{title} {text}"))
    wrapper = Term.from_json(induce_wrapper(*(page for page, _ in samples)).to_json())
    assert [extract_page_text(page, wrapper) for page, _ in samples[::25]] == [
        article for _, article in samples[::25]
    ]


@pytest.mark.parametrize("blocks", [150, 300])
def test_aligns_irregular_block_sequences_regardless_of_length(blocks):
    # Synthetic pages: Thue-Morse differences are square-free (no run repeats consecutively), so no blocks are collapsed.
    tags = [
        ("p", "h2", "pre")[(i + 1).bit_count() % 2 - i.bit_count() % 2]
        for i in range(blocks)
    ]
    rng, samples = random.Random(15), []
    for page_id in range(8):
        title = generate_text(rng, 5)
        texts = [generate_text(rng, 12) for _ in tags]
        texts_with_notice = [*texts[:100], "Tell your friends about us", *texts[101:]]
        body = "".join(
            f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, texts_with_notice)
        )
        page = f"<article><h1 class=t{page_id}>{title}</h1>{body}</article>"
        samples.append((page, " ".join([title, *texts[:100], *texts[101:]])))
    wrapper = Term.from_json(induce_wrapper(*(page for page, _ in samples)).to_json())
    assert [
        page_id
        for page_id, (page, article) in enumerate(samples)
        if extract_page_text(page, wrapper) != article
    ] == []
    assert len(wrapper.children[0].children) == len(samples) + blocks


def test_handles_duplicates_nulls_and_empty_input(spark):
    rows = [(1, "http://a.test/", "<h1>Same</h1><p>text")] * 12
    rows += [(None, None, "<p>no url"), (3, "http://b.test", None)]
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    )
    assert bag(collect_rows(result_df, "page_id", "text")) == {
        (1, "Same text"): 12,
        (None, "no url"): 1,
        (3, ""): 1,
    }
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).count() == 0


def test_sample_page_texts_match_article_elements(spark, sample_inputs):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_input_rows(sample_inputs, "pages")
    }
    assert (
        dict(collect_rows(queries.page_texts(spark, sample_inputs), "page_id", "text"))
        == expected
    )
