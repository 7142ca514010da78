"""Test boilerplate removal by per-host repetition and HTML markup. All pages are synthetic."""

import html
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightkeep.llm import queries
from nightkeep.llm.extraction import BoilerplateConfig, extract_main_text
from nightkeep.llm.html_blocks import extract_blocks
from nightkeep.llm.repeats import TokenStream, suffix_array
from nightkeep.sources.scratch import create_local_df
from tests.llm.support import (
    collect_multiset,
    make_random_words,
    read_stored_rows,
    with_conflicting_columns,
)

HTML_CASES = {
    "<title>T</title><nav>menu</nav><h1>A  b</h1><p>c<br>d&amp;<i>e</i>&nbsp;\nf": "A b\n\nc d&e f",
    "<script>'</p>'</script><!-- x --><style>p{}</style><p><b>a<p>b</div>c": "a\n\nb\n\nc",
    "<div>teaser</div><article><header><h1>a</h1></header>b<footer>x</footer></article>": "a\n\nb",
    "<article>a<div id='comments'><article>x</article></div><form>x</form></article>": "a",
    "<div class='has-sidebar'><p class='cookie-notice'>x<p>a <span class=ad>x</span>b": "a b",
    "<form><main><p><span class=ad>x</span> a</p><aside>x</aside></main><p>x</form>": "a",
    "<ul><li><a href=/>x</a><li class=promo>x<li>a <a href=/>b</a></ul><p hidden>x": "a b",
    "<table><tr><td class=menu>x<td>a<tr><td>b</table>": "a\n\nb",
    "<![odd]>a &#" + "1" * 5000 + "; &#0000000065;": "a \ufffd A",
    "<div>" * 20_000 + "deep " * 50_000: ("deep " * 50_000).strip(),
    "<p hidden>x<p>a<h2 id=related-work>b</h2>c &amp": "a\n\nb\n\nc &",
    "<p>a<!-- cut off <p>x": "a",
    "<p>a" + "<a " * 100_000: "a",
    "<nav>only a menu</nav>": "",
    "": "",
    None: "",
}


def make_pages_df(spark, rows):
    df = create_local_df(spark, rows, "page_id long, url string, html string")
    return with_conflicting_columns(df.repartition(3))


def extract_texts_by_page(spark, rows, *args):
    result_df = extract_main_text(make_pages_df(spark, rows), *args)
    return dict(result_df.select("page_id", "text").collect())


def make_random_sentences(seed, count, n_words=20):
    rng = random.Random(seed)
    return [" ".join(make_random_words(rng, n_words)) for _ in range(count)]


@given(tokens=st.lists(st.integers(0, 2), max_size=40), depth=st.integers(1, 50))
def test_suffix_array_is_sorted_to_given_depth(tokens, depth):
    expected = sorted(
        range(len(tokens)), key=lambda start: tokens[start : start + depth]
    )
    assert suffix_array(np.array(tokens), depth)[0].tolist() == expected


@settings(deadline=None)
@given(
    pages=st.lists(
        st.lists(st.text("ab", min_size=1, max_size=6), max_size=3), min_size=1
    )
)
def test_repeated_phrases_are_counted_once_per_page(pages):
    page_texts = ["".join(f"|{block}" for block in page) for page in pages]
    counts = Counter(
        p
        for text in page_texts
        for p in {text[i : i + 3] for i in range(len(text) - 2)}
    )
    spaced_pages = [[" ".join(block) for block in page] for page in pages]
    blocks = pa.array(spaced_pages, pa.list_(pa.string()))
    stream = TokenStream(blocks, 3)
    actual = stream.pages_with(stream.repeated_phrases(2))
    assert sorted(actual) == sorted(count for count in counts.values() if count >= 2)


@given(
    st.lists(
        st.sampled_from([*"<>/&#;![]-= 'a1", "<p", "<svg", "</", "<script>", "<li>"])
    )
)
def test_parser_handles_malformed_html(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text, _ in extract_blocks("".join(fragments))
    )


def test_extracts_single_page_hosts_using_markup_only(spark):
    rows = [(n, f"http://site{n}.example/", page) for n, page in enumerate(HTML_CASES)]
    assert extract_texts_by_page(spark, rows) == dict(enumerate(HTML_CASES.values()))


@pytest.mark.parametrize("shard_bytes", [1, 1 << 30])
def test_removes_boilerplate_without_semantic_markup_at_any_shard_size(
    spark, shard_bytes
):
    articles = make_random_sentences(1, 300)
    ads = make_random_sentences(2, 4)
    footer, quotation = make_random_sentences(3, 2)
    for n in range(0, 29 * 7, 7):
        articles[n] += f" {quotation}"
    menu = "<div>Home</div><div>News</div><div>Shop</div><div>Help</div>"
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"{menu}<p>{ads[n % 4]}<p>{article}<p>{footer} {n}",
        )
        for n, article in enumerate(articles)
    ]
    rows.append((300, "http://b.example/", f"<p>{articles[1]}<p>{footer}"))
    expected = dict(enumerate([*articles, f"{articles[1]}\n\n{footer}"]))
    assert (
        extract_texts_by_page(
            spark, rows, BoilerplateConfig(page_share=0.1), shard_bytes
        )
        == expected
    )


@pytest.mark.parametrize("n_pages", [300, 30_000])
def test_removes_rotating_footers_at_any_host_size(spark, n_pages):
    articles = make_random_sentences(5, n_pages)
    footers = make_random_sentences(6, 60)
    rows = [
        (n, f"http://a.example/{n}", f"<p>{article}<p>{footers[n % 60]}")
        for n, article in enumerate(articles)
    ]
    actual = extract_texts_by_page(spark, rows)
    assert sum(actual[n] == article for n, article in enumerate(articles)) == n_pages


@pytest.mark.parametrize("shard_bytes", [1, 10_000, 1 << 30])
def test_three_page_boilerplate_threshold_applies_across_shards(spark, shard_bytes):
    footers = make_random_sentences(7, 100)
    quotations = make_random_sentences(8, 150)
    articles = [
        f"{quotations[n % 150]} {body}"
        for n, body in enumerate(make_random_sentences(9, 300))
    ]
    rows = [
        (n, f"http://a.example/{n}", f"<p>{article}<p>{footers[n % 100]}")
        for n, article in enumerate(articles)
    ]
    expected = dict(enumerate(articles))
    for n, url in enumerate(
        ["http://two.example/a", "http://two.example/b", *["", None] * 3]
    ):
        rows.append((300 + n, url, f"<p>{articles[n]}<p>{footers[0]}"))
        expected[300 + n] = articles[n] if url else f"{articles[n]}\n\n{footers[0]}"
    assert (
        extract_texts_by_page(spark, rows, BoilerplateConfig(), shard_bytes) == expected
    )


def test_removes_only_template_from_articles_and_preserves_duplicate_pages(spark):
    notice, quotation, *bodies = make_random_sentences(4, 12)
    articles = (
        [f"{text}\n\n{quotation}" for text in bodies[:4]] + [bodies[4]] * 3 + bodies[5:]
    )
    pages = [
        f"<article>{text.replace('\n\n', '<p>')}<p>{notice}</article>"
        for text in articles
    ]
    rows = [(n, "http://a.example/", page) for n, page in enumerate(pages)]
    rows += [(100 + n, "http://copies.example/", f"<p>{notice}") for n in range(3)]
    assert extract_texts_by_page(spark, rows) == dict(
        enumerate(articles)
    ) | dict.fromkeys([100, 101, 102], notice)


def test_preserves_null_and_duplicate_rows(spark):
    rows = [
        (None, None, "<p>a"),
        (1, "no host", None),
        (2, "x://h", "b"),
        (2, "x://h", "b"),
    ]
    result_df = extract_main_text(make_pages_df(spark, rows)).drop("n_repeated_words")
    assert collect_multiset(result_df) == Counter(
        [(None, None, "a"), (1, "no host", ""), *rows[2:]]
    )
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_job_extracts_articles_from_sample_data(spark, medium_dir):
    expected = Counter()
    for page_id, url, page in read_stored_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert (
        collect_multiset(
            queries.extract_pages(spark, medium_dir).drop("n_repeated_words")
        )
        == expected
    )
