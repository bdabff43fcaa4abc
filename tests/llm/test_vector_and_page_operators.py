"""Embedding and page operators against plain-Python versions on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from carelake.llm import embedding_dedup
from carelake.llm.embedding_dedup import similar_vectors
from carelake.llm.hamming_search import nearest_codes, sign_codes
from carelake.llm.page_text import extract_main_text, main_text, page_lines, shared_lines

ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0, 2.0]]


def vectors() -> list:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    near = centres[rng.integers(0, 30, 300)] + rng.normal(size=(300, 16)) * rng.choice([0.1, 0.3], (300, 1))
    return [*near.tolist(), *near[:20].tolist(), *(near[:5] * 3).tolist()]


@pytest.mark.parametrize("exact", [False, True])
def test_similar_vectors_match_brute_force(spark, tmp_path, exact, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    rows = [*vectors(), *ODD]
    table = spark.createDataFrame([(i, v, 7) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, id int")
    found = {r["vec_id"]: r for r in similar_vectors(table, str(tmp_path), exact=exact).collect()}
    unit = np.array(rows[: -len(ODD)])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(unit))
    for _ in label:
        label = np.minimum(label, np.where(linked, label, len(unit)).min(axis=1))
    for i in range(len(rows)):
        links, component = (int(linked[i].sum()), int(label[i])) if i < len(unit) else (0, i)
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (links, component, component == i)


def test_nearly_all_similar_pairs_are_found(spark, tmp_path):
    """Vectors in all directions, a tenth of them with a partner just above the threshold, and a dense group."""
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(9000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = rng.normal(size=(900, 64))
    aside -= (aside * rows[:900]).sum(axis=1, keepdims=True) * rows[:900]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    near = rng.uniform(0.9001, 0.92, (900, 1))
    rows[900:1800] = near * rows[:900] + np.sqrt(1 - near**2) * aside
    rows[6000:] = rows[6000] + rng.normal(size=(3000, 64)) / 40  # a third of all
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in similar_vectors(table, str(tmp_path)).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    own = np.array([found[i] for i in range(len(rows))])
    assert (own <= links).all()
    assert own[:1800].sum() >= 0.99 * links[:1800].sum() > 0
    assert own.sum() >= 0.99 * links.sum()


def test_nearest_codes_match_brute_force(spark):
    rows = vectors()
    table = spark.createDataFrame(list(enumerate([*rows, None, []])), "vec_id long, embedding array<double>")
    codes = sign_codes(table)
    found: dict[int, list] = {}
    for r in nearest_codes(codes, codes.where("vec_id % 10 = 0"), k=5).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["distance"], r["vec_id"]))
    bits = np.array(rows) > 0
    for i in range(0, len(rows), 10):
        away = (bits != bits[i]).sum(axis=1)
        assert found[i] == sorted((int(d), j) for j, d in enumerate(away) if j != i)[:5]


def test_few_codes_are_all_returned(spark):
    codes = sign_codes(spark.createDataFrame([(1, [1.0, -1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>"))
    assert [tuple(r) for r in nearest_codes(codes, codes).orderBy("query_id").collect()] == [(1, 1, 2, 1), (2, 1, 1, 1)]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = np.random.default_rng(6)
    for _ in range(200):
        a, b = ([str(x) for x in rng.integers(0, 5, rng.integers(0, 12))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        shared = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert len(shared) == longest[-1][-1] and all(x in rest for x in shared)


def test_differencing_settles_text_beside_an_article():
    one, two = (page_lines(f"<div>Site name</div><div>By {x}</div><article>Story {x}</article><nav>{x}</nav>") for x in ("Ann", "Bo"))
    assert main_text(one, [two]) == "By Ann\nStory Ann"
    assert main_text(one, []) == "Story Ann"


STORY = "<h1>Title</h1><p>First part.</p><p>Second part.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="single comments-open"><article>{STORY}</article></body>',
        f'<body class="single comments-open">{STORY}</body>',
        f'<article class="post has-sidebar">{STORY}</article>',
        f'<main class="content with-sidebar">{STORY}</main>',
        f'<div class="site-header">Site</div><main id="main">{STORY}</main><div id="footer-widgets" class="site-footer">Imprint</div>',
        f'<article><header class="entry-header"><h1>Title</h1></header><div class="entry-content"><p>First part.<div class="social-history">Second part.</div></div></article>',
        f'<article>{STORY}<ul class="commentlist"><li><article class="comment">I disagree.</article></li></ul></article>',
        f'<article>{STORY}</article>' + f'<div class="{"x" * 90}">' * 9 + '<section class="comments"><article>I disagree.</article></section>',
        f"<article><a title='it's'></a>{STORY}</article>",
        f'<article><a title="a > b" data-x=\'"\'></a>{STORY}</article>',
        f'<div class="td-post-content entry-content">{STORY}</div><div class="related-posts"><p>More</div><div class="cookie-banner">Accept</div>',
        f'<div role="navigation">Home</div><div class="story-body">{STORY}</div><div class="share_buttons">Share</div>',
    ],
)
def test_articles_of_many_templates_are_whole(page):
    assert main_text(page_lines(page), []) == "Title\nFirst part.\nSecond part."


@pytest.fixture
def partitions(spark):
    """Sets how many ranges the pages are dealt into, however few they are."""

    def put(n: int) -> None:
        spark.conf.set("spark.sql.shuffle.partitions", str(n))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield put
    put(8)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_text_is_the_same_in_any_number_of_ranges(spark, partitions):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(120):
        host, story = "abc"[min(i // 30, 2)], rng.choice(["", *"xyz"])
        shared = "".join(f"<div>{x}</div>" for x in rng.choice(["top", "side", "end"], 2))
        menu = f"<div class='menu{rng.integers(2)}'><nav>{i}</nav></div>"
        copies = 50 <= i < 75  # a run of equal pages that fills whole ranges
        rows.append((i, f"http://{host}.example/{i:03}", f"{menu}<div>top</div>" if copies else f"{menu}{shared}<div>{story}</div>" * (i % 11 > 0)))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = []
    for n in (1, 5, 16, 60):
        partitions(n)
        found.append({r["page_id"]: r["text"] for r in extract_main_text(pages).collect()})
    assert len(found[0]) == 120 and len(set(found[0].values())) > 5
    assert found[1] == found[0] and found[2] == found[0] and found[3] == found[0]


@pytest.mark.parametrize("ranges", [1, 8])
def test_main_text_of_pages(spark, partitions, ranges):
    template = "<div>Site name</div><div>{}</div><div>All rights reserved</div>"
    article = "<nav><a>Menu</a></nav><div class='ad'>Buy {}</div><article><h1>Caf&eacute;</h1><p>One <b>bold</b>\n word<p>Shared line</article><footer>x</footer>"
    rows = [
        (1, "http://a.example/n/1", template.format("First story")),
        (2, "http://a.example/n/2", template.format("Second story")),
        (3, "http://a.example/n/2", template.format("Second story")),
        (4, "http://b.example/1", article.format("this")),
        (5, "http://b.example/2", article.format("that")),
        (6, "http://b.example/3", None),
        (7, None, "<p>alone &amp; well<script>var a = '<p>no</p>';</script>"),
        (8, "http://c.example/", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    partitions(ranges)
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert extract_main_text(pages.limit(0)).isEmpty()
    text = "Café\nOne bold word\nShared line"
    assert found == {1: "First story", 2: "Second story", 3: "Second story", 4: text, 5: text, 6: "", 7: "alone & well", 8: ""}
