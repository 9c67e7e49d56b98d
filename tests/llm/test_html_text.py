import itertools
import random
import time

from salescope.llm.html_text import content_side, main_text, page_texts

# Invented pages.
PAGES = [
    ("<html><head><title>T</title><style>p{}</style><script>var t='<p>no</p>';</script></head><body><nav><a href=/>Home</a>"
     "</nav><div class='ad'>Buy now</div><article><h1>Title &amp; more</h1><p><b>Bold  text<br>next\n line<p>Second &eacute;&#33;"
     "<ul><li>One<li>Two</ul></article><footer>&copy; us</footer>", "Title & more\nBold text next line\nSecond é!\nOne\nTwo"),
    ("<body><div id=comments><p>" + "Nice read, thanks. " * 20 + "</p></div><p>" + "Long story without an article element. " * 9
     + "<div class='cookie-notice'>We use cookies</div><form>Name <input></form>",
     ("Long story without an article element. " * 9).strip()),
    ("<article><p>Cut off in a ta", "Cut off in a ta"), ("<article><p>kept</p><aside>beside</aside></article><sp", "kept"),
    # The end tag of head is optional.
    ("<html><head><title>T</title><meta charset=utf-8><body><article><p>All of it</article>", "All of it"),
    ("<title>T</title><article><p>No head at all</article>", "No head at all"),
    # Names of elements around or on the text that only sound like boilerplate.
    ("<div class='search-page'><div class=search><p>Search here</p></div><article><h1 class='article-header'>Trials</h1>"
     "<p class='meta-analysis'>We pooled them.</p><p class=byline>By A. B.</p></article></div>", "Trials\nWe pooled them."),
    ("<div class=comments><article><p>First!</p></article></div><article><p>Told in full.</p></article>", "Told in full."),
    # End tags of inline elements that began outside of the article.
    ("<span><article><p>One</span><p>Two</p><p>Three</p></article>", "One\nTwo\nThree"),
    ("<article><p>As <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds<svg><text>no</text><path d='M0'/></svg>, we <script>1</script>"
     "stop.</p></article>", "As x=2 holds, we stop."),
    ("<article><p>Kept<svg><g></p><p>Kept too</p></article><footer>us</footer>", "Kept\nKept too"),
    ("", ""), (None, ""), ("<p></p><!-- <p>x</p> -->", ""),
]


def test_pages(spark):
    for html, text in PAGES:
        assert main_text(html) == text
    rows = [(i, None, h, 1) for i, (h, _) in enumerate(PAGES)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert {(r.page_id, r.text, r.n_chars) for r in found} == {(i, t, len(t)) for i, (_, t) in enumerate(PAGES)}
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_cut_is_minimal():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randint(1, 7)
        scores = [rng.choice([-3, -1, -0.5, 0.5, 2]) for _ in range(n)]
        ties = [(a, b, rng.choice([0.2, 1, 2])) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.4]
        cost = lambda side: (sum(abs(s) for s, kept in zip(scores, side) if kept != (s > 0))
                             + sum(w for a, b, w in ties if side[a] != side[b]))
        best = min(cost(side) for side in itertools.product([False, True], repeat=n))
        assert abs(cost(content_side(scores, ties)) - best) < 1e-6


def test_many_blocks():
    assert main_text("<article>" + "<p>line</p>" * 20_000).count("\n") == 19_999


def test_time_is_linear_in_unclosed_tags():
    for tag in ("div", "b", "span", "section"):
        html = "<article>" + f"<{tag}>w " * 30_000 + "</i></u>" * 30_000
        start = time.process_time()
        assert len(main_text(html).split()) == 30_000
        assert time.process_time() - start < 10
