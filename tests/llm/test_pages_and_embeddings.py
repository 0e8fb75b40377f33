"""Page and embedding operators on small tables with odd rows."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np

from agora.llm import embedding_duplicates, host_reputation, html_extraction
from made_prose import prose

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(120, 12))
    near = base[:60] + 0.25 * rng.normal(size=(60, 12))
    vectors = [*base.tolist(), *near.tolist(), *base[:20].tolist(), *(3 * base[:5]).tolist(), *[base[0].tolist()] * 40]
    rows = [(i, v, None if i % 17 == 0 else i % 3 % 2, "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, 0, None), (1001, [0.0] * 12, 0, None), (1002, [math.nan] * 12, 0, None), (1003, [], 0, None),
             (1004, [math.inf, *[1.0] * 11], 0, None), (1005, [None, *base[1].tolist()[1:]], 0, None), (1006, [1.0], 0, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string").repartition(4)

    links = {r[0]: set() for r in rows}
    for i, a, label, _ in rows[:-7]:
        for j, b, other, _ in rows[:i]:
            if label is not None and label == other:
                if np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.93:
                    links[i].add(j)
                    links[j].add(i)
    component = {}
    for start in sorted(links):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component:
                component[node] = start
                stack.extend(links[node])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in embedding_duplicates.link_embeddings(df).collect()}
    assert got == {i: (len(links[i]), component[i], component[i] == i) for i in links}
    assert max(map(len, links.values())) > 20
    assert embedding_duplicates.link_embeddings(df.limit(0)).count() == 0


def test_page_verdicts(spark):
    urls = ["http://a.example.net/en/1", "https://A.Example.NET/de/2?x#y", "http://example.com/de/", "http://x.org/fr/1.html",
            "http://x.org/en", "http://badnet/1", "no address", None, "", "x://bad.site.com?q", "http://net",
            "http://q.site.com/http://net/1", "http://good.host.com/1", "http://new.site.com/2"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame(
        [("bad.site.com", 1)] * 60 + [("q.site.com", 0)] * 50 + [("good.host.com", 0)] * 40 + [("tiny.host.com", 1)]
        + [(None, 1), ("x.org", None)], "host string, bad int")
    got = {r.page_id: r for r in host_reputation.judge_pages(pages, outcomes, RULES).collect()}
    assert [got[i].rule for i in range(len(urls))] == [
        "example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None, None, None, None, None, None]
    assert (got[1].host, got[1].path) == ("a.example.net", "/de/2") and (got[9].host, got[9].path) == ("bad.site.com", "")
    assert all((got[i].host, got[i].path) == ("", "") for i in (6, 7, 8))
    assert {i for i, r in got.items() if r.verdict == "block"} == {1, 2, 9}
    nothing = host_reputation.judge_pages(pages, outcomes.limit(0), RULES)
    assert nothing.where("verdict = 'block'").count() == 2
    assert host_reputation.judge_pages(pages.limit(0), outcomes, RULES).count() == 0


def page(article: str, frame: str = "article") -> str:
    return (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a>Menu {article[:5]}</a></nav>"
            f"<div class='ad box'>Buy {article[:9]}</div><{frame}>{article}</{frame.split()[0]}><aside>Side</aside>"
            "<div id=comments><p>First!</p></div><form>Mail</form><footer>&copy; us</footer></body></html>")


def test_article_text(spark):
    texts = [prose(i, 30) for i in range(6)]
    body = "<h1>Title &amp; more</h1><p><b>{}<br>next\n line<p>second&nbsp;one</p><script>var x='<p>';</script><ul><li>a<li>b</ul>"
    rows = [(i, f"http://one.example/{i}", page(body.format(t)), "x") for i, t in enumerate(texts)]
    rows += [(10 + i, f"http://two.example/{i}", page(body.format(t), "div class=story"), "x") for i, t in enumerate(texts)]
    rows += [(20, "http://three.example/", "<p>cut &amp off <p clas", "x"), (21, None, None, "x"), (22, "http://one.example/", "", "x"),
             (23, None, "plain", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    got = {r.page_id: r.text for r in html_extraction.extract_main_text(df).collect()}
    for i, text in enumerate(texts):
        expected = f"Title & more\n\n{text} next line\n\nsecond one\n\na\n\nb"
        assert got[i] == expected and got[10 + i] == expected
    assert (got[20], got[21], got[22], got[23]) == ("cut & off\n\n".strip(), "", "", "plain")
    assert html_extraction.extract_main_text(df.limit(0)).count() == 0


def test_every_slot_of_every_layout(spark):
    common = "<div class=welcome>Welcome to us</div><div class=headline>{}</div><div class=story><p>{}</p></div>"
    rare = "<div class=welcome>Welcome to us</div><section class=review><p>{} {}</p></section>"
    parts = [(prose(i, 6), prose(100 + i, 40)) for i in range(60)]
    rows = [(i, f"http://one.example/{i}", f"<body class='has-sidebar p{i}'>{(rare if i % 20 == 7 else common).format(*p)}</body>")
            for i, p in enumerate(parts)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r.text for r in html_extraction.extract_main_text(df).collect()}
    assert got == {i: (" " if i % 20 == 7 else "\n\n").join(p) for i, p in enumerate(parts)}


def test_only_whole_names_mark_skipped_parts(spark):
    article = "<article><p>Text</p></article>"
    pages = [f"<body class='sidebar'>{article}</body>", f"<div class='content no-sidebar'>{article}</div>",
             "<div class='sidebar'><main>Text</main></div>", f"<form id=form>{article}</form>",
             "<div class='content no-sidebar'><p>Text</p></div><div class='sidebar'><p>Side</p></div>",
             f"{article}<div id=comments><article>First!</article></div><div class=site-footer>Us</div>"]
    df = spark.createDataFrame([(i, f"http://h{i}.example/", p) for i, p in enumerate(pages)],
                               "page_id long, url string, html string")
    assert {r.text for r in html_extraction.extract_main_text(df).collect()} == {"Text"}


def test_optional_blocks_and_repeated_articles(spark):
    story = "<div class=welcome>Welcome to us</div>{}<div class=story><p>{}</p></div><div class=end>See you</div>"
    extra = ("", "<section class=tip>Read more tomorrow</section>", "<div class=gift>Free today</div>")
    texts = [prose(i, 30) for i in range(30)]
    rows = [(f"http://one.example/{i}", story.format(extra[i % 10 % 3], t), t) for i, t in enumerate(texts)]
    article = f"<article><p>{texts[0]}</p></article>"
    rows += [(f"http://two.example/{d}", f"<div class=date>{d}</div>{article}", texts[0]) for d in ("Monday", "Tuesday")]
    rows += [("http://three.example/", f"<div class='ad-slot'>Buy one</div>{article}", texts[0])]
    rows += [("http://four.example/", f"<div class=story>{texts[1]}</div>", texts[1])] * 3
    rows += [("http://five.example/", "<div>" * 3000 + texts[2] + "<div>a</div><div>b</div>" * 20_000, None)]
    df = spark.createDataFrame([(i, *r[:2]) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_extraction.extract_main_text(df.repartition(3)).collect()}
    assert [got[i] for i in range(len(rows) - 1)] == [r[2] for r in rows[:-1]]
    assert got[len(rows) - 1].startswith(texts[2]) and got[len(rows) - 1].count("b") >= 20_000


def largest_match(a, b, x=0, y=0):
    """Size of the best match by trying every ordered choice of children."""
    if a[x][1] != b[y][1]:
        return 0
    left, right = ([i for i, (p, _) in enumerate(t) if p == n] for t, n in ((a, x), (b, y)))
    return 1 + max(sum(largest_match(a, b, c, d) for c, d in zip(some, others))
                   for n in range(min(len(left), len(right)) + 1)
                   for some in combinations(left, n) for others in combinations(right, n))


def test_tree_matching_is_largest():
    rng = random.Random(5)
    for _ in range(150):
        a, b = ([(-1, "r"), *((rng.randrange(max(0, i - 4), i), rng.choice("xy")) for i in range(1, rng.randint(2, 9)))]
                for _ in range(2))
        match = html_extraction.match_trees(a, b)
        assert len(match) == len(set(match.values())) == largest_match(a, b)
        assert all(a[x][1] == b[y][1] and (x == 0 or match[a[x][0]] == b[y][0]) for x, y in match.items())
