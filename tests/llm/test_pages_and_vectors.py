"""Pages and vectors, made up for the tests."""

import random

import numpy as np

from vocalytics.llm.nearest import nearest_neighbours
from vocalytics.llm.page_text import _main_text, common_lines, main_text, page_lines

VECTORS = "vec_id long, embedding array<float>, rank string"


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(500):
        a, b = ([rng.choice("abcdef") for _ in range(rng.randrange(12))] for _ in range(2))
        found, rest = common_lines(a, b), iter(b)
        assert len(found) == longest(a, b) and all(a[k] in rest for k in sorted(found))


def test_main_text(spark):
    plain = "<div>Shop</div><div>Help</div><p>{}</p><div>Imprint</div>"
    marked = "<nav>Menu</nav><article><h1>Title</h1><p>A &amp;\n b<br>c<script>'</p>'</script><p>End<section id='comments'>No</section></article><footer>F</footer>"
    pages = [(1, "http://a.example/x/1", plain.format("First")), (2, "http://a.example/x/2", plain.format("Second"))]
    pages += [(3, "http://b.example/", marked), (4, None, None), (5, "http://b.example/2", ""), (3, "http://b.example/", marked)]
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "First", 2: "Second", 3: "Title\nA & b c\nEnd", 4: "", 5: ""}
    assert len(found) == 6 and all(r.n_chars == len(r.text) for r in found)
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def text_of(html):
    return _main_text(page_lines(html), [])


def test_left_out_end_tags_end_a_box():
    assert text_of("<article><p>One<p class='notice'>N <b>now<p>Two</article>") == "One\nTwo"
    assert text_of("<article><p class='ad'>N<h2>Two</h2><p class=ad>M<hr>Three</article>") == "Two\nThree"
    assert text_of("<article><ul><li class='ad'><p>N<li>One<ul><li>Two</ul><li>Three</ul></article>") == "One\nTwo\nThree"
    assert text_of("<article><table><tr class='ad'><td>N<td>M<tr><td>One<tbody><tr><td>Two</table></article>") == "One\nTwo"


def test_neighbours_decide_on_boxes_that_may_be_text(spark):
    page = "<nav>Menu</nav><article><p>{0}</p><div class='social-history'>{0} and guilds</div><div class='share-links'>Send</div></article>"
    pages = [(k, f"http://a.example/{k}", page.format(f"Town {k}")) for k in range(40)]
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Town {k}\nTown {k} and guilds" for k in range(40)}


def test_every_page_is_compared_with_its_neighbour(spark):
    marked = "<nav><p>Menu</p><p>Help</p></nav><article><p>Ingredients</p><p>Cake {0}</p></article><footer>Imprint {1}</footer>"
    plain = "<p>Menu</p><p>Cake {0}</p><p>Imprint {1}</p>"
    pages = [(k, f"http://a.example/{k:02}", marked.format(k, k // 2)) for k in range(30)]
    pages += [(k, f"http://b.example/{k:02}", plain.format(k, k // 2)) for k in range(30, 60)]
    pages += [(60, None, plain.format(1, 1)), (61, "http://c.example/", marked.format(1, 1))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    for size in (3, 2_000):
        found = {r.page_id: r for r in main_text(frame, pages_per_range=size).collect()}
        assert len(found) == 62
        # The page before decides, and the first of a host has only the one after it.
        assert [found[k].n_shared for k in range(30)] == [4] + [3 + k % 2 for k in range(1, 30)]
        assert [found[k].text for k in range(30)] == [f"Ingredients\nCake {k}" for k in range(30)]
        assert [found[k].text for k in range(31, 60)] == [f"Cake {k}" + f"\nImprint {k // 2}" * (k % 2 == 0) for k in range(31, 60)]
        assert (found[30].text, found[60].n_shared, found[61].n_shared) == ("Cake 30", 0, 0)


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 8)).astype(np.float32)
    x[200:240] = x[0]
    odd = [(2000, None, None), (2001, [0.0] * 8, None), (2002, [float("nan")] * 8, None), (2003, [None] * 8, None), (2004, [1.0], None)]
    vectors = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)] + odd + [(5, x[5].tolist(), "x")], VECTORS)
    found = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).toPandas().sort_values(["query_id", "rank"])
    assert sorted(set(found.query_id)) == list(range(0, 900, 100)) and (found.groupby("query_id").size() == 10).all()
    hits = 0
    for query, rows in found.groupby("query_id"):
        apart = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(900), apart)) if i != query][:10]
        assert np.allclose(rows.score, apart[rows.vec_id])
        hits += len(set(order) & set(rows.vec_id))
    assert hits >= 81
    assert found[found.query_id == 200].vec_id.tolist() == [0, *range(201, 210)]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0
