import os

import numpy as np
from pyspark.sql import functions as F

from fleetlake.llm import chat, extract, neighbours

# A made-up page.
PAGE = """<!DOCTYPE html><head><title>No</title></head><body><nav><ul><li>Menu of many words here</ul></nav><div class="ad">Buy</div>
<article><h1>Title &amp; more</h1><p>One <b>two</b>
 three<br>four<ul><li>item<li>next</ul><form>Name <input></form><div class="newsletter box">Subscribe</div><script>var t="</p>"</script>
<p>Last.</p><section id=comments><p>Reader says</p></section></article><footer>&copy; site</footer>"""


def test_page_text(spark):
    rows = [(k, "u", PAGE) for k in range(20)] + [(20, None, None), (21, "u", ""), (22, "u", "<p>Just text</p>"), (23, "u", "<article><p>cut <a hre")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r["page_id"]: r["text"] for r in extract.extract(pages, extract.learn_scores(pages)).collect()}
    assert out[0] == "Title & more\nOne two three four\nitem\nnext\nLast."
    assert (out[20], out[21], out[22], out[23]) == ("", "", "Just text", "cut")
    assert extract.extract(pages.limit(0), {}).count() == 0


def test_page_layouts():
    text = "one two three four five six seven eight nine ten"
    # What labelled pages teach, and nothing learnt.
    for scores in ({"nav": 8.0, "footer": 8.0, "p": 0.0}, {}):
        def found(page):
            return extract.main_text(page, scores)

        assert found(f'<article class="post has-comments"><p>{text}</p></article>') == text
        assert found(f'<body class="single no-sidebar"><nav>a b c</nav><p>{text}</p><footer>x y</footer></body>') == text
        # A short advert splits no text, and long comments don't outweigh it.
        page = f'<nav>a b c</nav><div><p>{text}</p><div class="ad">Buy this now</div><p>{text}</p></div><div id=comments>{text * 9}</div>'
        assert found(page) == f"{text}\n{text}"
        assert found(f'<aside><article>teaser</article></aside><article><p>{text}</p><article class="comment">reader</article></article>') == text
        assert found(f"<article>{'<p>long text</p>' * 20000}</article>").count("\n") == 19999


def test_tags_learn_from_what_they_keep_apart():
    page = "<body><div><ul><li>a b<li>c</ul></div><article><p>one two</p><ul><li>three</ul><div class=ad>x y</div></article></body>"
    assert extract.count_words(page) == {"body": (3, 0), "article": (3, 0), "p": (2, 0), "ul": (1, 0), "li": (1, 0), "div": (0, 3), "div ad": (0, 2)}
    assert extract.count_words("<p>no article</p>") == {}


def test_best_run_equals_brute_force():
    random = np.random.default_rng(8)
    for size in (0, 1, 2, 9, 30):
        for _ in range(40):
            values = random.integers(-5, 5, size).tolist()
            start, end = extract.best_run(values)
            assert sum(values[start:end]) == max([0, *(sum(values[a:b]) for a in range(size) for b in range(a + 1, size + 1))])


def test_chat_tree_reads_back(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up turns, some with the template's own marks.
    said = {1: [("user", "hi"), ("assistant", "yes")], 2: [("user", "hi"), ("assistant", "no <|end|><\\|turn|>")], 3: [("user", "hi"), ("assistant", "yes")],
            4: [("", "")], 5: [("user", "한\n" * 3000), ("assistant", "<|endoftext|> ok\\")]}
    turns = spark.createDataFrame([(c, n, r or None, t or None, 0) for c, v in said.items() for n, (r, t) in enumerate(v)],
                                  "conv_id long, turn long, role string, text string, path int")
    rows = chat.format_tree(turns.coalesce(1), vocabulary)
    back = chat.read_tree(rows, vocabulary).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in back} == said and len(back) == 5
    assert {r["conv_id"]: r["learnt"] for r in back} == {c: "".join(t for r, t in v if r == "assistant") for c, v in said.items()}
    for row in rows.collect():
        for s in row["segments"]:
            above = row["segments"][s["parent"]] if s["parent"] >= 0 else None
            assert s["position"] == (above["position"] + above["length"] if above else 0)
    assert sum(len(r["segments"]) for r in rows.collect()) <= 8
    assert chat.format_tree(turns.limit(0), vocabulary).count() == 0


def test_nearest_equals_brute_force(spark):
    random = np.random.default_rng(6)
    rows = random.integers(-200, 200, (600, 8))
    rows[100:400] = rows[100]  # many equal vectors
    vectors = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(rows)], "vec_id long, embedding array<long>, cell int")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in neighbours.nearest(vectors, F.col("vec_id") % 7 == 0, pivots=8).collect()}
    for q in range(0, 600, 7):
        scores = rows @ rows[q]
        best = [k for k in np.lexsort((np.arange(600), -scores)) if k != q][:5]
        assert [found.pop((q, n + 1)) for n in range(5)] == [(k, scores[k]) for k in best]
    assert not found
    few = neighbours.nearest(vectors.where("vec_id < 3"), F.lit(True)).collect()
    assert len(few) == 6
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0
    odd = spark.createDataFrame([(None, [9], 0), (1, [1, 2], 0), (1, [3], 0), (2, [], 0), (3, None, 0), (4, [0, 5], 0)], vectors.schema)
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in neighbours.nearest(odd, F.col("vec_id") == 1).collect()) == [(1, 2, 0.0), (1, 4, 10.0)]
