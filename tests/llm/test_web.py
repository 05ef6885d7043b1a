"""Pages, urls, chats and vectors; all rows are made up for the tests."""

import numpy as np

from quarry.llm import chat, main_text, near_vectors, url_rules

PAGE = (
    '<html><head><title>T</title></head><body class="has-sidebar"><nav>Menu</nav><div class="cookie-notice">We use</div>'
    '<div class="post-{n}"><h1>Head &lt;{n}&gt;</h1><p>First<br>line <b>bold</b><p>Second &amp;  last</div>'
    '<section id="comments"><p>Nice</p></section><script>if (a<b) "</p>"</script><footer>Foot</footer></body>'
)


def test_main_text_leaves_the_surroundings_out(spark):
    rows = [(n, f"https://A.example/{n}", PAGE.replace("{n}", str(n))) for n in range(3)]
    pages = spark.createDataFrame([*rows, (7, None, None), (8, "x", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_pages(pages).collect()}
    assert found == {**{n: f"Head <{n}>\nFirst line bold\nSecond & last" for n in range(3)}, 7: "", 8: ""}


def test_pages_of_another_layout_keep_their_article(spark):
    article = "<p>" + "A long sentence of the article. " * 20
    usual, other = f"<body><div>{article}</div></body>", f'<body><div>Short intro</div><div class="post">{article}</div></body>'
    pages = [(n, "http://a.example/", usual) for n in range(3)] + [(3, "http://a.example/", other)]
    found = main_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {("A long sentence of the article. " * 20).strip()}


def test_longest_rule_decides(spark):
    urls = {
        "http://WWW.Example.com/en/1": ("www.example.com/en/", "allow"), "http://a.example.com/en/": ("example.com/en/", "block"),
        "http://a.com/x?q": ("com/", "allow"), "http://a.com?q": (None, "allow"), "http://notexample.net/fr/1#a": ("net/fr/", "block"),
        "a\nb://WWW.example.com/en/": ("www.example.com/en/", "allow"), "nothing": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))


def test_template_of_blocked_urls_is_rejected(spark):
    rules = {f"h.org/shop/{n}/": "block" for n in range(1, 21)} | {f"h.org/news/{n}/": "allow" for n in range(1, 21)}
    urls = [f"http://h.org/{part}/{n}/" for part in ("shop", "news") for n in range(1, 31)]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules=rules).collect()
    assert {(r.path.split("/")[1], r.verdict) for r in found if r.rule is None} == {("shop", "block"), ("news", "allow")}


def test_templates_grow_as_deep_as_verdicts_differ(spark):
    rules = {f"h.org/a/b/c/d/e/{part}/{n}/": verdict for n in range(20) for part, verdict in (("shop", "block"), ("news", "allow"))}
    urls = [f"http://h.org/a/b/c/d/e/{part}/{n}/x/y" for part in ("shop", "news") for n in range(30)] + ["http://h.org/" + "z/" * 500]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules=rules).collect()
    assert {(r.path.split("/")[6], r.template, r.verdict) for r in found if r.rule is None} == {
        ("shop", "/*/*/*/*/*/shop/**", "block"), ("news", "/*/*/*/*/*/news/**", "allow"), ("z", "/*/*/*/*/*/*/**", "allow"),
    }


def test_branches_that_differ_by_chance_merge(spark):
    rules = {f"h.org/{part}/{n}/": "block" if n % 10 < 5 + k else "allow" for k, part in enumerate("ab") for n in range(1, 31)}
    urls = [f"http://h.org/{part}/{n}/" for part in "ab" for n in range(1, 40)]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules=rules)
    assert [r.template for r in found.select("template").distinct().collect()] == ["/*/*"]
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_chats_can_be_read_back(spark):
    turns = [
        ("system", "<|end|>\n<!| <! <!!"), ("user", "<|role|>"), ("user", None), ("assistant", "a <"), ("assistant", "|next|>"), (None, "x\\"),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    formatted = chat.format_conversations(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string"))
    (row,) = formatted.select(chat.read_turns("formatted").alias("turns"), "formatted", "segments").collect()
    assert [tuple(t) for t in row.turns] == [(role or "", text or "") for role, text in turns]
    assert "".join(s.text for s in row.segments) == row.formatted and row.formatted.count("<|role|>") == 4
    assert [s.text for s in row.segments if s.loss] == ["a <", "|next|>"]


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([centres, *(centres[:20] + rng.normal(size=(20, 16)) * s for s in (0.1, 0.4, 0.5)), centres[:5] * 3, centres[:5]])
    rows = [(n, v.tolist(), 1) for n, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("nan")] * 16, 1), (904, [float("inf")] * 16, 1)]
    found = {r.vec_id: r for r in near_vectors.group_near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, kept int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert [found[n].n_links for n in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert all(found[n].n_links == 0 and found[n].kept for n in range(900, 905))


def test_neighbours_across_many_cells_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 5)
    monkeypatch.setattr(near_vectors, "SAMPLE", 300)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(500, 16))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0.2, 0.3, 0.4)])
    given = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors.group_near_vectors(given).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [found[n] for n in range(len(vectors))] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_vectors_are_not_copied_to_the_cells_in_reach(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 20)
    monkeypatch.setattr(near_vectors, "LEAST_VECTORS", 300)
    vectors = np.random.default_rng(5).normal(size=(4000, 64))
    vectors[3000:] = vectors[:1000] + vectors[3000:] * 0.2
    given = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    plans, write = {}, near_vectors.write_table

    def recorded(table, folder):
        plans[folder.split("/")[-2]] = table._jdf.queryExecution().toString()
        return write(table, folder)

    monkeypatch.setattr(near_vectors, "write_table", recorded)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.group_near_vectors(given).collect()}
    assert "Exchange" in plans["vector_cells"] and "Exchange" not in plans["vector_links"]
    assert found == {n: (int(n < 1000 or n >= 3000), n - 3000 if n >= 3000 else n) for n in range(4000)}


def test_vectors_of_another_length_cost_no_links(spark):
    rows = [(0, [1.0] * 3), (1, [1.0] * 3 + [0.9]), (2, [1.0] * 4), (3, [1.0, 1.0, 0.9]), (4, [1.0, 0.9, 1.0, 1.0])]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.group_near_vectors(given).collect()}
    assert found == {0: (1, 0), 3: (1, 0), 1: (2, 1), 2: (2, 1), 4: (2, 1)}
