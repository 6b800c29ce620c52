"""Corpus operators against plain versions, on small rows built here. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from payscope.llm import article, bpe, decontamination, language, near_dedup, quality, sharding, suffixes, topk, url_filter
from payscope.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


def odd_documents(spark):
    """Nulls in every column, empty and one very long text, repeated rows and ids."""
    long = " ".join(words(1, 30_000))
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (None, "no id here", "en", "s", 10), (3, " \n\t ", "en", None, 4)]
    rows += [(4, long, "en", "s", len(long)), (5, "same row", "de", "s", 8), (5, "same row", "de", "s", 8), (5, "same id, other text", "de", "s", 19)]
    return spark.createDataFrame(rows, DOCS)


def labels(spark):
    return spark.createDataFrame([(4, 1), (5, 0), (5, 1), (None, 1), (2, None)], "doc_id bigint, quality int")


def items(spark):
    return spark.createDataFrame([(1, None), (None, "an item without an id"), (2, "short"), (3, "same id, other text")], "item_id bigint, text string")


STAGES = {
    "quality": lambda s, d: quality.keep_good_documents(d, labels(s)),
    "near": lambda s, d: near_dedup.drop_near_duplicates(d),
    "passages": lambda s, d: suffixes.drop_repeated_passages(d),
    "leaks": lambda s, d: decontamination.drop_contaminated(d, items(s)),
    "tokens": lambda s, d: bpe.encode_checked(d, bpe.default_rank_path()),
    "languages": lambda s, d: language.identify_languages(d, language.fit_languages(d)),
    "shards": lambda s, d: sharding.equal_shards(d.select("doc_id", sharding.text_place().alias("place"), (d.doc_id * 0 + 1).alias("size")).na.fill(1)),
}


@pytest.mark.parametrize("name", sorted(STAGES))
def test_odd_and_empty_tables_do_not_fail(spark, name):
    odd = odd_documents(spark)
    rows = STAGES[name](spark, odd).collect()
    if name not in ("near", "quality", "leaks"):
        assert len(rows) == 8
    assert STAGES[name](spark, odd.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["quality", "near", "passages", "leaks"])
def test_filters_keep_extra_columns_that_clash(spark, name):
    clashing = "score slots cuts cut_id text_key component_id kept start".split()
    odd = odd_documents(spark).selectExpr("*", *(f"'{c}' AS {c}" for c in clashing))
    out = STAGES[name](spark, odd)
    assert out.columns == odd.columns
    assert all(row[c] == c for row in out.collect() for c in clashing)


def test_bpe_equals_reference_and_round_trips(spark):
    ranks = bpe.read_ranks(bpe.default_rank_path())
    want = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "It's 12 o'clock\n\n  x", "日本語 😀é", "ab" * 40, "x" * 5000, "ß" * 31, " ".join(words(2, 500))]
    rows = bpe.decode_ids(bpe.encode_texts(documents(spark, texts), bpe.default_rank_path()), bpe.default_rank_path()).collect()
    for row, text in zip(sorted(rows), texts):
        ids = want.encode_ordinary(text or "")
        assert row.token_ids == ids and row.n_tokens == len(ids) and bytes(row.decoded) == (text or "").encode()
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_near_duplicate_groups_equal_brute_force(spark):
    rng, base, texts = random.Random(5), words(3, 60), []
    for _ in range(70):
        copy = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 5, 8])):
            copy[rng.randrange(60)] = rng.choice(words(rng.randrange(99), 3))
        texts.append(" ".join(copy))
    texts += [" ".join(words(100 + i, 40)) for i in range(10)] + ["", None, "one", "ONE"]
    sets = [set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()} for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_dedup.near_duplicates(documents(spark, texts), words=2).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), g, g == i) for i, g in enumerate(group)]


def test_near_copies_among_many_texts_that_share_a_third(spark):
    rng, base = random.Random(8), [f"shared{i}" for i in range(100)]
    texts = [" ".join(rng.sample(base, 54) + [f"own{i}x{k}" for k in range(46)]) for i in range(2_000)]
    texts += [" ".join(base), " ".join(base[:-10] + [f"new{k}" for k in range(10)])]
    got = near_dedup.near_duplicates(documents(spark, texts), words=1).where("component_id != doc_id").collect()
    assert [(row.doc_id, row.component_id) for row in got] == [(2_001, 2_000)]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200) if i != 120] + [(7, 7), (3, 2)], "a bigint, b bigint").repartition(7)
    got = {row.node: row.component for row in connected_components(links).collect()}
    assert got == {i: 0 if i <= 120 else 121 for i in range(1, 201) if i != 121}


def test_repeated_passages_equal_brute_force(spark):
    passage, texts = words(9, 70), []
    for i in range(8):
        cut = passage[: [70, 49, 50, 70, 0, 63, 70, 55][i]]
        texts.append(" ".join([*words(20 + i, 30), *cut, *words(40 + i, 30)]))
    texts.append(" ".join(["again"] * 120))
    seen, want = set(), {}
    for i, text in enumerate(texts):
        run, marks = text.split(), [False] * len(text.split())
        for at in range(len(run) - 49):
            key = tuple(run[at : at + 50])
            if key in seen:
                marks[at : at + 50] = [True] * 50
            seen.add(key)
        if any(marks):
            want[i] = " ".join(w for w, m in zip(run, marks) if not m)
    out = {row.doc_id: row.text for row in suffixes.drop_repeated_passages(documents(spark, texts)).collect()}
    assert {i for i in out if out[i] != texts[i]} == set(want)
    assert all(out[i].split() == want[i].split() for i in want)


def test_passages_in_many_mixed_places_equal_brute_force(spark):
    rng, pool = random.Random(6), [words(200 + i, 150) for i in range(5)]
    texts = []
    for i in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            source, start = rng.choice(pool), rng.randrange(100)
            parts += source[start : start + rng.choice([20, 40, 49, 50, 51, 80, 150])] + words(1_000 + rng.randrange(10**6), rng.choice([0, 1, 30]))
        texts.append(" ".join(parts))
    seen, want = set(), []
    for text in texts:
        run = text.split()
        marks = [False] * len(run)
        for at in range(len(run) - 49):
            if (key := tuple(run[at : at + 50])) in seen:
                marks[at : at + 50] = [True] * 50
            seen.add(key)
        want.append([w for w, m in zip(run, marks) if not m])
    out = suffixes.drop_repeated_passages(documents(spark, texts)).sort("doc_id").collect()
    assert [row.text.split() for row in out] == want


def test_benchmark_items_are_found_with_edits(spark):
    item = " ".join(words(11, 40))
    typo = item[:50] + "#" + item[51:120] + item[121:]
    texts = [f"before {item.upper()} after", f"x {typo}", item[:60], " ".join(words(12, 300))]
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    got = decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(0, 7, 0), (1, 7, 2)]
    assert [r.doc_id for r in decontamination.drop_contaminated(documents(spark, texts), benchmark).sort("doc_id").collect()] == [2, 3]


def test_short_items_and_items_without_an_id_are_found(spark):
    rows = [(1, "Yes, 42"), (None, "an item that has no id"), (3, "?!"), (4, "no"), (5, None), (6, "")]
    texts = ["He said yes 42 times", "yes 421", "An  item that\nhas no id.", "NO", "nobody", "?!"]
    got = decontamination.benchmark_matches(documents(spark, texts), spark.createDataFrame(rows, "item_id bigint, text string")).collect()
    want = [(0, 1), (2, None), (2, 4), (3, 4)]
    assert sorted(((r.doc_id, r.item_id) for r in got), key=str) == sorted(want, key=str)


def test_large_scores_are_exact(spark):
    rows = [(0, [2.0**22, 3.0, 1.0]), (1, [2.0 * 7**8, 1.0, 0.0]), (2, [2.0 * 7**8, 1.5, 0.5]), (3, [1.5 * 7**8, -1.0, 0.0]), (4, [1e15, 1e15, 0.0])]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    whole = {i: [int(256 * x) for x in v] for i, v in rows}
    got = topk.top_inner_products(vectors.where("vec_id = 0"), vectors).collect()
    scores = {i: min(sum(a * b for a, b in zip(whole[0], whole[i])), 2**63 - 1) for i in range(1, 5)}
    assert 2**60 < scores[3] < scores[1] < scores[2] < scores[4]
    assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == sorted(scores.items(), key=lambda s: -s[1])


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 4]) for i in range(120)] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [1.0])]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:120]}
    got = topk.top_inner_products(vectors.where("vec_id % 10 = 0"), vectors).collect()
    want = []
    for q in range(0, 120, 10):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    assert sorted(map(tuple, got)) == want


def test_url_rules_are_exact(spark):
    urls = [None, "no scheme", "http://A.NET/x", "http://net", "http://planet/", "https://w.example.net/en/1?q", "https://example.net/de/", "x://b.org/fr/#t"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    lists = [spark.createDataFrame([(r,) for r in rules], "rule string") for rules in (url_filter.BLOCKED, url_filter.ALLOWED)]
    got = url_filter.judge_urls(pages, *lists).sort("page_id").collect()
    assert [r.rule for r in got] == [None, None, "net/", None, None, "example.net/en/", "net/", "org/fr/"]
    assert [r.verdict for r in got] == ["allow", "allow", "block", "allow", "allow", "allow", "block", "allow"]


def test_judged_pages_keep_other_columns_and_empty_tables_stay_empty(spark):
    lists = [spark.createDataFrame([(r,) for r in rules], "rule string") for rules in (url_filter.BLOCKED, url_filter.ALLOWED)]
    pages = spark.createDataFrame([("http://a.net/", "b", "a", "k")], "url string, blocking string, allowing string, key string")
    got = url_filter.judge_urls(pages, *lists).first()
    assert (got.blocking, got.allowing, got.key, got.rule, got.verdict) == ("b", "a", "k", "net/", "block")
    assert url_filter.judge_urls(pages.limit(0), *lists).count() == 0


def test_rule_choice_equals_brute_force(spark):
    rng = random.Random(3)
    hosts = [".".join(rng.choices(["a", "b", "net", "x-net"], k=rng.randint(1, 4))) for _ in range(300)]
    urls = [f"http://{host}/{rng.choice(['', 'a', 'a/b', 'ab/c'])}" for host in hosts]
    blocked, allowed = ["net/", "a.net/a/", "b/a", "a.b/"], ["b.net/", "a.net/a", "a/", "a.b/"]

    def verdict(url: str) -> tuple:
        host, path = url.removeprefix("http://").split("/", 1)
        fitting = []
        for rules, blocks in ((blocked, True), (allowed, False)):
            for rule in rules:
                domain, start = rule.split("/", 1)
                if f".{host}".endswith(f".{domain}") and path.startswith(start):
                    fitting.append((len(rule), blocks, rule))
        _, blocks, rule = max(fitting, default=(0, False, None))
        return rule, "block" if blocks else "allow"

    lists = [spark.createDataFrame([(r,) for r in rules], "rule string") for rules in (blocked, allowed)]
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), *lists).collect()
    # Rules of one length can fit only by different hosts or paths, so only their verdicts are compared.
    assert all((len(r.rule or ""), r.verdict) == (len(verdict(r.url)[0] or ""), verdict(r.url)[1]) for r in got)


def test_cascade_answers_exactly_for_a_large_list(spark):
    keys = spark.range(30_000).selectExpr("concat('k', id) AS key", "id % 7 = 0 AS listed")
    cascade = url_filter.FilterCascade(keys.where("listed").select("key"), keys.select("key"))
    assert keys.where(cascade.holds(keys.key) != keys.listed).count() == 0


def test_article_text_leaves_the_rest_of_the_page():
    page = """<title>T</title><nav><a href=x>Home</a> <a href=y>News</a></nav><div class="cookie-notice">We use cookies here</div>
    <article><h1>Head &amp; tail</h1><p>First   <b>bold</b> words<p>Short.<div class="comments"><p>I liked it</div></article>
    <aside><p>Other stories to read today</aside><form><p>Sign up</form><script>var a = "<p>no</p>"</script><footer>&copy; us</footer>"""
    tree = article.block_classifier()
    assert article.main_text(page, tree) == "Head & tail\n\nFirst bold words\n\nShort."
    assert article.main_text(None, tree) == article.main_text("", tree) == ""


@pytest.mark.parametrize(
    "page, text",
    [
        ("<div class='page has-sidebar no-ads'><article><p>Kept here</article></div>", "Kept here"),
        ("<article><header class='entry-header'><h1><a href=x>Linked title of it</a></h1></header><p>Then forty more words</article>", "Linked title of it\n\nThen forty more words"),
        ("<div id=cookieBanner><p>We use them</div><div class=alert>New terms</div><article><p>Kept<div class=adbox>Buy</div></article>", "Kept"),
        ("<article><p hidden>Not shown<p style='display: none'>Nor this<p>Shown</article>", "Shown"),
        ("<body class='tag-social comments-enabled header-fixed'><div class='post category-search'><h1>Head</h1><p>Kept whole</div>", "Head\n\nKept whole"),
        ("<form id=page><nav><a href=x>Home</a></nav><h1>Head</h1><p>An older page with one form around it<footer>Us</footer></form>", "Head\n\nAn older page with one form around it"),
        ("<div class=search-page><div class=menu><a>A</a> <a>B</a></div><main><p>Kept</main><div class=comments><p>" + "I liked it " * 90 + "</div></div>", "Kept"),
        ("<article><p>One &lt;b&gt; two</article><ol class=commentlist><li>First!</ol>", "One <b> two"),
    ],
)
def test_article_text_by_names_of_parts(page, text):
    assert article.main_text(page, article.block_classifier()) == text


def test_words_and_links_of_blocks_decide_about_likely_asides():
    tree, rest = article.block_classifier(), "<article><p>" + "word " * 200 + "</article>"

    def kept(block: str) -> bool:
        return "tested" in article.main_text(f"<div class=promo><p>{block}</div>{rest}", tree)

    assert kept("tested " * 60) and not kept("tested " * 6) and not kept("<a href=x>" + "tested " * 60 + "</a>")


def test_texts_that_repeat_themselves_match_items_that_do():
    index = decontamination.BenchmarkIndex([(1, "a" * 400), (2, "again " * 60 + "end"), (3, "b" * 400)])
    found = index.matches("a" * 9_000 + " " + "again " * 2_000 + "end")
    assert [(item, end - start, edits) for item, start, end, edits in found] == [(1, 400, 0), (2, 363, 0)]


def test_languages_need_letters(spark):
    learnt = documents(spark, [" ".join(words(i, 30)) for i in range(40)])
    texts = [None, "", "12 - 3", "\u0301\u0301", "\u0301a"]  # combining accents alone are no letters
    rows = language.identify_languages(documents(spark, texts), language.fit_languages(learnt)).sort("doc_id").collect()
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["en"]


def test_language_models_keep_every_run_apart_in_one_part_or_many(spark, monkeypatch):
    rng = np.random.default_rng(3)
    signs = ["".join(map(chr, rng.integers(0x4E00, 0x5E00, 20_000))) for _ in range(64)]
    texts = [(i, t, "signs") for i, t in enumerate(signs)] + [(1_000 + i, " ".join(words(i, 200)), "words") for i in range(60)]
    learnt = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    models = language.fit_languages(learnt)
    grams = models.entries.where("kind = 'run' and length = 4 and language = 0")
    assert models.parts == 1 and grams.count() == grams.select("gram").distinct().count() > 1 << 20
    unseen = np.random.default_rng(4).integers(0x6E00, 0x7E00, (1_000, 4)).astype(np.uint64)
    packed = (unseen << np.arange(0, 64, 16, dtype=np.uint64)).sum(1, dtype=np.uint64)
    assert not models.part(0).tables["run", 4].look_up(packed).any()
    asked = documents(spark, [None, "", signs[0][:300], *(" ".join(words(900 + i, 30)) for i in range(20))])
    whole = sorted(language.identify_languages(asked, models).collect(), key=lambda row: row.doc_id)
    assert [row.lang_pred for row in whole] == ["und"] * 2 + ["signs"] + ["words"] * 20
    monkeypatch.setattr(language, "PART_BYTES", 40 << 20)
    split = language.fit_languages(learnt)
    assert split.parts > 1
    parted = sorted(language.identify_languages(asked, split).collect(), key=lambda row: row.doc_id)
    assert [row.lang_pred for row in parted] == [row.lang_pred for row in whole]
    assert [row.cross_entropy for row in parted[2:]] == pytest.approx([row.cross_entropy for row in whole[2:]])


def test_shards_are_gapless_and_near_equal_with_a_hot_text(spark):
    texts = ["hot text " * 20] * 400 + [" ".join(words(i, i % 50)) for i in range(600)]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "octet_length(text) + 1 AS size").withColumn("place", sharding.text_place())
    rows = sharding.equal_shards(docs.drop("text")).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 1000 and len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))


def test_shards_stay_whole_when_ranges_are_few(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 10)
    rows = spark.range(3000).selectExpr("id", "xxhash64(id) AS place", "id % 90 + 1 AS size")
    many = sharding.equal_shards(rows)
    monkeypatch.setattr(sharding, "MAX_RANGES", 5)
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, sharding.equal_shards(rows).collect()))


def test_written_shards_hold_whole_documents_with_clashing_columns(spark, tmp_path):
    clashing = "range size row slot place record first".split()
    docs = odd_documents(spark).selectExpr("*", *(f"'{c}' AS {c}" for c in clashing))
    sharding.write_shards(docs, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.columns == [*docs.columns, "shard"]
    assert back.drop("shard").exceptAll(docs).count() == 0 and back.count() == docs.count()


def test_held_out_languages_and_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98
    truth = spark.read.parquet(f"{folder}/labels.parquet")
    rated = quality.document_quality(spark, folder).where("held_out").join(truth, "doc_id").toPandas()
    assert (rated.predicted == rated.quality).mean() > 0.95 and rated.predicted[rated.quality == 1].mean() > 0.98
