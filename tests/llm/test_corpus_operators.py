"""Operators that compare, learn from or arrange many rows."""

import itertools
import os
import random
import time

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import exact_copies, language, ngram_join, packing, quality_model, wrappers
from tally.llm.components import connected_components
from tests.support import sf_dir


def test_cuckoo_index_grows_and_forgets():
    index = exact_copies.CuckooIndex(buckets=2)
    digests = [os.urandom(32) for _ in range(3000)]
    assert all(index.add(d, i) for i, d in enumerate(digests))
    assert not any(index.add(d, 0) for d in digests)
    assert all(index.remove(d) for d in digests[::2]) and not index.remove(digests[0])
    assert all(d in index for d in digests[1::2]) and not any(d in index for d in digests[::2])
    assert sorted(e[2] for e in index) == [2] * 1500


def test_exact_copies(odd, empty):
    found = {(r.own_id, r.keep_id, r.group_size) for r in exact_copies.find_copies(odd).collect()}
    assert {(1, 2, 2), (2, 2, 2), (4, 5, 2), (5, 5, 2), (3, 3, 1)} <= found
    kept = exact_copies.drop_copies(odd.union(odd))
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 7, 8, 9, 9, 10]
    assert exact_copies.drop_copies(empty).count() == 0


def test_copies_equal_groups_of_equal_texts(spark):
    random.seed(11)
    texts = [None, *("".join(random.choices("aA \n", k=random.randint(0, 4))) for _ in range(2000))]
    ids = random.sample(range(-5000, 5000), len(texts))
    groups = {}
    for i, text in zip(ids, texts, strict=True):
        groups.setdefault(text or "", []).append(i)
    rows = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id bigint, text string")
    found = {(r.own_id, r.keep_id, r.group_size) for r in exact_copies.find_copies(rows).collect()}
    assert found == {(i, max(own), len(own)) for own in groups.values() for i in own}
    assert {r.doc_id for r in exact_copies.drop_copies(rows).collect()} == set(map(max, groups.values()))


def test_forgotten_digests_leave_the_index(odd):
    entries = exact_copies.index_texts(odd)
    gone = entries.filter("group_size > 1")
    left = exact_copies.update_index(entries, gone)
    assert left.count() == entries.count() - gone.count()


def _components(texts):
    """Brute force: all pairs of word-shingle sets."""
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        spans = range(max(1, len(words) - 4)) if words else ()
        sets[i] = {tuple(words[k:k + 5]) for k in spans}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_similar_documents_equal_all_pairs(spark, odd, empty):
    random.seed(5)
    texts = [(100 + i, t) for i, t in enumerate(["one two", "One  two", "three", "", None])]
    for group in range(6):  # chains and stars of edited copies, and unrelated texts with a passage
        base = [f"w{random.randint(0, 500)}" for _ in range(60)]
        for _ in range(25):
            copy = list(base)
            for _ in range(random.randint(0, 4)):
                copy[random.randrange(60)] = f"e{random.randint(0, 9999)}"
            if group % 2:
                base = copy
            texts.append((200 + len(texts), " ".join(copy)))
        texts.append((200 + len(texts), " ".join(base[:30] + [f"u{i}{group}" for i in range(30)])))
    got = ngram_join.link_similar(spark.createDataFrame(texts, "doc_id bigint, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _components(texts)
    kept = ngram_join.keep_one_per_component(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 8, 9, 9, 10]
    assert ngram_join.link_similar(empty).count() == 0


def test_fragments_follow_the_order_of_shingles():
    draw = np.random.default_rng(7)
    hashes = np.unique(draw.integers(0, 2**64, 40_000, np.uint64))
    slots = np.unique(hashes[::4] % np.uint64(ngram_join.SLOTS)).astype(np.int64)
    for total in (0, len(hashes), 10**9):  # levels for a quarter of the shingles, or for none
        busy = slots if total else slots[:0]
        order = ngram_join.order_shingles(busy, 1 + busy % 40, total)
        parts = order.fragments(hashes)
        assert len(parts) == ngram_join.FRAGMENTS
        places = order.places(np.concatenate(parts))
        assert np.all(places[1:] >= places[:-1])
        assert np.array_equal(np.sort(np.concatenate(parts)), hashes)
    everywhere = np.arange(ngram_join.SLOTS)
    full = ngram_join.order_shingles(everywhere, np.where(everywhere % 100, 50, 90), 10**12)
    assert np.mean(full.levels_of(hashes) >= full.frequent) < 0.02


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    draw = np.random.default_rng(5)
    hashes = draw.integers(0, 2**63, 4000, np.uint64)
    for size in (0, 1, 30, 900, 4000):
        one, other = (np.unique(draw.choice(hashes, size)) for _ in range(2))
        bits = ngram_join._sketch(one) ^ ngram_join._sketch(other)
        assert sum(int(b).bit_count() for b in bits.view(np.uint64)) <= len(np.setxor1d(one, other))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {
        **dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100)}


def test_fullest_combination_equals_brute_force():
    random.seed(6)
    for _ in range(200):
        counts = {random.randint(1, 20): random.randint(1, 4) for _ in range(4)}
        items = [n for n, times in counts.items() for _ in range(times)]
        capacity = random.randint(5, 40)
        sums = {sum(c) for k in range(len(items) + 1) for c in itertools.combinations(items, k)}
        chosen = packing.fullest(counts, capacity)
        assert sum(chosen) == max(s for s in sums if s <= capacity)
        assert all(chosen.count(n) <= counts[n] for n in chosen)


def test_packed_sequences_have_no_gaps(odd, empty):
    rows = packing.pack_documents(odd, capacity=64).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= sum(ends.values()) / 64 + 2
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == r.length
        ids.setdefault(r.doc_id, []).extend(r.ids)
    for doc in odd.filter("doc_id <> 9").collect():
        assert ids[doc.doc_id] == packing.token_ids(doc.text).tolist()
    assert packing.pack_documents(empty).count() == 0


PAGE = """<html><head><title>no</title></head><body><div>Site name</div><div><a>Home</a> <a>New</a>
</div><div><h2>Title {0}</h2><p>Text &amp; {0}<br>two<p>Terms apply.</div><div>Subscribe now</div>"""


def test_wrappers_drop_what_pages_of_a_host_share(spark):
    pages = [(i, f"http://x.y/{i}", PAGE.format(i)) for i in range(6)]
    odd = [(10, None, None), (11, "no url", "plain <b>text"), (12, "http://x.y/", ""),
           (13, "http://one/", "<nav>menu</nav><article><h1>T</h1>a < b</article><p>more")]
    rows = spark.createDataFrame(pages + odd, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract_main_text(rows).collect()}
    assert got == {i: f"Title {i}\nText & {i} two" for i in range(6)} | {
        10: "", 11: "plain text", 12: "", 13: "T\na < b"}
    assert wrappers.extract_main_text(rows.limit(0)).count() == 0


def test_noise_is_recognised_at_any_depth():
    deep = "<div>" * 150
    assert wrappers.main_text(f"{deep}<p>Some text.</p><footer>Imprint</footer>") == "Some text."
    pages = [f"{deep}<p>Some text of page {i}.</p><p>Terms apply.</p>" for i in range(3)]
    assert wrappers.template_blocks(pages[0], 3, {0: 1, 1: 3}) == [1]
    assert wrappers.unchanged(wrappers.read_page(pages[1]), pages[0]) == [1]
    assert wrappers.main_text(pages[1], pages[0], (1,)) == "Some text of page 1."
    assert wrappers.main_text("<div>" * 50_000 + "text") == "text"


def test_sections_of_an_article_stay_and_noise_in_it_goes():
    sections = ["section id=related-work", "section id=social-history", "div class=search-results-analysis"]
    noise = ["div class=share-buttons", "div class='related posts'", "div id=related-posts-2"]
    inside = "".join(f"<{name}>{name.split('=')[1]}</{name.split()[0]}>" for name in [*sections, *noise])
    assert wrappers.main_text(f"<article><h1>Title</h1>{inside}</article>") == (
        "Title\nrelated-work\nsocial-history\nsearch-results-analysis")


def test_long_rows_of_siblings_are_aligned_in_good_time():
    def page(count, word):
        return wrappers.read_page("".join(f"<h2>{word}</h2><p>{word} {i}</p>" for i in range(count)) + "<ul></ul>")

    start = time.process_time()
    long, longer = page(9_000, "a").nodes, page(10_000, "b").nodes
    assert len(wrappers.align(long, longer)) == len(long)
    assert time.process_time() - start < 10


ARTICLE = "<article><h1>Title</h1><p>Some text.</p><div class=share>Share</div></article>"


@pytest.mark.parametrize("page", [
    f"<form id='aspnetForm'>{ARTICLE}</form>",
    f"<div class='layout has-sidebar'>{ARTICLE}<div class=sidebar>Menu</div></div>",
    f"<div class='ad'>Buy<div class=related><article>More</article></div>{ARTICLE}",
    f"<main><form id='aspnetForm'>{ARTICLE}</form></main>",
    "<main><h1>Title</h1><div class='ad'><article>Some text.</article></main>",
    "<form id='aspnetForm'><h1>Title</h1><p>Some text.</form>",
    f"{ARTICLE}<div class=comments><article>I like this very much.</article></div>",
    "<aside><article>More</article></aside><h1>Title</h1><p>Some text."])
def test_noise_around_an_article_does_not_hide_it(page):
    assert wrappers.main_text(page) == "Title\nSome text."


def test_held_out_languages_and_quality(spark):
    folder = sf_dir("sf0.01")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.run_language_id(spark, folder).filter("held_out").join(langs, "doc_id")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert found.agg(right).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_model.run_quality_scores(spark, folder).filter("held_out")
    right = F.avg((F.col("quality") == F.col("predicted")).cast("int"))
    assert scored.join(labels, "doc_id").agg(right).first()[0] > 0.95


def test_mixed_and_wordless_texts(spark):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "de"), ("x", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.predict("the dog and the cat")[0] == "en"
    assert [model.predict(t) for t in (None, "", "12 !")] == [("und", 0.0, True)] * 3
    for signs in ("½", "²", "Ⅷ 12", "", None):
        assert model.predict(signs)[0] == language.UNKNOWN
    nothing = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict("text")[0] == "und"


@pytest.mark.parametrize("rows", ["odd", "empty"])
def test_pipeline_stages_keep_columns(spark, request, rows):
    docs = request.getfixturevalue(rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, "")
        assert docs.columns == columns
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert all(len(row.ids) == row.length for row in packed.collect())


def test_quality_of_odd_texts_and_without_labels(spark, odd, empty):
    scored = quality_model.with_features(odd.union(odd))
    assert scored.count() == 2 * odd.count() and quality_model.with_features(empty).count() == 0
    nothing = spark.createDataFrame([], "doc_id bigint, features array<int>, quality int")
    model = quality_model.fit_quality(nothing)
    assert all(0 <= model.score(text) <= 1 for text in (None, "", "word", "x " * 100_000))
