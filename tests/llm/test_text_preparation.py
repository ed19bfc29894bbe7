"""Each operator on small made-up tables, against plain Python, with odd rows among them."""

from __future__ import annotations

import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postflow.llm import batches, embedding_links, fingerprints, main_text, mixing, near_duplicates, packing, quality, repeated_spans, token_counts, token_files, words
from postflow.llm.encoding import encoder, read_model, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key_1 int, name string, hash int"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ta", "ri", "so", "mé", "lu"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, exact and near copies, null and blank texts, a long one, repeated rows, a null id and source."""
    rng = random.Random(5)
    texts = [_prose(rng, rng.randint(3, 300)) for _ in range(60)]
    texts += [texts[3], texts[4], texts[5] + " end", "Start " + texts[6], None, "", " \n\t ", "x", "ab " * 4000, _prose(rng, 9000)]
    texts += [_prose(rng, 30) + texts[9][:700] + _prose(rng, 30), "TEXT in CAPS", "text in caps"]
    out = [(i, t, "en", rng.choice(["a", "b", None]), len(t or ""), "r", 1, "n", 2) for i, t in enumerate(texts)]
    return [*out, out[7], (None, "no id here", None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None, width: int) -> frozenset:
    found = [w.translate({i: i + 32 for i in range(65, 91)}) for w in WORD.findall(text or "")]
    if len(found) < width:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[i : i + width]) for i in range(len(found) - width + 1))


def _components(n: int, links) -> list[int]:
    parent = list(range(n))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        parent[root(a)] = root(b)
    return [root(i) for i in range(n)]


def test_word_hashes_do_not_depend_on_place_or_case():
    long = "y" * 5000
    column = pa.array(["One two", None, "", f"x{'z' * (1 << 20)} TWO {long}", f"two one {long}"])
    hashes, first, _ = words.word_hashes(column)
    assert first.tolist() == [0, 2, 2, 2, 5, 8]
    assert hashes[1] == hashes[3] == hashes[5] and hashes[0] == hashes[6] and hashes[4] == hashes[7]
    assert len(set(hashes.tolist())) == 4


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_the_librarys(name):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "a", "don't", "'s", " é", "ß,", "日本", "<|endoftext|>", "</s>", "▁", "12,3", "!!", "\0", "I'LL", " Å", "b "]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(3000))]
    path = tokenizer_path(name)
    if name.endswith("model"):
        from sentencepiece import SentencePieceProcessor

        want = SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])
    else:
        from tokenizers import Tokenizer

        want = [x.ids for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    ids, first = encoder(read_model(path)).tokens(*words.utf8(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == want


def test_token_counts(docs, empty, rows):
    got = token_counts.token_counts(docs, tokenizer_path("piece_bpe_32k.model"), limit=50).collect()
    assert sorted((r.doc_id or -1, r.n_bytes) for r in got) == sorted((r[0] or -1, len((r[1] or "").encode())) for r in rows)
    assert all(r.over_limit == (r.n_tokens > 50) and (r.n_tokens > 0) == (r.n_bytes > 0) for r in got)
    assert token_counts.token_counts(empty, tokenizer_path("piece_bpe_32k.model")).count() == 0


def test_fingerprints(spark, docs, rows, empty):
    marked = fingerprints.with_fingerprint(docs.select("doc_id", "text"), "text", "f", kept=1.0).collect()
    assert all(len(r.f) == len({tuple(x) for x in _cased(r.text)}) for r in marked)
    assert fingerprints.with_fingerprint(empty, "text", "f").count() == 0

    # Made-up passages: a part of a text has no hash that the text lacks, and texts together have the hashes of all.
    text = _prose(random.Random(8), 400).split()
    parts = [" ".join(text[i : i + n]) for n in (3, 6, 9, 200) for i in range(0, 200, 7)]
    pairs = spark.createDataFrame([(" ".join(text), x) for x in parts], "whole string, part string")
    pairs = fingerprints.with_fingerprint(fingerprints.with_fingerprint(pairs, "whole", "a"), "part", "b")
    for r in pairs.select("*", fingerprints.likeness("a", "b").alias("near")).collect():
        assert r.near == (1.0 if r.b else None) or len(r.part.split()) < fingerprints.WORDS
    halves = spark.createDataFrame([(" ".join(text[:200]), " ".join(text[196:]), " ".join(text))], "x string, y string, both string")
    for name in ("x", "y", "both"):
        halves = fingerprints.with_fingerprint(halves, name, f"{name}_f")
    r = halves.first()
    assert sorted({*r.x_f, *r.y_f}) == r.both_f
    assert 60 < len(r.both_f) < 140  # about a quarter


def _cased(text: str | None) -> list:
    found = WORD.findall(text or "")
    return [found[i : i + 5] for i in range(len(found) - 4)] or ([found] if found else [])


def test_near_duplicates(docs, empty, rows):
    sets = [_shingles(r[1], 4) for r in rows]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    group = _components(len(sets), links)
    low = {g: min(r[0] for r, x in zip(rows, group, strict=True) if x == g and r[0] is not None) for g, r in zip(group, rows, strict=True) if r[0] is not None}
    want = sorted((str(r[0]), len(s), str(low.get(g))) for r, s, g in zip(rows, sets, group, strict=True))
    got = near_duplicates.near_duplicates(docs, width=4).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want
    kept = near_duplicates.drop_near_duplicates(docs, width=4)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + sum(not s for s in sets)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_chunk_keys_find_all_signatures_within_the_distance():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 16, (300, near_duplicates.SYMBOLS)).astype(np.uint16)
    two = one.copy()
    for row in two:
        row[rng.choice(near_duplicates.SYMBOLS, 11, replace=False)] ^= 1
    assert (near_duplicates.chunk_keys(one) == near_duplicates.chunk_keys(two)).any(axis=1).all()


def test_links_within_a_crowded_key():
    """Made-up sets in a chain: each is near the next one only."""
    sets = [np.arange(i, i + 40, dtype=np.uint64) for i in range(0, 100, 4)]
    want = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    assert ((near_duplicates.common_shingles(sets) == want) | np.eye(len(sets), dtype=bool)).all()


def test_sets_are_compared_with_those_that_share_a_key(spark, monkeypatch):
    """Made-up sets in a chain, with one key that many of them have: all pairs of a key meet, and few others."""
    monkeypatch.setattr(near_duplicates, "PAIR_BLOCK", 20)
    keys = {i: {i, i + 1} | ({-1} if i % 10 == 0 else set()) for i in range(1000)}
    rows = [(k, bytes([i >> 8, i & 255]), bytes([i >> 8, i & 255])) for i, ks in keys.items() for k in ks]
    groups = {}
    for r in near_duplicates.compared_groups(spark.createDataFrame(rows, "key long, set_id binary, component binary")).collect():
        groups.setdefault((r.low, r.high), set()).add(int.from_bytes(r.set_id))
    met = {(a, b) for g in groups.values() for a in g for b in g if a < b}
    assert {(a, b) for a in keys for b in keys if a < b and keys[a] & keys[b]} <= met
    assert len(met) < 10_000 and max(map(len, groups.values())) < 100


def test_token_files(spark, docs, rows, tmp_path):
    path, model = f"{tmp_path}/tokens", tokenizer_path("byte_bpe_50k.json")
    token_files.write_tokens(docs, path, model, end_id=2)
    got = sorted(token_files.read_token_index(spark, path).collect(), key=lambda r: r.start)
    from tokenizers import Tokenizer

    order = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or ""))
    ids = [[*x.ids, 2] for x in Tokenizer.from_file(model).encode_batch([r[1] or "" for r in order], add_special_tokens=False)]
    starts = np.cumsum([0, *map(len, ids[:-1])]).tolist()
    assert [tuple(r) for r in got] == [(r[0], s, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for r, s, x in zip(order, starts, ids, strict=True)]

    named = {r[0]: x for r, x in zip(order, ids, strict=True) if r[0] not in (None, 7)}  # document 7 is there twice
    wanted = [(doc, place) for doc, x in named.items() for place in {0, len(x) // 2, len(x) - 1}]
    asked = spark.createDataFrame([*wanted, (3, -1), (3, 10**6), (12345, 0), (None, 0)], "doc_id long, place int")
    assert sorted(map(tuple, token_files.read_tokens(asked, path).collect())) == sorted((doc, place, named[doc][place]) for doc, place in wanted)


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_single_ids_are_read_in_place(n):
    ids = np.random.default_rng(n).integers(0, [1 << 8, 1 << 16, 1 << 32], (n, 3)).ravel()[:n].astype(np.uint32)
    packed = token_files.pack_ids(ids)
    assert token_files.unpack_ids(packed).tolist() == ids.tolist()
    assert [token_files.id_at(packed, i) for i in range(n)] == ids.tolist()
    with pytest.raises(IndexError):
        token_files.id_at(packed, n)


def test_mix(spark, docs, empty, rows):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 500)], "source string, source_size long")
    got = {r.source: round(r.target, 6) for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == {"a": 200.0, "b": 1195.0, "c": 20.0, None: 1000.0}
    assert sum(got.values()) == pytest.approx(1.5 * 1610)
    sized, plan = mixing.mix_plan(docs)
    taken = sized.join(plan, "name").select("name", "doc_id", "size", "target", (F.col("size") * mixing._times()).alias("taken")).toPandas()
    assert (taken.taken <= 2 * taken["size"]).all() and len(taken) == len(rows)
    largest = taken.groupby("name")["size"].max()
    assert ((taken.groupby("name").taken.sum() - taken.groupby("name").target.first()).abs() <= largest).all()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == taken.taken.sum()
    assert mixing.mixed_documents(empty).count() == 0


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_spans(docs, rows, crowded):
    length = 60
    texts = [(r[1] or "").encode() for r in rows]
    seen: dict[bytes, int] = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    want = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        if gone.any():
            want.append((int(gone.sum()), bytes(np.frombuffer(text, np.uint8)[~gone])))
    got = repeated_spans.shortened_texts(repeated_spans._keyed(docs), length, anchor=20, crowded=crowded).collect()
    assert {(r.n_removed, bytes(r.kept)) for r in got} == set(want)


def test_repeats_leave_whole_characters(docs, empty):
    kept = repeated_spans.remove_repeats(docs, 201)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert kept.where("text is null").count() == 1
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_packing(docs, empty, rows):
    got = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    used = got.groupby("sequence_id")["length"]
    assert used.sum().max() <= 256 and (used.cumsum() - got["length"] == got["offset"]).all()
    assert len(used) <= got["length"].sum() // 256 + 2
    assert (got[got.piece == 0].shape[0]) == len(rows)
    assert packing.pack_documents(empty, tokenizer_path("word_bpe_49k.json"), end_id=1).count() == 0


def test_pair_replaces_the_smallest_document():
    sequence, _ = packing.pack(np.array([60, 30, 25, 13]), 100)
    assert sequence.tolist() == [0, 1, 0, 0]  # 60 + 30 leaves 10; 60 + 25 + 13 leaves 2


def test_main_text(spark):
    page = """<header>Top <a href="/">Home</a></header><div class="cookie-notice">We use cookies here, for many good reasons and more.</div>
        <article><header><h1>A &amp; B</h1></header><p>First   one, a < b.<p>Second&nbsp;<b>one</b><script>var x = "<p>";</script><ul><li>item</ul>
        <form>Name <input></form></article><div id="comments"><p>A reader's comment that is long, with a lot of words in it.</p></div><footer>End"""
    table = spark.createDataFrame([(1, "u", page, 3), (2, None, None, 3), (3, "v", "", None)], "page_id long, url string, html string, text int")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.page_texts(table).collect()}
    want = "A & B\n\nFirst one, a < b.\n\nSecond one\n\nitem"
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content-sidebar-wrap"><article><p>Short text.</p></article><div class="sidebar"><p>Other</p></div></div>',
        '<div class="layout has-sidebar"><main><p>Short text.</p></main><div id="comments"><div class="content">Other</div></div></div>',
        '<article class="post tag-search"><p>Short text.</p><div class="post-comments"><article class="comment-body">Other</article></div></article>',
        '<div class="page-with-sidebar"><div class="entry-content"><p>Short text.</p></div></div>',
    ],
)
def test_main_text_in_wrappers_named_after_other_parts(page):
    assert main_text.main_text(page) == "Short text."


def test_short_paragraphs_of_a_page_without_marked_main_text():
    page = '<body><nav><a href="/">Home</a></nav><p>Who is there?</p><p>Nobody.</p><div class="sidebar"><p>Other</p></div><p>Oh.</p><footer>End</footer></body>'
    assert main_text.main_text(page) == "Who is there?\n\nNobody.\n\nOh."


ARTICLE = (
    "<p>The river rose again in the night, and by morning the lower road was under water.</p>"
    "<p>Nobody in the village had seen it so high since the spring of the long rains.</p>"
    "<p>They carried the sheep over the bridge, two at a time, and counted them on the other side.</p>"
)
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News and weather</a></li></ul></nav>'
READERS = '<div class="comments"><h3>Comments</h3><div class="comment-body"><p>What a flood that was, I still remember how my uncle lost his barn.</p></div></div>'


# Layouts made up after common ones; each holds the three paragraphs of ARTICLE as its main text.
@pytest.mark.parametrize(
    "page",
    [
        f'<body><form id="aspnetForm"><input type="hidden">{MENU}<div id="MainContent">{ARTICLE}</div></form><footer>Contact us</footer></body>',
        f'<form id="form1"><div class="header">Site</div>{ARTICLE}</form>',
        f'{MENU}<article style="overflow:hidden">{ARTICLE}</article>',
        f'<article aria-hidden="false">{ARTICLE}</article>{READERS}',
        f'<article data-x="hidden gems">{ARTICLE}</article>',
        f'<div class="elementor-widget elementor-widget-theme-post-content"><div class="elementor-widget-container">{ARTICLE}</div></div><div class="widget">Tags: rain</div>',
        f'<article><svg class="icon"/>{ARTICLE}</article><aside><svg><path d="M0"/></svg>Other stories</aside>',
        f'<div class="content-sidebar-wrap"><main class="content">{ARTICLE}</main><aside class="sidebar">Subscribe to our letter today</aside></div>',
        f'<div id="page"><div id="content"><div class="post hentry">{ARTICLE}<div class="post-navigation"><a href="1">Older</a></div></div></div>{READERS}</div>',
        f'<table><tr><td width="120"><a href="a">Archive</a><br><a href="b">Links</a></td><td>{ARTICLE}</td></tr></table>',
        f'<div class="storyBody">{ARTICLE}</div><div class="shareTools">Share this page with all your friends</div>',
        f'<div class="container"><div class="row"><div class="col-md-8">{ARTICLE}</div><div class="col-md-4 sidebar"><p>About the author of these pages</p></div></div></div>',
        f'<section role="main">{ARTICLE}</section><section role="complementary"><p>More from the region, every day at eight.</p></section>',
        f'<div class="has-cookie-notice"><div class="cookie-notice">We use cookies for many good reasons. <button>Accept</button></div><div class="text">{ARTICLE}</div></div>',
        f'<article class="post tag-search category-comments no-sidebar">{ARTICLE}</article>',
        f'<div class="page-with-sidebar"><div class="entry-content">{ARTICLE}</div><div class="entry-footer">Posted in weather by the editor</div></div>',
        f'<!-- <article>old</article> --><div>{ARTICLE}</div><script>document.write("<p>Buy now</p>")</script><noscript>Please enable scripts</noscript>',
        f'<main><header><a href="/rain">Rain</a></header>{ARTICLE}<footer>Filed under weather</footer></main>',
        f'<body class="modal-open">{MENU}{ARTICLE}<div class="modal" style="display: none"><p>Sign up now and never miss any story from the village again.</p></div></body>',
        f'<div class="widget-area"><div class="article-body">{ARTICLE}</div></div><div class="related-posts"><a href="x">The day the bridge fell</a></div>',
        f'<div hidden>Draft of a text that nobody should read, not even the editors.</div><article>{ARTICLE}</article>',
        f'<section class="banner-layout">{ARTICLE}</section><ul class="pagination"><li><a href="2">2</a></li></ul>',
        f"<article>{ARTICLE}</article><section class='reader-comments'><article><p>I was there, and it was even worse than you say here.</p></article></section>",
    ],
)
def test_main_text_of_common_layouts(page):
    assert main_text.main_text(page) == ARTICLE.removeprefix("<p>").removesuffix("</p>").replace("</p><p>", "\n\n")


def test_large_pages_take_time_in_proportion():
    """Blocks of all lengths and kinds, so that many of them are left for the flow."""
    rng = random.Random(3)
    cells = [rng.choice(["<td>%s</td>", "<li><a>%s</a></li>", "<p>%s</p>", "<div>%s</div></div><div>"]) % _prose(rng, rng.randint(1, 40)) for _ in range(8000)]
    start = time.process_time()
    assert main_text.main_text("".join(cells))
    assert time.process_time() - start < 5


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(8)
    for _ in range(50):
        costs = [rng.randint(-9, 9) for _ in range(6)]
        edges = [(i, j, rng.randint(0, 6)) for i in range(6) for j in range(i)]

        def total(labels, costs=costs, edges=edges):
            return sum(max(0, -c) if x else max(0, c) for c, x in zip(costs, labels, strict=True)) + sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(total([bool(k >> i & 1) for i in range(6)]) for k in range(64))
        assert total(main_text.minimum_cut(costs, edges)) == best


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE", 7)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 9))
    vectors = [(base[i % 12] + rng.normal(size=9) * 0.08 * (i % 3)).tolist() for i in range(90)]
    vectors += [None, [], [0.0] * 9, [float("nan")] * 9, [None] * 9, vectors[0], vectors[0], vectors[1][:5]]
    rows = [(i, v, None if i % 17 == 5 else i % 2, "x") for i, v in enumerate(vectors)]
    usable = [i for i, v, label, _ in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]

    def close(i, j):
        a, b = np.array(vectors[i]), np.array(vectors[j])
        return rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98

    links = [(i, j) for i in usable for j in usable if i < j and close(i, j)]
    group = _components(len(rows), links)
    want = [(i, sum(i in x for x in links), group.index(group[i])) for i in range(len(rows))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    got = embedding_links.embedding_links(table)
    assert links and sorted((r.vec_id, r.n_links, r.component_id) for r in got.collect()) == want
    assert embedding_links.embedding_links(table.limit(0)).count() == 0


def test_quality(spark, sf001, docs, empty):
    """Scorers fitted with half of the labels find junk and insults under the other half."""
    table, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    got = quality.scored_documents(table, labels.where("doc_id % 2 = 0")).select("row.doc_id", "accepted")
    held = got.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    good = (held.quality == 1) & (held.toxic == 0)
    assert held.accepted[good].mean() > 0.98
    assert held.accepted[held.quality == 0].mean() < 0.1
    assert held.accepted[held.toxic == 1].mean() < 0.5
    kept = quality.accepted_documents(docs, labels.limit(0))
    assert kept.columns == docs.columns and kept.where("text is null").count() == 1
    assert quality.accepted_documents(empty, labels).count() == 0


def test_quality_sends_each_text_to_python_once(spark, docs):
    """Scoring holds a batch of whole rows in memory, so its input has the table's columns and no second copy of the text."""
    scored = quality.scored_documents(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    sent = scored._jdf.queryExecution().analyzed().children().head().output()
    assert [sent.apply(i).name() for i in range(sent.size())] == docs.columns


def test_long_texts_come_to_python_in_small_batches(spark):
    """Made-up texts of up to 60 KB, some of them null or empty; 24 MB in one partition."""
    table = spark.range(0, 1000, 1, 1).selectExpr("if(id % 7 = 0, null, id) AS doc_id", "if(id % 5 = 0, null, repeat('é', int(id % 11 * 3000))) AS text")
    sent = batches.spaced(table)
    assert sent.mapInArrow(batches.without_spaces, table.schema).collect() == table.collect()
    sizes = sent.mapInArrow(lambda parts: (pa.RecordBatch.from_pydict({"n": [x.nbytes]}) for x in parts), "n long")
    assert max(r.n for r in sizes.collect()) < 6_000_000
    scored = quality.scored_documents(table, table.selectExpr("doc_id", "0 AS toxic"))
    assert "explode" in scored._jdf.queryExecution().analyzed().toString()


def test_all_telling_words_are_found(spark):
    """Made-up texts, of which the toxic ones share 6,000 words."""
    insults = " ".join(f"{i:04}z" for i in range(6000))
    table = spark.createDataFrame([(insults, 1)] * 20 + [("plain words", 0)] * 20, "text string, toxic int")
    found, heads = quality.telling_words(table)
    buckets, _ = quality.hashed_words(*words.utf8(pa.array([insults])))
    assert set(found) == set(buckets[:, 0]) and set(heads) == set(buckets[:, 1])


def test_rare_insults_count(spark):
    """A made-up insult that 12 of 40,000 made-up texts have; labels show it in 8 of these."""
    rare = F.col("doc_id") % 3400 == 7
    text = F.concat_ws(" ", *(F.concat(F.lit(k), F.abs(F.hash("doc_id", F.lit(k))) % 50) for k in "abcdef"), F.when(rare, "zorglewit"))
    table = spark.range(40_000).withColumnRenamed("id", "doc_id").withColumn("text", text)
    labels = table.where((rare & (F.col("doc_id") < 27_000)) | (F.col("doc_id") % 200 == 1)).select("doc_id", rare.cast("int").alias("toxic"))
    rejected = quality.scored_documents(table, labels).where("not accepted").select("row.doc_id")
    assert sorted(r.doc_id for r in rejected.collect()) == list(range(7, 40_000, 3400))


def test_pipeline(spark, sf001):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, sf001)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    share = packed.select("doc_id").distinct().count() / documents.count()
    assert 0.4 < share < 0.9
