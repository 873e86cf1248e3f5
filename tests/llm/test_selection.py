"""Source mixing, quality rules and page text."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from shelfcast.llm import mixing, pages, quality

from .conftest import make_docs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_mix_meets_its_targets(spark, no_docs):
    draw = np.random.default_rng(2)
    sources = ["b", None, "a", "é", "", "b", "b"]
    texts = [" ".join(["w"] * int(n)) for n in draw.integers(0, 90, 700)] + [None, ""]
    docs = make_docs(spark, texts, sources)
    rows = mixing.repetitions(docs, (3, 1, 2), 1.5, 2.0).select("doc.doc_id", "doc.source", "size", "target", "copies").toPandas()
    assert rows.sort_values("doc_id")["size"].tolist() == [len(WORD.findall(x or "")) for x in texts]
    sizes = Counter()
    for i, text in enumerate(texts):
        sizes[sources[i % 7]] += len(WORD.findall(text or ""))
    order = ["", "a", "b", "é", None]
    weight = {x: (3, 1, 2)[i % 3] for i, x in enumerate(order)}
    clamped: set = set()
    while True:  # the rule, step by step
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[x] for x in clamped)) / sum(weight[x] for x in order if x not in clamped)
        above = {x for x in order if x not in clamped and level * weight[x] > 2 * sizes[x]}
        if not above:
            break
        clamped |= above
    assert clamped
    for source, group in rows.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        target = 2 * sizes[source] if source in clamped else level * weight[source]
        assert np.allclose(group.target, target)
        assert abs((group.copies * group["size"]).sum() - target) <= 45
    assert rows.copies.max() <= 2
    mixed = mixing.mix(docs, (3, 1, 2), 1.5, 2.0)
    assert mixed.columns == docs.columns and mixed.count() == rows.copies.sum()
    assert mixing.mix(no_docs, (3, 1, 2), 1.5, 2.0).count() == 0


def test_sources_of_few_documents_meet_their_targets(spark):
    """No change of one or two documents of a source would come nearer to its target."""
    draw = np.random.default_rng(6)
    names = [f"s{i:02}" for i in range(26) for _ in range(i + 5)]
    rows = [(i, " ".join(["w"] * int(n)), x) for i, (x, n) in enumerate(zip(names, draw.lognormal(4, 1, len(names)) + 1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.repetitions(docs, (3, 1, 2), 1.5, 2.0).select("doc.source", "size", "target", "copies").toPandas()
    for _, group in found.groupby("source"):
        missing = group.target.iloc[0] - (group.copies * group["size"]).sum()
        whole = int(group.target.iloc[0] // group["size"].sum())
        change = np.where(group.copies > whole, -1, 1) * group["size"].to_numpy()
        pairs = np.triu(change[:, None] + change, 1)
        nearest = min(np.abs(missing - change).min(), np.abs(missing - pairs).min())
        assert abs(missing) <= max(nearest, group["size"].sum() / 32) + 1e-6


def test_quality_counts(spark, docs, no_docs, texts):
    found = {x.doc_id: x for x in quality.quality_report(docs).collect()}
    for doc, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        n = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if n[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        row = found[doc]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == {k for k, x in found.items() if x.kept}
    assert quality.quality_report(no_docs).count() == 0 and quality.keep_good(no_docs).count() == 0


def test_bad_hosts_lose_what_breaks_a_softer_rule(spark):
    clean = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(10)]
    symbols = [f"{x} {'# ' * 20}" for x in clean]
    good = make_docs(spark, clean * 9 + symbols[:1], ["good"])
    bad = make_docs(spark, clean[:2] + symbols * 9, ["bad"])
    found = quality.quality_report(good.union(bad).withColumnRenamed("source", "site"), host_col="site").toPandas()
    assert found.groupby("failed").kept.sum().to_dict() == {False: 92, True: 1}
    assert not found.base_failed.any()


def test_tree_learns_its_table():
    rows, labels = pages.labelled_blocks()
    tree = pages.train_tree(rows, labels)
    assert np.mean([pages.is_main(tree, x) for x in rows] == labels.astype(bool)) > 0.97


def test_held_out_layouts():
    """Each labelled page is classified by a tree that hasn't seen it."""
    table = pages.Path(pages.__file__).with_name("labelled_blocks.txt").read_text().split("\n\n")
    right = total = 0
    for i in range(len(table)):
        rows, labels = pages.labelled_blocks(table[i])
        tree = pages.train_tree(*pages.labelled_blocks("\n\n".join(table[:i] + table[i + 1:])))
        right += sum(pages.is_main(tree, x) == bool(y) for x, y in zip(rows, labels))
        total += len(labels)
    assert right / total > 0.85


def test_names_are_hints():
    """Made-up pages: names of an element that tell of something else, text within a sentence, and pages without names."""
    tree, text = pages.train_tree(*pages.labelled_blocks()), "Rivers carry sand and stones down to the sea, where they build up land over many years."
    for opened in ('article class="post ad-free"', 'div id="content" class="story search-hit"', 'main class="notice"'):
        assert pages.main_text(f"<nav><a>Home</a></nav><{opened}><p>{text}</p></{opened.split()[0]}>", tree) == text
    for opened in ('div class="ad-content"', 'article class="comment"', 'div class="sidebar content"', 'div class="main-menu"'):
        assert pages.main_text(f"<article><p>{text}</p></article><{opened}><p>{text}</p></{opened.split()[0]}>", tree) == text
    inside = "<article><p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then <svg><title>no</title></svg>press <button>Go</button> twice.</p><button>Share</button></article>"
    assert pages.main_text(inside, tree) == "If x=2 then press Go twice."


def test_pages_without_names():
    """Layouts drawn at random, none of which is in the table: menu, notice, text, further links and owner."""
    tree, draw, right, total = pages.train_tree(*pages.labelled_blocks()), np.random.default_rng(4), 0, 0
    for i in range(60):
        tag = ("div", "p", "section")[i % 3]
        sizes = draw.integers(12, 110, 6)
        main = [" ".join(f"w{k}" for k in range(n)) for n in sizes]
        links = [f"<{tag}><a href='x'>{'more ' * int(n)}</a></{tag}>" for n in draw.integers(1, 9, 8)]
        notice = f"<{tag}>This site uses cookies {'to work ' * int(draw.integers(1, 12))}</{tag}>"
        html = "".join([*links[:4], notice, "<h1>On rivers and seas</h1>", *[f"<{tag}>{x}</{tag}>" for x in main], *links[4:], f"<{tag}>© 2020 The owner</{tag}>"])
        found = pages.main_text(html, tree).split("\n\n")
        wanted = ["On rivers and seas", *main]
        right += len(set(found) & set(wanted))
        total += len(set(found) | set(wanted))
    assert right / total > 0.95


def test_page_text(spark):
    page = """<html><head><title>T</title><script>if (a < b) x("</p>")</script></head><body class="has-sidebar">
    <header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div id="cookieBanner">We use cookies here</div>
    <article><h1>Cats &amp; dogs</h1><!-- ad --><p>One\n two&nbsp;three<br>four</p><p>Short.<p>Open <b>bold <a href="x">link</a> end</p></article>
    <section class="comments"><p>A reader says a lot of things about cats here.</p></section><footer>&copy; 2020</footer>"""
    rows = [(1, "u", page, 0), (2, None, None, 0), (3, "u", "", 0), (3, "u", "", 0), (4, "u", "<p>a < b &lt;c</p", 0), (5, "u", "<div><<<>>", 0)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    texts = {x.page_id: x.text for x in found}
    assert texts[1] == "Cats & dogs\n\nOne two three four\n\nShort.\n\nOpen bold link end"
    assert texts[2] == texts[3] == "" and texts[4].startswith("a < b <c") and len(found) == 6
    assert all(x.n_chars == len(x.text) for x in found)
