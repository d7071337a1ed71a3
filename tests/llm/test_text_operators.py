"""Operators on texts against plain-Python versions, on small rows made up for the tests."""

import os
import random
import time
import re
import zlib

import numpy as np
import pytest

from fulltime.llm import benchmark_index, html_text, line_quality, shingle_join, token_counts, toxicity

DOCS = "doc_id long, text string, source string, size string, shard string, n string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "s", "x", "y", "z") for i, t in zip(ids, texts)], DOCS)


def prose(g, words, vocabulary=4000):
    return " ".join(f"w{g.randrange(vocabulary)}" for _ in range(words))


def edited(g, text, share):
    return " ".join(f"e{g.random()}" if g.random() < share else w for w in text.split(" "))


def expected_groups(rows):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if group[i] != group[j] and a and b and 100 * len(a & b) >= 75 * len(a | b):
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = [new if x == old else x for x in group]
                    changed = True
    smallest = {}
    for k, (i, _) in zip(group, rows):
        smallest[k] = min(smallest.get(k, i), i)
    return sorted((i, len(s), smallest[k]) for (i, _), s, k in zip(rows, sets, group))


def test_near_duplicates_match_all_pairs(spark):
    g = random.Random(1)
    texts = [None, "", " \t ", "a b", "A  B", "a b c d e", prose(g, 3000)]
    for _ in range(6):
        base = prose(g, g.choice([30, 80, 200]))
        texts += [base, base.upper(), *[edited(g, base, g.choice([0.01, 0.03, 0.06])) for _ in range(12)]]
    ids = [*range(50, 50 + len(texts) - 1), 50]  # the last row repeats an id with another text
    found = shingle_join.near_duplicates(documents(spark, texts, ids)).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == expected_groups(list(zip(ids, texts)))
    assert shingle_join.near_duplicates(documents(spark, [])).count() == 0


def test_benchmark_passages_match_a_scan(spark):
    g = random.Random(2)
    items = [(1, prose(g, 40, 60)), (2, "Short, item!"), (3, None), (None, prose(g, 20)), (4, "..."), (1, prose(g, 12))]
    texts = [None, "", "a short-item b", items[0][1][:120], prose(g, 50) + " " + items[0][1].upper() + " x",
             f"{prose(g, 5)} {items[5][1]} {items[5][1]}", prose(g, 4000, 60)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    expected = []
    for i, t in enumerate(texts):
        own, hit, which = words(t), set(), set()
        for item, text in items:
            w = words(text) if item is not None else []
            for k in range(max(1, len(w) - 9) if w else 0):
                part = w[k:k + 10]
                for p in range(len(own) - len(part) + 1):
                    if own[p:p + len(part)] == part:
                        hit |= set(range(p, p + len(part)))
                        which.add(str(item))
        expected.append((i, len(own), sorted(hit), sorted(which)))
    tests = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    segments = benchmark_index.index_documents(docs, docs.doc_id)
    found = benchmark_index.find_passages(segments, tests).collect()
    assert sorted((r.doc_key, r.n_words, sorted(r.hits), r["items"]) for r in found) == expected
    assert not any(r.hits for r in benchmark_index.find_passages(segments, tests.limit(0)).collect())


def test_benchmark_near_match(spark):
    item = "one two three four five six seven eight nine ten"
    docs = documents(spark, [item.replace("five", "5"), item])
    found = benchmark_index.find_passages(benchmark_index.index_documents(docs, docs.doc_id),
                                          spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted((r.doc_key, r["items"], r.near) for r in found.collect()) == [(0, [], ["7"]), (1, ["7"], [])]


def test_token_counts_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    g = random.Random(3)
    signs = [*"aAbßsLlΣσİéÉ́ \t\n\x1c\x85\xa0٣3<😀中가ﬁ'²_-\x00", "<|endoftext|>", "'ll", "ing", "tion"]
    texts = [None, "", "x" * 5000, *["".join(g.choices(signs, k=g.randint(0, 30))) for _ in range(400)]]
    library = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 20)
                for i, t in enumerate(texts)]
    assert sorted(map(tuple, token_counts.count_tokens(documents(spark, texts), path, 20).collect())) == expected


def labelled(spark, good, bad):
    docs = documents(spark, good + bad + [None, ""])
    rows = [(i, int(i < len(good))) for i in range(len(good + bad))]
    return docs, rows


def test_quality_separates_held_out_documents(spark):
    g = random.Random(4)
    clean = ["\n".join(f"{prose(g, 12)}." for _ in range(g.randint(1, 6))) for _ in range(80)]
    noisy = [re.sub(r" ", "%%% ", t) if i % 2 else t.upper().replace(" ", "!! ") for i, t in enumerate(clean)]
    docs, rows = labelled(spark, clean, noisy)
    labels = spark.createDataFrame([r for r in rows if r[0] % 4], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in line_quality.score_quality(docs, line_quality.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == bool(y) for i, y in rows if i % 4 == 0)
    assert scores[len(rows)] == scores[len(rows) + 1] == 0
    untrained = line_quality.train(docs, labels.limit(0))
    assert untrained.score([b"a line"])[0] == pytest.approx(0.5)


def test_chain_marginals_match_enumeration():
    g = np.random.default_rng(5)
    counts, links = np.array([3, 0, 1, 4]), g.normal(size=(2, 2))
    evidence = g.normal(size=8)
    good, expected = line_quality.chain(evidence, counts, links)
    start, moves = 0, np.zeros((2, 2))
    for n in counts:
        paths = [[(k >> i) & 1 for i in range(n)] for k in range(2**n)]
        weight = np.array([np.exp(sum(evidence[start + i] * y for i, y in enumerate(p)) + sum(
            links[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        weight /= weight.sum()
        for i in range(n):
            assert good[start + i] == pytest.approx(sum(w for w, p in zip(weight, paths) if p[i]))
        for w, p in zip(weight, paths):
            for a, b in zip(p, p[1:]):
                moves[a, b] += w
        start += n
    assert expected == pytest.approx(moves)


def test_toxicity_finds_held_out_documents(spark):
    g = random.Random(6)
    clean = [prose(g, 60) for _ in range(120)]
    insulted = [f"{t} {g.choice(['blockhead', 'Blockheads', 'nitwit'])} {prose(g, 5)}" for t in clean]  # made-up insults
    docs, rows = labelled(spark, insulted, clean)
    labels = spark.createDataFrame([r for r in rows if r[0] % 4], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    right = [(scores[i] >= 0.3) == bool(y) for i, y in rows if i % 4 == 0]
    assert np.mean(right) > 0.95 and scores[len(rows)] < 0.5
    assert toxicity.train(docs, labels.limit(0)).score("x") == 0.5


def test_page_text(spark):
    page = ("<html><head><title>No</title><script>a('</p>')</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<div class='cookie'>We use cookies</div><article><h1>The &amp; title</h1><p>First  <b>bold</b>\n words, and more of "
            "them to read.<p>Second paragraph of the article, with words.</article><section class='comments'><h3>Comments</h3>"
            "<p>Nice article, thanks a lot!</p></section><footer>&copy; Site</footer></body></html>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", "<p"), (4, "u", page * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in html_text.extract_text(pages, html_text.train()).collect()}
    text = "The & title\nFirst bold words, and more of them to read.\nSecond paragraph of the article, with words."
    assert found[1].text == text and found[1].n_chars == len(text)
    assert found[2].text == "" and found[2].n_chars == 0


def test_scripts_end_where_the_page_says():
    dotted = "\u0130" * 40  # two characters each in lower case
    page = f"<article><p>{dotted}</p><SCRIPT>var a = '<p>no</p>';</Script><p>Right after the script.</p><p>More.</p></article>"
    assert [b.text for b in html_text.page_blocks(page)][-2:] == ["Right after the script.", "More."]
    assert [b.text for b in html_text.page_blocks(page)][0] == dotted


def test_network_slopes_match_differences():
    g = random.Random(8)
    pages = [html_text.page_blocks(html_text.layout(g)[0]) for _ in range(3)]
    s, network = html_text.describe(pages), html_text.Network.fresh(1)
    labels = np.array([float(zlib.crc32(b.text.encode()) % 2) for p in pages for b in p])

    def likelihood():
        odds = network.read(s)[0]
        return np.mean(labels * odds - np.logaddexp(0, odds))

    slopes = network.slopes(s, labels)
    for name in ("ahead_in", "ahead_state", "back_in", "back_state", "out"):
        table = getattr(network, name).reshape(-1)
        at = int(np.argmax(np.abs(getattr(slopes, name))))
        table[at] += 1e-5
        up = likelihood()
        table[at] -= 2e-5
        down = likelihood()
        table[at] += 1e-5
        assert getattr(slopes, name).reshape(-1)[at] == pytest.approx((up - down) / 2e-5, rel=1e-3)


def test_words_tell_what_plain_containers_hold():
    # notices, comments and adverts made up for the test
    others = [
        "We use cookies to improve this site. By continuing you accept our privacy policy and consent to the use of cookies. ",
        "Anonymous said two days ago: I like this post, thanks. Reply Likes 4. Others said the same in the comments some days ago. ",
        "Advertisement: buy now and save with our free offer. Sponsored by our partners, order now and get free shipping. "]
    g = random.Random(12)
    article = "".join(f"<p>{html_text.filler(g, 20, 70)}</p>" for _ in range(6))
    for text in others:
        for times in (1, 3):  # their length makes no difference
            page = f"<div class='content'><h1>A title</h1>{article}</div><div><p>{text * times}</p></div>"
            (found,) = html_text.main_texts([page], html_text.train())
            assert found.count("\n") == 6 and text[:20] not in found


def test_broken_pages_take_time_in_proportion():
    for piece in ("<div>x", "<a ", "<a \"' ", "<li>x", "<b>x</i>", "<p x='>"):
        start = time.perf_counter()
        html_text.page_blocks(piece * (1_000_000 // len(piece)))
        assert time.perf_counter() - start < 20
    assert [b.text for b in html_text.page_blocks("<p>a > b</p>c<!-- d")] == ["a > b", "c"]
