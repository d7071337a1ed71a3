"""Mixing, sharding, training order and linked vectors on small rows made up for the tests."""

import base64
import os
import random
from collections import Counter, defaultdict

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from fulltime.llm import corpus_jobs, shard_packing, source_mix, training_order, vector_dedup
from tests.llm.test_text_operators import documents, prose


def sourced(spark, seed=1):
    g = random.Random(seed)
    rows = [(i, g.choice(["a", "a", "a", "b", "c", None]), prose(g, g.choice([3, 40, 90]))) for i in range(900)]
    rows += [(900, "a", None), (901, "z", ""), (5, "b", "same words"), (5, "b", "same words")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_mix_reaches_targets(spark):
    docs = sourced(spark)
    found = source_mix.mix_plan(docs).collect()
    by_source = defaultdict(list)
    for r in found:
        assert 0 <= r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        by_source[r.source].append(r)
    assert len(found) == docs.count()
    total = sum(r.size for r in found)
    assert abs(sum(rows[0].target for rows in by_source.values()) - total) < 1e-6 * total
    for rows in by_source.values():
        assert rows[0].source_size == sum(r.size for r in rows)
        assert rows[0].target <= 3 * rows[0].source_size
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 25  # half the widest gap between sizes
    again = source_mix.mix_plan(docs.repartition(7)).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))
    assert source_mix.mix_plan(docs.limit(0)).count() == 0


def test_mixed_documents_follow_the_plan(spark):
    docs = sourced(spark, 2)
    planned = Counter()
    for r in source_mix.mix_plan(docs).collect():
        if r.taken:
            planned[r.doc_id] += r.taken // r.size
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == planned


def test_shards_are_even_and_keep_equal_texts_together(spark):
    g = random.Random(3)
    texts = [prose(g, g.randint(1, 200)) for _ in range(600)] + ["copied text"] * 200 + [None, ""]
    placed = shard_packing.number_slots(shard_packing.assign_shards(documents(spark, texts), 8)).collect()
    shards, where = defaultdict(list), defaultdict(set)
    for r in placed:
        assert r.size == len((r.text or "").encode()) + 1
        shards[r.shard].append(r)
        where[r.text or ""].add(r.shard)
    assert len(placed) == len(texts) and all(len(s) == 1 for s in where.values())
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    assert shard_packing.number_slots(shard_packing.assign_shards(documents(spark, []), 8)).count() == 0


def test_a_large_group_leaves_no_shard_empty(spark):
    g = random.Random(8)
    texts = [prose(g, g.randint(1, 200)) for _ in range(600)]
    copy = "copied text " * 20
    texts += [copy] * (sum(map(len, texts)) // 2 // len(copy))  # a third of all bytes
    sizes, copies = Counter(), set()
    for r in shard_packing.assign_shards(documents(spark, texts), 16).collect():
        sizes[r.shard] += r.size
        if r.text == copy:
            copies.add(r.shard)
    (own,) = copies
    others = [n for shard, n in sizes.items() if shard != own]
    assert sizes[own] == texts.count(copy) * (len(copy) + 1)
    assert len(others) == 15 and max(others) < 1.05 * min(others)


def test_packing_uses_every_shard():
    for sizes, shards in (([10] * 17, 16), ([5, 5, 5, 5, 1], 3), ([9, 1, 1], 5), ([7], 1), ([100, 50, 3, 3, 3], 4)):
        placed = shard_packing.pack_evenly(sizes, shards)
        assert set(placed) == set(range(min(shards, len(sizes))))


def test_packing_takes_the_tightest_shard():
    g = random.Random(4)
    sizes, room, expected = [g.randint(1, 60) for _ in range(300)], [], {}
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        fitting = [(r, k) for k, r in enumerate(room) if r >= sizes[i]]
        k = min(fitting)[1] if fitting else len(room)
        if not fitting:
            room.append(100)
        room[k] -= sizes[i]
        expected[i] = k
    assert shard_packing.pack(sizes, 100) == [expected[i] for i in range(300)]


def test_permutation_is_a_bijection():
    for count in (1, 2, 3, 17, 1000, 4097):
        slots = training_order.permute(np.arange(count), count, 5)
        assert sorted(slots) == list(range(count))
    assert (training_order.permute(np.arange(1000), 1000, 5) != training_order.permute(np.arange(1000), 1000, 6)).any()


def test_shards_read_back_to_the_documents(spark, tmp_path):
    g = random.Random(5)
    texts = [None, "", *[prose(g, g.randint(1, 300)) for _ in range(60)], "é中 <|endoftext|>\n\n x"]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = documents(spark, texts).coalesce(2)
    ordered = training_order.training_order(training_order.token_sequences(docs, ranks, 64), key=9, shard_records=50)
    rows = ordered.collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    path = str(tmp_path / "shards")
    training_order.write_shards(ordered, path)
    files = {}
    for r in rows:
        if r.shard not in files:
            (name,) = [f for f in os.listdir(f"{path}/shard={r.shard}") if f.startswith("part-")]
            with open(f"{path}/shard={r.shard}/{name}", "rb") as f:
                files[r.shard] = f.read()
        assert files[r.shard][r.byte_offset:r.byte_offset + 128] == bytes(r.tokens)
    with open(ranks, "rb") as f:
        table = {base64.b64decode(t): int(n) for t, n in map(bytes.split, f)}
    coder = tiktoken.Encoding("t", pat_str=training_order.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    found = []
    for part in {r.part for r in rows}:
        own = sorted((r for r in rows if r.part == part), key=lambda r: r.nth)
        ids = np.concatenate([np.frombuffer(r.tokens, np.uint16)[:r.n_tokens] for r in own])
        ends = np.flatnonzero(ids == len(table))
        found += [coder.decode(p[p != len(table)].tolist()) for p in np.split(ids, ends + 1)[:-1]]
    assert Counter(found) == Counter(t or "" for t in texts)


def test_training_shards_are_written(spark, tmp_path, monkeypatch):
    g = random.Random(7)
    documents(spark, [prose(g, 900) for _ in range(60)]).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_jobs, "SHARD_RECORDS", 20)
    rows = corpus_jobs.training_shards(spark, str(tmp_path)).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.folder].append(r)
    assert sorted(r.slot for r in rows) == list(range(len(rows))) and len(shards) == -(-len(rows) // 20) > 4
    for folder, own in shards.items():
        folder = folder.removeprefix("file:")
        (name,) = [f for f in os.listdir(folder) if f.startswith("part-")]
        with open(f"{folder}/{name}", "rb") as f:
            assert f.read() == b"".join(bytes(r.tokens) + b"\n" for r in sorted(own, key=lambda r: r.slot))
        assert [r.byte_offset for r in sorted(own, key=lambda r: r.slot)] == [2049 * k for k in range(len(own))]


def shard_files(rows):
    """The bytes of each shard."""
    found = {}
    for shard, folder in {(r.shard, r.folder.removeprefix("file:")) for r in rows}:
        (name,) = [f for f in os.listdir(folder) if f.startswith("part-")]
        with open(f"{folder}/{name}", "rb") as f:
            found[shard] = f.read()
    return found


def test_training_order_depends_on_documents_and_key_alone(spark, tmp_path):
    g = random.Random(11)
    texts = [None, "", "", *[prose(g, g.randint(1, 900)) for _ in range(200)]]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.limit(5))  # repeated rows
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def written(docs, name):
        sequences = training_order.token_sequences(docs, ranks, 64)
        return training_order.write_training_order(sequences, str(tmp_path / name), 3, 50).collect()

    first = written(docs.coalesce(1), "one")
    files = shard_files(first)
    assert len(files) > 4 and len({r.part for r in first}) > 1
    assert shard_files(written(docs.repartition(7), "seven")) == files

    # a stopped write: one pass has no mark of completion
    stopped = min(r.folder for r in first if r.shard == 0).removeprefix("file:").rsplit("/", 1)[0]
    os.rename(f"{stopped}/_SUCCESS", f"{stopped}/_stopped")
    again = written(docs.repartition(3), "one")
    assert shard_files(again) == files
    before, after = ({r.folder.removeprefix("file:") for r in rows} for rows in (first, again))
    assert {f for f in before - after} == {f for f in before if f.startswith(stopped)}


def check_links(spark, rows, odd=()):
    """Every link and component that all pairs have, and nothing for the odd rows."""
    n = len(rows)
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int")
    unit = np.array([r[1] for r in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(n, dtype=bool)
    found = {r.vec_id: r for r in vector_dedup.link_vectors(vectors).collect()}
    assert len(found) == n + len(odd)
    assert [found[i].n_links for i in range(n)] == linked.sum(1).tolist()
    component, before = np.arange(n), None
    while before is None or (component != before).any():
        before = component
        component = np.minimum(component, np.where(linked, component, n).min(1))
    assert [found[i].component_id for i in range(n)] == component.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _, _ in odd)


def near(g, base, count, first, scale=0.01):
    return [(first + i, (base + g.normal(scale=scale, size=len(base))).tolist(), 1) for i in range(count)]


def test_linked_vectors_match_all_pairs(spark):
    g = np.random.default_rng(6)
    rows = []
    for _ in range(12):
        base = g.normal(size=32)
        for _ in range(30):
            v = base + g.normal(scale=g.choice([0.02, 0.1, 0.16]), size=32)
            rows.append((len(rows), v.astype(np.float32).tolist(), int(g.integers(2))))
    rows += [(len(rows) + i, rows[0][1], rows[0][2]) for i in range(300)]  # one very common vector
    n = len(rows)
    check_links(spark, rows, [
        (n, None, 1), (n + 1, [0.0] * 32, 1), (n + 2, [float("nan")] * 32, 1), (n + 3, [None] * 32, 1),
        (n + 4, rows[0][1], None), (n + 5, [1.0, 2.0], 1), (n + 6, [], 1)])
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_links_do_not_depend_on_what_else_the_table_holds(spark):
    g = np.random.default_rng(9)
    base = g.normal(size=64)
    check_links(spark, near(g, base, 200, 0, 0.08))  # one tight group and nothing else
    check_links(spark, near(g, base, 2, 0))
    mostly_one = near(g, base, 450, 0, 0.05)
    check_links(spark, mostly_one + [r for i in range(25) for r in near(g, g.normal(size=64), 2, 450 + 2 * i)])


def test_the_share_of_pairs_compared_falls_as_the_table_grows():
    def share(count):
        bits, rotations = vector_dedup.plan_tables(count, 64, 0.98)
        return rotations * (64 // bits) / 2**bits

    assert share(10**3) > 4 * share(10**4) > 16 * share(10**5)


def test_vectors_of_any_length_link_and_repeated_ids_stay(spark, monkeypatch):
    rows = [(i, [1.0] * i, 1) for i in range(1, 1003)]  # more lengths than a short list holds
    rows += [(2001, [1.0] * 1500, 1), (2002, [1.0] * 1499 + [1.1], 1), (5, None, 1), (6, [0.0], 1), (None, [1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    # codes of long vectors take long to learn; which lengths are compared does not depend on them
    monkeypatch.setattr(vector_dedup, "links_of_width", lambda classes, *_: classes.select(
        "id", F.lit(1).cast("long").alias("n"), F.lit(2001).cast("long").alias("root")))
    found = vector_dedup.link_vectors(vectors).collect()
    assert Counter(r.vec_id for r in found) == Counter(r[0] for r in rows)
    assert {(r.vec_id, r.n_links, r.component_id) for r in found if r.n_links} == {(2001, 1, 2001), (2002, 1, 2001)}
