"""Vector codes, the Merkle manifest and sharding against plain Python versions.

All rows are made up for the tests and include odd ones: nulls, repeated rows, and
columns with names that the operators use themselves."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import jobs, manifest, sharding, vector_codes

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_codes(rows, parts, entries, rounds):
    """(codebooks by part, {id: (codes, error)}) with plain integers."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * size:(p + 1) * size]
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    best = lambda v, p: min(range(len(books[p])), key=lambda e: (square(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        for p, near in enumerate([[best(v, p) for _, v in kept] for p in range(parts)]):
            for e in set(near):
                members = [cut(v, p) for (_, v), n in zip(kept, near, strict=True) if n == e]
                books[p][e] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    coded = {i: [best(v, p) for p in range(parts)] for i, v in kept}
    return books, {i: (coded[i], sum(square(cut(v, p), books[p][coded[i][p]]) for p in range(parts))) for i, v in kept}


def made_vectors():
    rng = random.Random(6)
    centres = [[rng.uniform(-1, 1) for _ in range(32)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in centres[i % 9]]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(30)]
    return rows + [(500, None), (501, [float("nan")] * 32), (502, [None] + [0.0] * 31), (503, [float("inf")] + [0.0] * 31), (504, [])]


def test_vector_codes(spark, tmp_root):
    rows = made_vectors()
    labelled = [(i, v, None if i % 3 == 0 else i % 4, "x") for i, v in rows]
    frame = spark.createDataFrame(labelled, "vec_id long, embedding array<float>, label int, error string")
    frame.drop("error").repartition(5).write.parquet(f"{tmp_root}/embeddings.parquet")
    exact = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    books, coded = plain_codes(exact, 16, 64, 2)
    digest = sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    found = jobs.compressed_vectors(spark, tmp_root).collect()
    total = Counter()
    for i, _, label, _ in labelled:
        total[label] += coded[i][1] if i in coded else 0
    expected = {i: ("".join(f"{c:02x}" for c in codes), error, total[None if i % 3 == 0 else i % 4], digest) for i, (codes, error) in coded.items()}
    assert {r.vec_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    own = vector_codes.encode(frame, vector_codes.fit(frame, parts=4, entries=5, rounds=1), parts=4)
    _, coded = plain_codes(exact, 4, 5, 1)
    assert own.columns == ["vec_id", "embedding", "label", "code", "error"]
    assert {r.vec_id: (list(r.code), r.error) for r in own.collect()} == coded


def test_vector_codes_of_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(None, [1.0, 2.0]), (7, [0.5, -0.001]), (7, [0.5, -0.001])], "vec_id long, embedding array<double>")
    books = vector_codes.fit(frame, parts=2)
    assert books.tolist() == [[128, -1], [128, -1], [256, 512]]
    assert sorted(list(r.code) for r in vector_codes.encode(frame, books, parts=2).collect()) == [[0, 0], [0, 0], [2, 2]]
    none = frame.where("vec_id = 1")
    assert vector_codes.encode(none, vector_codes.fit(none)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.fit(frame, parts=3)


def plain_tree(leaves):
    """All levels of a tree, from the leaves to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha256("".join(levels[-1][k:k + 8]).encode()).hexdigest() for k in range(0, len(levels[-1]), 8)])
    return levels


def plain_proof(levels, place):
    proof = []
    for level in levels[:-1]:
        first = place // 8 * 8
        proof.append((level[first:place], level[place + 1:first + 8]))
        place //= 8
    return proof


def made_documents():
    rng = random.Random(3)
    langs = ["en"] * 6 + [None, "", "dé"]
    rows = [(i, None if i % 11 == 0 else rng.choice(["Ab ", "é ", "C", "x"]) * rng.randint(0, 9), rng.choice(langs), rng.choice(["s", None]), rng.choice([i, None])) for i in range(700)]
    return [*rows, (700, "only", "zz", None, 4)]


@pytest.mark.parametrize("count", [1, 701])
def test_manifest(spark, tmp_root, count):
    rows = made_documents()[-count:]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{tmp_root}/documents.parquet")
    shown = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, text, lang, source, n: sha256("".join(map(shown, (i, source, lang, n, text))).encode()).hexdigest()
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append(r)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: plain_tree([leaf(*r) for r in groups[name]]) for name in names}
    top = plain_tree([trees[name][-1][0] for name in names])
    root, expected = top[-1][0], {}
    for at, name in enumerate(names):
        for place, r in enumerate(groups[name]):
            proof = plain_proof(trees[name], place) + plain_proof(top, at)
            changed = crc32(str(r[0]).encode()) % 3 == 0
            lowered = r[1] and r[1].translate(str.maketrans(LETTERS, LETTERS.lower()))
            node = leaf(r[0], lowered if changed else r[1], *r[2:])
            for before, after in proof:
                node = sha256("".join([*before, node, *after]).encode()).hexdigest()
            siblings = sha256("".join(x for before, after in proof for x in before + after).encode()).hexdigest()
            expected[r[0]] = (leaf(*r), trees[name][-1][0], root, siblings, node, node == root)
    assert {r.doc_id: tuple(r)[1:] for r in jobs.dataset_manifest(spark, tmp_root).collect()} == expected


def test_manifest_of_many_segments(spark, tmp_root):
    """With segments of eight leaves, trees have several tiers; repeated rows and a clashing column stay."""
    rows = [(i, "en" if i % 5 else None, "kept") for i in range(600)] + [(3, "en", "kept")] * 2 + [(None, "en", "kept")]
    frame = spark.createDataFrame(rows, "id long, lang string, place string").withColumn("mark", manifest.row_digest("id"))
    made = manifest.write_manifest(frame, f"{tmp_root}/all", "lang", "id", "mark", levels=1)
    found = made.proofs.select("*", manifest.folded("mark", "proof").alias("folded"), F.size("proof").alias("height")).collect()
    digests = {i: sha256((f"{len(str(i))}:{i}" if i is not None else "-").encode()).hexdigest() for i, _, _ in rows}
    order = lambda ids: plain_tree([digests[i] for i in sorted(ids, key=lambda i: (i is not None, i))])
    trees = {lang: order(i for i, name, _ in rows if name == lang) for lang in ("en", None)}
    root = sha256((trees[None][-1][0] + trees["en"][-1][0]).encode()).hexdigest()
    assert made.root == root and len(found) == len(rows) and {r.folded for r in found} == {root}
    assert all(r.place == "kept" and r.subroot == trees[r.lang][-1][0] and r.height == len(trees[r.lang]) for r in found)
    empty = manifest.write_manifest(frame.where("id < 0"), f"{tmp_root}/none", "lang", "id", "mark")
    assert empty.root is None and empty.proofs.count() == 0


def test_log_positions():
    for leaves in (1, 2, 8, 9, 64, 65, 500, 513):
        height = manifest.height_of(leaves)
        log = manifest.completion_log([f"{i:064x}" for i in range(leaves)], height)
        levels = plain_tree([f"{i:064x}" for i in range(leaves)])
        assert len(log) == sum(map(len, levels))
        assert all(log[manifest.position(k, i, leaves, height)] == node for k, level in enumerate(levels) for i, node in enumerate(level))


def plain_jump(key, shards):
    place, target = -1, 0
    while target < shards:
        place = target
        key = (key * 2862933555777941757 + 1) % 2**64
        target = int((place + 1) * (2**31 / ((key >> 33) + 1)))
    return place


def test_jump_hash():
    keys = np.random.default_rng(2).integers(0, 1 << 64, 4000, dtype=np.uint64)
    for shards in (1, 2, 8, 100):
        now, grown = sharding.jump(keys, shards), sharding.jump(keys, shards + 1)
        assert now.tolist() == [plain_jump(int(k), shards) for k in keys]
        assert ((now == grown) | (grown == shards)).all()
        assert abs((now != grown).mean() - 1 / (shards + 1)) < 0.03


def test_shards(spark, tmp_root):
    texts = {i: [None, "", "é a", "same"][i % 4] for i in range(3000)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    frame.write.parquet(f"{tmp_root}/documents.parquet")
    found = jobs.document_shards(spark, tmp_root).collect()
    slots = defaultdict(list)
    for r in found:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(raw) + 1, crc32(raw), "key") and r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert len(found) == 3000 and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) and 300 < len(s) < 450 for s in slots.values())
    odd = spark.createDataFrame([(None, "a", "x"), (None, "b", "y"), (5, "c", "z"), (5, "c", "z")], "doc_id long, slot string, key string")
    placed = sharding.place_in_shards(odd, 3).collect()
    assert sorted(r.key for r in placed) == ["x", "y", "z", "z"] and len({(r.shard, r.slot) for r in placed}) == 4
    assert len({r.shard for r in placed if r.doc_id == 5}) == 1 and sharding.place_in_shards(odd.limit(0), 3).count() == 0
    sharding.write_shards(frame, f"{tmp_root}/shards", 8)
    stored = spark.read.parquet(f"{tmp_root}/shards")
    assert {r.doc_id: r.shard for r in stored.collect()} == {r.doc_id: r.shard for r in found}
