"""Corpus operators against brute force, on small rows that include odd ones.

All texts here, passwords and keys too, are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import decontamination, language_id, language_model, mixing, near_duplicates, repeats, secrets, simhash, substring_dedup, suffix_dedup, toxicity
from skyledger.llm.fm_index import FMIndex
from skyledger.llm.ngram_trie import COUNT_LEVELS, WORD_BITS, EliasFano, PairTrie, quantised

SCHEMA = "doc_id long, text string, lang string, source string, id string, block string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(300)]
    base = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 120))) for _ in range(40)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    out = [None, "", " \t\n", "one", "one", "a b c", "%%% !!!", "aaaa " * 300, "x" * 3000, "tail " * 12 + "tail"]
    out += base + base[:6] + [b.replace(" ", "\n", 3) for b in base[:3]]
    out += [f"{b} {passage} {b[:50]}" for b in base[10:20]] + [f"{passage} {passage}"]
    for b in base[20:30]:  # near copies: one word changed
        parts = b.split()
        parts[len(parts) // 2] = "changed"
        out.append(" ".join(parts))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Column names that the operators use themselves must not disturb them."""
    rows = [(i, t, ["en", "fr", None][i % 3], ["b", "a", None, "c"][i % 4], "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def collected(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def covered(n, starts, length):
    mask = np.zeros(n, bool)
    for s in starts:
        mask[s:s + length] = True
    return mask


@pytest.fixture(params=[4 << 20, 1], ids=["compared", "spread"])
def compared_bytes(request, monkeypatch):
    """With one byte, every anchor has too many segments to be compared in one place."""
    monkeypatch.setattr(repeats, "_COMPARED_BYTES", request.param)


def test_repeated_passages(docs, texts, compared_bytes):
    found = collected(substring_dedup.remove_repeated_passages(docs, with_text=True))
    first, words = {}, {i: WORD.findall(t or "") for i, t in texts.items()}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    for i, w in words.items():
        gone = covered(len(w), [k for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i], 13)
        kept = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(w), gone.sum(), kept)


def test_repeated_strings(docs, texts, compared_bytes):
    found = collected(suffix_dedup.remove_repeated_strings(docs, with_bytes=True))
    raw, times = {i: (t or "").encode() for i, t in texts.items()}, Counter()
    for b in raw.values():
        times.update(b[k:k + 400] for k in range(len(b) - 399))
    for i, b in raw.items():
        gone = covered(len(b), [k for k in range(len(b) - 399) if times[b[k:k + 400]] > 1], 400)
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        spans = int((gone & ~np.concatenate([[False], gone])[:-1]).sum()) if len(b) else 0
        assert (found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (gone.sum(), spans, kept)


@pytest.mark.parametrize("by_owner", [False, True])
def test_a_common_passage_is_not_compared_in_one_place(spark, monkeypatch, by_owner):
    rng = random.Random(8)
    noise = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50))
    passage = noise()
    lines = [noise() + passage + noise() for _ in range(1000)]
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    monkeypatch.setattr(repeats, "_COMPARED_BYTES", 4000)

    def matcher(items, offsets, counts, owners):
        if len(items) > 20_000:  # the passage's segments have about 60 bytes in each document
            raise MemoryError(f"{len(items)} bytes compared at once")
        if by_owner:
            return substring_dedup.earlier_owners(items, offsets, counts, owners, 40)
        return suffix_dedup.repeated_suffixes(items, np.concatenate([np.arange(n) + at for n, at in zip(counts, offsets[:-1], strict=True)]), 40)

    def finish(table, own, removed):
        return table.select(["id"]).append_column("n", [np.add.reduceat(removed.astype(np.int64), own.offsets[:-1])])

    how = repeats.Windows(40, 16, lambda raw, offsets: (raw, offsets), np.uint8, by_owner, matcher)
    found = {r.id: r.n for r in repeats.remove_repeats(frame, how, finish, "id long, n long").collect()}
    times, first = Counter(), {}
    for i, line in enumerate(lines):
        for k in range(111):
            times[line[k:k + 40]] += 1
            first.setdefault(line[k:k + 40], i)
    gone = lambda i, window: first[window] < i if by_owner else times[window] > 1
    assert found == {i: covered(150, [k for k in range(111) if gone(i, line[k:k + 40])], 40).sum() for i, line in enumerate(lines)}


def test_near_duplicates(docs, texts):
    found = collected(near_duplicates.near_duplicate_groups(docs))
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:  # smallest id reachable, by repeated passes
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_benchmark_passages(spark, docs, texts, monkeypatch):
    items = {0: " ".join(texts[12].split()[:15]), 1: "ONE", 2: None, 3: "a, b", 4: "...", None: "changed"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    runs = defaultdict(set)
    for item, text in items.items():
        w = word.findall((text or "").lower())
        for k in range(max(1, len(w) - 9) if w else 0):
            runs[tuple(w[k:k + 10])].add(item)
    results = []
    for part in (1 << 24, 20):  # in one pass, and in several
        monkeypatch.setattr(decontamination, "PASS_BYTES", part)
        hits = decontamination.covered_words(F.col("hits")).alias("n_hit")
        found = collected(decontamination.find_passages(docs, benchmark).select("*", hits))
        clean = 0
        for i, t in texts.items():
            w, mask, own = word.findall((t or "").lower()), None, set()
            mask = np.zeros(len(w), bool)
            for run, names in runs.items():
                for k in range(len(w) - len(run) + 1):
                    if tuple(w[k:k + len(run)]) == run:
                        mask[k:k + len(run)] = True
                        own |= names
            clean += not mask.any()
            assert (found[i].n_words, found[i].n_hit, sorted(found[i]["items"])) == (len(w), mask.sum(), sorted(str(x) for x in own if x is not None))
        assert decontamination.decontaminate(docs, benchmark).count() == clean
        # Rows that repeat, and rows without an id, keep their own results.
        odd = docs.where("doc_id < 20").unionByName(docs.where("doc_id > 8 and doc_id < 14").withColumn("doc_id", F.when(F.col("doc_id") > 11, 11)))
        results.append(sorted(str(r) for r in decontamination.find_passages(odd, benchmark.union(benchmark.limit(2))).withColumn("items", F.array_sort("items")).collect()))
    assert results[0] == results[1] and len(results[0]) == 25


def test_secrets(spark):
    rows = [(0, None), (1, ""), (2, 'é API_KEY = "abcdef12" token: abc'), (3, "AKIA" + "B" * 16), (4, "AKIAB"), (5, "0123456789abcdef" * 2),
            (6, "ghp_" + "a1B2" * 9), (7, "secret=token: abcdefgh")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {i: [tuple(s) for s in r.secrets] for i, r in collected(secrets.find_secrets(frame)).items()}
    assert found[2] == [("assign", 2, 21)] and found[3] == [("access", 0, 20)] and found[5] == [("hex", 0, 32)]
    assert found[6] == [("code_host_token", 0, 40)] and not any(found[i] for i in (0, 1, 4, 7))
    texts = {r.doc_id: r.text for r in secrets.redact_secrets(frame).collect()}
    assert texts[2] == 'é [secret]" token: abc' and texts[0] is None and texts[4] == "AKIAB"
    assert secrets.trigram_query(rb"[0-9a-f]{24,}") == []


def test_source_mix(docs, texts):
    found = collected(mixing.mix_sources(docs, block_words=4))
    again = collected(mixing.mix_sources(docs.repartition(3), block_words=4))
    assert {i: r.taken for i, r in found.items()} == {i: r.taken for i, r in again.items()}
    sizes, taken, target = Counter(), Counter(), {}
    for i, r in found.items():
        assert r["size"] == len(WORD.findall(texts[i] or "")) and 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    left, weights = 1.5 * sum(sizes.values()), {"a": 5, "b": 2, "c": 1, None: 5}
    expected = {}
    while True:  # cap what is above, share the rest anew
        free = {s: left * w / sum(weights[x] for x in weights if x not in expected) for s, w in weights.items() if s not in expected}
        over = [s for s, t in free.items() if t > 2 * sizes[s]]
        if not over:
            expected |= free
            break
        for s in over:
            expected[s] = 2 * sizes[s]
            left -= expected[s]
    for s in sizes:
        assert target[s] == pytest.approx(expected[s]) and abs(taken[s] - target[s]) < 0.1 * target[s] + 20


def test_a_small_source_beside_large_ones_is_drawn(spark):
    """Here the sources' fractional slots add up to about a third of a slot per shard."""
    sizes = spark.createDataFrame([("a", 26_367_312), ("b", 25_561_258), ("c", 2_579)], "source string, source_size long")
    targets = mixing.source_targets(sizes).withColumn("blocks", F.ceil(F.col("source_size") / 64))
    taken = {r.source: r.n * 64 for r in mixing._draw(targets, 64, 4096, 2, 17).groupBy("source").agg(F.sum("times").alias("n")).collect()}
    for r in targets.collect():
        assert taken.get(r.source, 0) == pytest.approx(r.target, rel=0.3 if r.source == "c" else 0.001)


def test_shingles_are_handed_on_piece_by_piece():
    """A worker holds the sets of one piece of text at a time, not those of a whole batch."""
    texts = [" ".join(f"w{i}x{k}" for k in range(2000)) for i in range(60)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(61), pa.int64()), pa.array(texts)], ["id", "text"])
    for made in (list(near_duplicates._sketched(iter([batch]))), list(near_duplicates._packed_sets(iter([batch])))):
        assert [i for b in made for i in b.column(0).to_pylist()] == list(range(61))
        assert max(sum(len(texts[i] or "") for i in b.column(0).to_pylist()) for b in made) <= near_duplicates.PIECE_BYTES


def test_every_slot_of_the_mix_is_filled(spark):
    """Sources a and c may be drawn more often than their repeats allow; others then take the slots."""
    for seed in range(3):
        sizes = spark.createDataFrame([("a", 1_003_000), ("b", 9_000_000), ("c", 301_000), ("d", 707_000)], "source string, source_size long")
        targets = mixing.source_targets(sizes).withColumn("blocks", F.ceil(F.col("source_size") / 64))
        drawn = mixing._draw(targets, 64, 256, 2, seed).agg(F.sum("times"), F.max("times")).first()
        assert drawn[0] == round(sum(r.target / r.source_size * r.blocks for r in targets.collect())) and drawn[1] <= 2


def test_the_mix_is_written_in_order(docs, texts, tmp_path):
    found = collected(mixing.mix_sources(docs, block_words=4, shard_slots=64, path=f"{tmp_path}/mix"))
    runs = docs.sparkSession.read.parquet(f"{tmp_path}/mix").collect()
    words, blocks = Counter(), Counter()
    for r in runs:
        assert r.words > 0 and 0 <= r.first_word <= found[r.doc_id]["size"] - r.words
        words[r.doc_id] += r.words
        blocks[r.shard, r.turn] += r.words
    assert words == {i: r.taken for i, r in found.items() if r.taken}
    shards = Counter(shard for shard, _ in blocks)
    assert max(blocks.values()) == 4 and len(shards) > 5 and max(shards.values()) - min(shards.values()) <= 1


def test_language_model(docs, texts):
    found = collected(language_model.score_texts(docs, F.col("doc_id") % 5 != 0))
    counts = Counter(w for i, t in texts.items() if i % 5 for w in [*WORD.findall((t or "").lower()), None])
    for i, t in texts.items():
        tokens = [*WORD.findall((t or "").lower()), None]
        base = sum(np.log10((counts[w] + 0.1) / (sum(counts.values()) + 0.1 * (len(counts) + 1))) for w in tokens)
        assert found[i].base_score == pytest.approx(base) and found[i].n_known == sum(counts[w] > 0 for w in tokens)
        assert found[i].n_tokens == len(tokens) and found[i].score < 0
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())


def test_scores_equal_a_plain_back_off_model(docs, texts):
    """Counts stay below the first ones that are rounded, but for frequent words and their pairs."""
    found = collected(language_model.score_texts(docs, F.col("doc_id") % 5 != 0))
    tokens = {i: ["", "", *WORD.findall((t or "").lower()), ""] for i, t in texts.items()}  # "" is an end, and stands before the first word
    near = lambda n: COUNT_LEVELS[quantised(np.array([n]))[0]]
    counts = [Counter(tuple(w[k - n:k + 1]) for i, w in tokens.items() if i % 5 for k in range(2, len(w))) for n in range(3)]
    total = sum(counts[0].values())
    unseen = min(sum(c == 1 for c in counts[0].values()) / (total + 1), 0.5)
    for i, w in tokens.items():
        score = 0
        for k in range(2, len(w)):
            c = counts[0][w[k],]
            chance = (1 - unseen) * c / total if c else unseen
            pair_before = near(counts[1][w[k - 2], w[k - 1]]) if k > 2 else counts[0]["",]
            for seen, before in ((near(counts[1][w[k - 1], w[k]]), counts[0][w[k - 1],]), (near(counts[2][tuple(w[k - 2:k + 1])]), pair_before)):
                if before:
                    chance = 0.25 * min(seen / before, 1) + 0.75 * chance
            score += np.log10(chance)
        assert found[i].score == pytest.approx(score)


def test_language_model_looks_two_words_back(spark):
    """Each pair of the last two texts is as frequent as the other's; only the triples differ."""
    taught = ["a b c", "d b e"] * 20
    found = collected(language_model.score_texts(
        spark.createDataFrame(list(enumerate([*taught, "a b c", "a b e"])), "doc_id long, text string"), F.col("doc_id") < 40))
    assert found[40].base_score == pytest.approx(found[41].base_score)
    single = 0.25 * 0.5 + 0.75 * (1 - 1 / 161) * 20 / 160  # of c or e after b
    assert found[40].score - found[41].score == pytest.approx(np.log10((0.25 + 0.75 * single) / (0.75 * single)), abs=0.02)


def test_fingerprints(spark, docs, texts):
    prints = collected(simhash.fingerprints_of(docs, "doc_id", {"mark": "text"}))
    assert prints[0].mark == prints[1].mark == 0 and prints[3].mark == prints[4].mark and len(prints) == len(texts)
    following = collected(simhash.with_next(docs.select("doc_id", "text"), "doc_id", "text", "next", rows_per_range=7))
    assert all(r.next == texts[(i + 1) % len(texts)] for i, r in following.items())
    rng = random.Random(1)
    values = [rng.getrandbits(64) - (1 << 63) for _ in range(50)]
    values += [v ^ sum(1 << b for b in rng.sample(range(63), k)) for v in values[:25] for k in (2, 3, 4)]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    counted = simhash.count_near(spark.createDataFrame([(i, v) for i, v in enumerate(values + values[:9])], "id long, fingerprint long"), F.col("id") % 5 == 0, "n")
    distance = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    assert {r.id: r.n for r in counted.collect()} == {
        i: sum(distance(v, w) <= 3 for w in values + values[:9]) - 1 if i % 5 == 0 else None for i, v in enumerate(values + values[:9])}
    pairs = {(r["query"], r.fingerprint) for r in simhash.within_radius(frame.limit(10), frame, 3).collect()}
    asked = [r[0] for r in frame.limit(10).collect()]
    assert pairs == {(a, b) for a in asked for b in values if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}


def test_language_and_toxicity(spark):
    rng = random.Random(2)
    bits = {"aa": ["kra", "lom", "dit", "vus"], "bb": ["éta", "ogi", "ube", "iwa"]}
    rows = []
    for i in range(600):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choices(bits[lang], k=2)) for _ in range(rng.randint(3, 80))]
        if toxic := i % 5 == 0:
            words.insert(rng.randrange(len(words)), "nastyword")
        rows.append((i, " ".join(words), lang, int(toxic)))
    rows += [(600, None, None, None), (601, "123 !", "aa", None), (602, "", None, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = frame.where("doc_id % 4 != 2"), frame.where("doc_id % 4 = 2 or doc_id >= 600")
    found = collected(language_id.identify(test, language_id.fit(train)))
    assert [found[i].lang_pred for i in (600, 601, 602)] == ["und"] * 3
    known = [r for i, r in found.items() if i < 600]
    assert np.mean([r.lang == r.lang_pred for r in known]) > 0.97
    scores = collected(toxicity.score(test, toxicity.fit(train)))
    assert np.mean([(scores[r.doc_id].score >= 0.3) == r.toxic for r in known]) > 0.97 and 0 <= scores[600].score <= 1


def test_empty_tables(docs):
    none = docs.limit(0)
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    model = toxicity.fit(none.withColumn("toxic", F.lit(1)))
    for made in (substring_dedup.remove_repeated_passages(none), suffix_dedup.remove_repeated_strings(none), near_duplicates.near_duplicate_groups(none),
                 decontamination.find_passages(none, benchmark), secrets.find_secrets(none), mixing.mix_sources(none), toxicity.score(none, model),
                 language_model.score_texts(none, F.lit(True)), language_id.identify(none, language_id.fit(none)), simhash.with_next(none, "doc_id", "text", "next"),
                 simhash.fingerprints_of(none, "doc_id", {"mark": "text"})):
        assert made.count() == 0
    assert decontamination.decontaminate(docs, benchmark).count() == docs.count()
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}
    assert {r.score for r in toxicity.score(docs, model).collect()} == {0.5}


def test_index_structures():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(1, 6, 500), 0)
    patterns = rng.integers(1, 7, (200, 6))
    matched, low, high = FMIndex(text, 6).matching(patterns)
    line = "".join(map(str, text))
    for p, m, a, b in zip(patterns, matched, low, high, strict=True):
        p = "".join(map(str, p))
        assert m == max(k for k in range(7) if p[6 - k:] in line)
        assert m < 6 or b - a == sum(line.startswith(p, k) for k in range(len(line)))
    for top in (50, 1 << 20, 1 << 40, 1 << 63):
        values = np.unique(rng.integers(0, top, 3000, dtype=np.uint64))
        asked = np.concatenate([values, rng.integers(0, top, 3000, dtype=np.uint64)])
        at = np.searchsorted(values, asked)
        assert (EliasFano(values).find(asked) == np.where(np.append(values, 0)[at] == asked, at, -1)).all()
    pairs = np.unique(rng.integers(0, 40, 900, dtype=np.uint64) << WORD_BITS | rng.integers(0, 60, 900, dtype=np.uint64))
    counts = rng.integers(1, 9, len(pairs))
    trie = PairTrie(pairs[::2], counts[::2])
    assert (COUNT_LEVELS[trie.look_up(pairs)] == np.where(np.arange(len(pairs)) % 2, 0, counts)).all()
    assert (abs(COUNT_LEVELS[quantised(np.arange(1, 10**6, 97))] / np.arange(1, 10**6, 97) - 1) < 0.06).all()


def test_digest_is_of_kept_text(docs):
    row = substring_dedup.remove_repeated_passages(docs, with_text=True).where("n_removed > 0").first()
    assert row.kept_sha256 == hashlib.sha256(row.kept.encode()).hexdigest()
