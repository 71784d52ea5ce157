"""Source divergence, source mixing and vector codes against brute-force versions.

All rows here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantilla.llm import queries, source_divergence, source_mixing, vector_codes


def compared_terms(docs, min_documents, added, top):
    """Divergences by plain loops over whole numbers of any size."""
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for text, lang, source in docs]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, within = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in texts:
        terms = [t.translate(lower) for t in terms]
        counts[lang, source].update(terms)
        within[lang].update(set(terms))
    rows = []
    for lang, seen in within.items():
        kept = [t for t, n in seen.items() if n >= min_documents]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(of):
            total = sum(of[t] for t in kept) + added * len(kept)
            return {t: 1 + 10**9 * (of[t] + added) // total for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        own = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(own[s][t] - whole[t], t) for t in kept if groups[s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows += [(lang, s, part, item, v, i + 1) for i, (v, item) in enumerate(found) if part == "pair" or i < top]
    return rows


@pytest.mark.parametrize("cells", [100_000, 10])
def test_source_divergence_equals_plain_loops(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "SHARD_CELLS", cells)
    monkeypatch.setattr(source_divergence, "RUN_BYTES", 300)
    rng = random.Random(5)
    words = ["The", "the", "ÉTÉ", "été", "中文", "x1y", "don't", "a\0b", "Zebra", "rare", "É", "\x85", "of"]
    docs = [(" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None])) for _ in range(80)]
    docs += [(None, "en", "empty"), ("", "xx", "a"), ("only here", "xx", "b"), ("the " * 5000, "en", "a")] + docs[:3]
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, n int").repartition(3)
    found = source_divergence.source_divergence(df, min_documents=4, top_terms=3)
    assert sorted(map(tuple, found.collect())) == sorted(compared_terms(docs, 4, 5, 3))
    assert source_divergence.source_divergence(df.limit(0)).collect() == []


def test_shares_stay_exact_for_huge_counts():
    counts, total = np.array([0, 7, 4 * 10**14]), 5 * 10**14
    assert source_divergence.shares(counts, np.int64(total), 5).tolist() == [1 + 10**9 * (int(c) + 5) // total for c in counts]


def lloyd(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry."""
    values = [[int(np.floor(4096 * float(x))) for x in v] for v in vectors]
    width = len(values[0]) // parts
    codes, errors, books = [""] * len(values), [0] * len(values), []
    for p in range(parts):
        own = [tuple(v[p * width : (p + 1) * width]) for v in values]
        book = own[:entries]
        distance = lambda x, e: sum((a - b) ** 2 for a, b in zip(x, e))
        nearest = lambda x: min(range(len(book)), key=lambda k: (distance(x, book[k]), k))
        for _ in range(rounds):
            members = defaultdict(list)
            for x in own:
                members[nearest(x)].append(x)
            book = [tuple(sum(c) // len(members[k]) for c in zip(*members[k])) if members[k] else e for k, e in enumerate(book)]
        for i, x in enumerate(own):
            k = nearest(x)
            codes[i] += f"{k:02x}"
            errors[i] += distance(x, book[k])
        books.append(book)
    return codes, errors, books


def made_up_vectors(n, seed=2):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, 16)).astype(np.float32) / 4
    vectors[::5] = vectors[3]  # copies
    vectors[1::7] = np.round(vectors[1::7])  # ties
    return vectors


def test_vector_codes_equal_exhaustive_comparison(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 90)
    vectors = made_up_vectors(400)
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    bad = [(-1, None, 1, "x"), (-2, [float("nan")] * 16, 1, "x"), (-3, [None] * 16, 1, "x"), (-4, [float("inf")] * 16, None, "x")]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int, code string").repartition(3)
    codes, errors, books = lloyd(vectors)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in queries.compressed_vectors(spark, str(tmp_path)).collect()}
    assert {i: (r.code, r.error) for i, r in found.items()} == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}
    by_label = Counter()
    for i, e in enumerate(errors):
        by_label[i % 3 or None] += e
    assert all(r.label_error == by_label[i % 3 or None] for i, r in found.items())
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in found.values()} == {digest}


def test_whole_balls_are_assigned_at_once():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (16, 8))
    points = centres[rng.integers(0, 16, 5000)] + rng.integers(-40, 40, (5000, 8))
    tree = vector_codes.CoverTree.build(points)
    assert len(tree.assign(centres)[0]) < 500
    assert (tree.encode(centres)[0] == vector_codes.squared_distances(points, centres).argmin(axis=1)).all()


def test_vector_codes_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5] * 8), (2, [0.25] * 8), (3, [0.25] * 7), (3, [])], "vec_id long, embedding array<float>")
    coded, codebooks = vector_codes.compress_vectors(df)
    assert sorted(map(tuple, coded.collect())) == [(1, "00" * 8, 0), (2, "01" * 8, 0)]
    coded, codebooks = vector_codes.compress_vectors(df.limit(0))
    assert coded.columns == ["vec_id", "code", "error"] and coded.collect() == [] and codebooks == []


def shared_out(sizes, weights, most=3.0):
    """Targets by handing on what each full source cannot take."""
    full, total = {}, sum(sizes.values())
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        rest = total - sum(full.values())
        targets = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s: most * sizes[s] for s, t in targets.items() if t > most * sizes[s]}
        if not over:
            return full | targets
        full |= over


def test_mix_meets_targets_and_follows_schedules(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BUCKET_ROWS", 100)
    rng = random.Random(4)
    names = ["a", "b", "B", "é", None]
    docs = [(i, names[min(int(rng.expovariate(1)), 4)], rng.choice([0, None, 5, 40, 300])) for i in range(900)]
    docs += [(1000, "one", 77), (1001, "zero", 0)] + docs[:2]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, source string, size int, target string").repartition(4)
    kinds = F.array(*(F.array(*map(F.lit, s)) for s in queries.SCHEDULES))
    schedule = F.get(kinds, ((F.col("source_rank") - 1) % 3).cast("int"))
    mixed = source_mixing.mix_sources(df, schedule)
    rows = mixed.collect()
    sizes, taken = Counter(), Counter()
    for _, source, size in docs:
        sizes[source] += size or 0
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = shared_out(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    assert len(rows) == len(docs)
    for r in rows:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken <= 3 * (r.size or 0) and len(r.positions) <= 3
        assert list(r.positions) == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    firsts = [r.positions[0] if r.positions else 2 for r in rows]
    assert firsts == sorted(firsts)
    again = source_mixing.mix_sources(df.repartition(2), schedule)
    assert sorted(again.collect(), key=str) == sorted(rows, key=str)
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()
    assert source_mixing.mix_sources(df.limit(0), schedule).collect() == []


def test_demand_is_inverted_along_its_schedule(spark):
    knots = [0.0, 2.0, 0.0, 0.0, 4.0]
    times = np.linspace(0, 1, 41)
    times = times[(times < 0.5) | (times > 0.75)]  # nothing is wanted between
    # The area up to each time, by many small steps.
    fine = np.linspace(0, 1, 400_001)
    grown = np.concatenate([[0], np.cumsum(np.interp((fine[1:] + fine[:-1]) / 2, np.linspace(0, 1, 5), knots))])
    shares = np.interp(times, fine, grown / grown[-1])
    df = spark.createDataFrame([(float(t), float(s), knots) for t, s in zip(times, shares)], "t double, share double, knots array<double>")
    found = df.select("t", source_mixing.time_of(F.col("share"), F.col("knots"), source_mixing.areas(F.col("knots"))).alias("found")).collect()
    for r in found:
        assert r.found == pytest.approx(r.t, abs=2e-3)
