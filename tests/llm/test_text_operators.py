"""Operators on text against brute-force versions, over small rows with odd cases.

All texts here are made up for the tests.
"""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantilla.llm import (
    byte_bpe,
    language_model,
    near_duplicates,
    packing,
    quality,
    queries,
    sharding,
    token_counts,
    toxicity,
    url_filters,
    winnowing,
)

LONG = " ".join(f"word{i % 700} of{i}" for i in range(9000))
ODD = [
    None, "", " ", "\n\n", "one", "Two words", "  led by spaces", "ends in spaces  ", "a  b \n c\td", "it's we'll 'tis",
    "x\0y z", "café 中文 \U0001f600 ok", " odd space \x85 z", "<|endoftext|> as text", LONG,
    "same text here twice", "same text here twice",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i != 5 else None, t, "n", 1, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, score int, IDS string")


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def test_site_rules_fit_hosts_and_subdomains_and_the_longest_wins(spark):
    rules = [
        url_filters.site_rule("net/", "block"), url_filters.site_rule("example.net/en/", "allow"),
        url_filters.phrase_rule("cheap-pills", "block"), url_filters.site_rule("example.org/a", "block"),
    ]
    expected = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://www.example.net/en/1?q#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://x.com/buy/cheap-pills.html": ("x.com", "/buy/cheap-pills.html", "cheap-pills", "block"),
        "http://x.com/cheap-pillsbury": ("x.com", "/cheap-pillsbury", None, "allow"),
        "http://example.org/about": ("example.org", "/about", "example.org/a", "block"),
        "http://x.com?u=a.net/": ("x.com", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, 1) for u in [*expected, "no scheme.net/"]], "url string, HOST int")
    found = url_filters.filter_urls(urls, rules).collect()
    assert len(found) == len(expected) + 1
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == expected[r["url"]]
    assert url_filters.filter_urls(urls.limit(0), rules).count() == 0


def test_phrases_fit_in_any_case_and_cover_common_unwanted_sites(spark):
    # Made up for the test.
    expected = {
        "http://x.example/CASINO/1": "block", "http://x.example/Cheap-Pills": "block", "http://best-poker.example/": "block",
        "http://ADS.x.example/": "block", "http://x.example/adult/": "block", "http://x.example/viagra.html": "block",
        "http://x.example/loads/alphabets/adulthood": "allow",
    }
    urls = spark.createDataFrame([(u,) for u in expected], "url string")
    found = url_filters.filter_urls(urls, [*queries.URL_RULES, url_filters.phrase_rule("Cheap-Pills", "block")]).collect()
    assert {r["url"]: r["verdict"] for r in found} == expected


def test_only_rules_of_the_rarest_token_are_fetched():
    rule = url_filters.site_rule("example.net/en/", "block")
    assert url_filters.index_rules([rule], {"example": 9, "net": 3, "en": 5}) == {"net": [rule]}


def test_curve_visits_every_cell_by_steps_to_neighbours():
    places = {sharding.curve_index(c, 3): c for c in product(range(8), repeat=3)}
    assert sorted(places) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(places[i], places[i + 1])) == 1 for i in range(511))


def test_shards_are_even_and_hold_every_row(odd):
    found = sharding.shard(odd.withColumn("size", F.length("text")), ["lang", "size"], 4).collect()
    shards = defaultdict(list)
    for r in found:
        shards[r["shard"]].append(r["slot"])
    assert len(found) == len(ODD) + 1
    assert sorted(map(len, shards.values())) == [4, 4, 5, 5]
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sharding.shard(odd.limit(0), ["lang"], 4).count() == 0


def test_long_names_with_a_common_start_take_different_steps(spark):
    draw = random.Random(4)
    names = [f"https://a-very-long-common-start.example/{c}" for c in "abcdefgh"] + [None]
    rows = spark.createDataFrame([(i, draw.choice(names), -i) for i in range(900)], "doc_id long, source string, _curve int")
    values = sorted(r.source for r in rows.collect() if r.source)
    ends = {values[math.ceil(i * len(values) / 4) - 1] for i in range(1, 5)}
    assert set(sharding.text_cuts(rows, "source", 4)) == ends
    found = sharding.shard(rows, ["source"], 9).collect()
    assert all(r["_curve"] == -r["doc_id"] for r in found)
    held = defaultdict(set)
    for r in found:
        held[r["shard"]].add(r["source"])
    assert max(map(len, held.values())) <= 3  # a filter on one source skips most shards


def test_winnowing_picks_the_rightmost_least_hash_of_each_window():
    draw = random.Random(1)
    for size in (1, 5, 15, 16, 17, 39, 40, 200):
        text = "".join(draw.choice("ab") for _ in range(size))
        hashes = winnowing.gram_hashes(np.array([ord(c) for c in text]), min(16, size)).tolist()
        width = min(24, len(hashes))
        expected = {max(range(i, i + width), key=lambda j: (-hashes[j], j)) for i in range(len(hashes) - width + 1)}
        chosen, places = winnowing.winnow(text)
        assert places.tolist() == sorted(expected)
        assert [int(h) % (1 << 32) for h in chosen] == [hashes[p] for p in sorted(expected)]


def test_shared_passages_share_a_fingerprint():
    passage = "a passage of just as many letters as needed"[: winnowing.GRAM + winnowing.WINDOW - 1]
    a, b = (set(winnowing.winnow(t)[0].tolist()) for t in (f"begin {passage} end", f"quite another {passage}!"))
    assert a & b


def test_fingerprints_and_likeness_of_odd_texts(odd):
    marked = winnowing.with_fingerprints(odd, {"text": "marks"})
    rows = marked.select("text", "marks", winnowing.likeness(F.col("marks"), F.col("marks")).alias("like")).collect()
    assert len(rows) == len(ODD) + 1 and all(r["like"] == 1 for r in rows)
    assert all(r["marks"] == winnowing.winnow(r["text"] or "")[0].tolist() for r in rows)


def test_byte_bpe_gives_the_ids_of_tiktoken_and_decodes_to_the_text(odd):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    known = {t: i for i, t in enumerate(byte_bpe.read_ranks(ranks))}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=known, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd, ranks), ranks).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        assert r["ids"] == reference.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")


def test_token_counts_follow_random_edits():
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encode, count = byte_bpe.encoder(ranks), token_counts.counter(ranks)
    draw = random.Random(2)
    for _ in range(60):
        text = "".join(draw.choice(["the ", "cat's", " ", "\n", "12", "'", "re", ", ", "é"]) for _ in range(draw.randrange(60)))
        pieces = token_counts.split_pieces(text)
        assert pieces == re.split(r"(?<=\S)(?= \S)", text)
        tree = token_counts.TokenTree(pieces, count(pieces))
        for _ in range(8):
            a, b = sorted(draw.randrange(len(text) + 1) for _ in range(2))
            new = draw.choice(["", " ", "x", "'re", " new words ", "\n"])
            tree.edit((a, b, new), count)
            text = text[:a] + new + text[b:]
            assert "".join(tree.pieces) == text
            assert tree.tokens == len(encode([text])[0])


def test_masking_finds_addresses_and_long_numbers():
    # Made up for the test.
    text = "to a.b@c.example or 1234 5678 9012, not a@b, x123456789 or 12345678; " + "y" * 50_000
    edits = token_counts.mask_private(text)
    assert [(text[a:b], new) for a, b, new in edits] == [("1234 5678 9012", "<number>"), ("a.b@c.example", "<mail>")]


def test_counts_after_cleaning_odd_texts(odd):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    steps = [token_counts.mask_private, token_counts.drop_repeated_lines]
    rows = token_counts.count_after_edits(token_counts.count_tokens(odd, ranks), ranks, steps).collect()
    assert len(rows) == len(ODD) + 1
    assert all(r["edited_tokens"] == len(byte_bpe.encoder(ranks)([r["edited_text"]])[0]) for r in rows)


def test_mixture_scores_add_up_to_the_defined_base(spark, odd):
    scored = language_model.score_texts(odd.drop("score"), F.lit(True), F.col("doc_id") % 2 == 0).collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for t in [*ODD, ODD[-1]] for w in tokens(t))
    total = sum(counts.values())
    texts = {i: t for i, t in enumerate(ODD)} | {None: ODD[5]}
    assert len(scored) == len(ODD) + 1
    for r in scored:
        words = tokens(texts[r["doc_id"]])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), len(words), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert language_model.score_texts(odd.limit(0), F.lit(True), F.lit(True)).count() == 0


def test_scores_do_not_depend_on_how_documents_lie_in_files(spark, scratch_dir, monkeypatch):
    draw = random.Random(7)
    word = lambda i: f"{'abcd'[i // 60]}{int(draw.expovariate(0.1 + i // 60))}"  # neighbours share a vocabulary
    rows = [(i, " ".join(word(i) for _ in range(300 if i % 9 == 0 else 40))) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    scores = []
    for name, block_rows, block_bytes, part_bytes in (("whole", 2048, 1 << 26, 1 << 25), ("cut", 8, 1 << 26, 4000), ("sized", 64, 10_000, 9000)):
        for limit, value in (("BLOCK_ROWS", block_rows), ("BLOCK_BYTES", block_bytes), ("PART_BYTES", part_bytes)):
            monkeypatch.setattr(language_model, limit, value)
        docs.write.parquet(f"{scratch_dir}/{name}")
        stored = spark.read.parquet(f"{scratch_dir}/{name}")
        found = language_model.score_texts(stored, F.col("doc_id") % 7 != 2, F.col("doc_id") % 7 == 3).collect()
        scores.append([r["score"] for r in sorted(found, key=lambda r: r["doc_id"])])
    assert scores[0] == pytest.approx(scores[1], rel=1e-12) and scores[0] == pytest.approx(scores[2], rel=1e-12)


def test_scores_are_those_of_the_mixture_counted_one_by_one(odd, monkeypatch):
    weights = language_model.Weights(np.append(0.0, np.linspace(0.2, 0.9, language_model.BUCKETS - 1)), 0.7)
    monkeypatch.setattr(language_model, "learn_weights", lambda *cases: weights)
    learned = F.coalesce(F.col("doc_id"), F.lit(0)) % 3 != 1
    scored = language_model.score_texts(odd.drop("score"), learned, F.lit(True)).collect()
    texts = {i: t for i, t in enumerate(ODD) if i != 5} | {None: ODD[5]}
    tokens = {i: [None, *(t or "").encode().lower().split(), None] for i, t in texts.items()}
    single, pairs = Counter(), Counter()
    for i in [*texts, len(ODD) - 1]:  # the last row is there twice
        if (i or 0) % 3 != 1:
            single.update(tokens[i][1:])
            pairs.update(zip(tokens[i], tokens[i][1:]))
    total = sum(single.values())
    for r in scored:
        expected = 0
        for before, word in zip(tokens[r["doc_id"]], tokens[r["doc_id"]][1:]):
            seen = single[before]
            pair = weights.pair[min(seen.bit_length(), language_model.BUCKETS - 1)]
            rest = 0.7 * single[word] / total + 0.3 / (len(single) + 1)
            expected += math.log10(pair * (pairs[before, word] / seen if seen else 0) + (1 - pair) * rest)
        assert r["score"] == pytest.approx(expected)


def test_weights_find_the_mixture_that_made_the_cases():
    draw = np.random.default_rng(3)
    after, single = draw.exponential(size=(2, 4000)) * [[4.0], [2.0]]
    n = 0.7 * after + 0.3 * (0.5 * single + 0.5)  # cases as often as the mixture makes them
    weights = language_model.learn_weights(np.full(4000, 3), after, single, n)
    best = lambda pair: (n * np.log(pair * after + (1 - pair) * (weights.single * single + 1 - weights.single))).sum()
    assert best(weights.pair[3]) >= max(best(p) for p in (0.05, 0.3, 0.6, 0.9)) - 1


def plain_statistics(text):
    words = re.findall("[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_statistics_and_verdicts(spark):
    good = " ".join(f"plain{chr(97 + i % 26)} talk about{chr(97 + i // 26)}" for i in range(100))
    junk = " ".join(f"%%% plain{chr(97 + i % 26)} |||" for i in range(100))
    again = "one two three four five six seven eight nine\n" * 4 + "# end"
    texts = [good, good + "!", junk, junk + "%", again, "a " * 30, *ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = docs.where("doc_id < 2").select("doc_id")
    rows = quality.judge_quality(docs, trusted).collect()
    for r in rows:
        found = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert found == plain_statistics(r["text"] or "")
        assert r["base_failed"] == (found[0] < 20 or 100 * found[4] > 30 * found[0])
    kept = {r["doc_id"]: r["kept"] for r in rows}
    assert kept[0] and kept[1] and not kept[2] and not kept[3] and not kept[4]
    assert quality.judge_quality(docs.limit(0), trusted).count() == 0


def test_packing_keeps_ids_and_every_capacity(odd):
    reference = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    reference.encode_special_tokens = True
    pieces = packing.cut_pieces(odd, tokenizer_file("byte_bpe_50k.tiktoken"), tokens=256)
    whole = defaultdict(dict)
    for r in pieces.where("doc_id IS NOT NULL AND doc_id < 16").collect():
        assert r["length"] == len(r["ids"]) <= 256
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        whole[r["doc_id"]][r["start"]] = r["ids"]
    for i, parts in whole.items():
        ids = [x for _, part in sorted(parts.items()) for x in part]
        assert ids == [*reference.encode(ODD[i] or "", add_special_tokens=False).ids, 0]
    for rule in ("norm", "dot"):
        capacity = packing.Capacity(256, 3, 40_000 + 256 * 256, rule=rule)
        placed = defaultdict(list)
        for r in packing.pack(pieces.drop("ids"), capacity, group_pieces=40).collect():
            placed[r["sequence_id"]].append((r["offset"], r["length"]))
        for found in placed.values():
            lengths = [n for _, n in sorted(found)]
            assert [o for o, _ in sorted(found)] == [sum(lengths[:i]) for i in range(len(lengths))]
            assert sum(lengths) <= 256 and len(lengths) <= 3 and sum(n * n for n in lengths) <= capacity.attention


def test_packing_in_groups_takes_hardly_more_sequences_than_at_once(spark):
    draw = random.Random(8)
    lengths = [draw.randrange(1, 60) for _ in range(2000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    capacity = packing.Capacity(256, 256, 256 * 256)
    rows = packing.pack(pieces, capacity, group_pieces=100).collect()
    assert sorted((r["doc_id"], r["length"]) for r in rows) == list(enumerate(lengths))
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 256 and len(filled) <= math.ceil(sum(lengths) / 256) + 2


def test_copies_take_one_place_among_labelled_documents(spark):
    texts = ["copied text"] * 60 + [f"text {i}" for i in range(40)]  # made up for the test
    docs = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    rows = toxicity.labelled_sample(docs, docs.select("doc_id", "toxic"), 16, "doc_id", "text").collect()
    assert len({r["text"] for r in rows}) == len(rows) == 32
    assert Counter((r["toxic"], r["part"]) for r in rows) == {(0, 0): 12, (0, 1): 4, (1, 0): 12, (1, 1): 4}


def test_toxic_spelling_is_found_in_documents_held_out(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice(["ta", "ri", "mo", "len", "su"]) for _ in range(draw.randrange(1, 5)))
    insult = lambda: "zorg" + draw.choice(["ta", "ri", "mo", "len", "su", ""])  # a made-up insult in many forms
    rows = [(i, " ".join([word() for _ in range(80)] + [insult()] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = toxicity.train(docs, docs.where("doc_id < 400"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 400"), learned).collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(t,) for t in ODD], "text string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd, learned).collect())
    assert toxicity.train(docs, docs.limit(0)) is None


def plain_simhash(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashed = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def test_simhash_of_odd_texts():
    assert all(near_duplicates.simhash(t) % (1 << 64) == plain_simhash(t) for t in ODD if t and t is not LONG)
    assert near_duplicates.simhash("") == near_duplicates.simhash(" \n") == 0


def test_groups_are_those_of_all_pairs(spark):
    draw = random.Random(5)
    flip = lambda f: f ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64))
    marks = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(120):
        marks.append(flip(draw.choice(marks)))
    marks += [0xABCD << 40 | draw.getrandbits(9) for _ in range(150)]  # a large group: long posting lists
    marks += marks[:5]
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    roots = list(range(len(marks)))

    def find(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for i, j in product(range(len(marks)), repeat=2):
        if i < j and (marks[i] ^ marks[j]).bit_count() <= 2:
            a, b = find(i), find(j)
            roots[max(a, b)] = min(a, b)
    marked = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    rows = near_duplicates.group_near_duplicates(marked).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: find(i) for i in range(len(marks))}


def test_one_document_of_each_group_stays(odd):
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    texts = [r["text"] for r in kept.collect()]
    assert texts.count("same text here twice") == 1
    assert sum(not (t or "").strip() for t in texts) == 1
    assert near_duplicates.drop_near_duplicates(odd.limit(0)).count() == 0


def test_callers_columns_survive_whatever_their_names(odd):
    names = ["_words", "_grams", "text_", "words", "_row", "_last", "_group", "_pieces", "pieces", "first", "cut"]
    docs = odd.select("doc_id", "text", *(F.lit(n).alias(n) for n in names))
    judged = quality.judge_quality(docs, docs.select("doc_id").limit(3))
    packed = packing.pack(packing.cut_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep_ids=False))
    for found in (judged, packed):
        assert {tuple(r) for r in found.select(names).collect()} == {tuple(names)}


def test_trusted_documents_are_bounded_and_no_text_is_shuffled(spark, odd, monkeypatch):
    monkeypatch.setattr(quality, "TRUSTED_DOCUMENTS", 2)
    few = quality.bucket_weights(odd, odd.select("doc_id"))
    ids = odd.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(2)
    assert few == quality.bucket_weights(odd, ids) and any(few)


def test_likelihood_ratio_against_plain_counts(spark):
    """Made-up texts; the weights of a bucket from counts of the same buckets."""
    texts = ["good words here", "bad stuff", "good stuff, good words", "other"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    grams = {r.doc_id: r.g for r in docs.select("doc_id", quality.ngram_buckets(F.col("text")).alias("g")).collect()}
    raw, trusted = Counter(b for g in grams.values() for b in g), Counter(grams[0] + grams[2])
    n_raw, n_trusted = (sum(c.values()) + quality.BUCKETS for c in (raw, trusted))
    weight = lambda b: math.log((trusted[b] + 1) / n_trusted) - math.log((raw[b] + 1) / n_raw)
    judged = quality.judge_quality(docs, docs.where("doc_id IN (0, 2)"))
    for r in judged.collect():
        assert r.quality_score == pytest.approx(sum(map(weight, grams[r.doc_id])) / len(grams[r.doc_id]), abs=1e-4)


def test_counts_of_any_size_are_sent_whole():
    for counts in ([], [0], [1, 255], [5, 4_294_967_301, 0], [2**52 + 1, 3]):
        counts = np.array(counts, np.int64)
        assert (language_model.counts_from_bytes(language_model.counts_to_bytes(counts)) == counts).all()
        assert (language_model.sparse_from_bytes(language_model.sparse_to_bytes(counts), len(counts)) == counts).all()
