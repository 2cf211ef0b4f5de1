"""Document operators against brute-force versions, on the small table and on rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm import decontaminate, mixing, passages, quality, repeats, sharding, simhash, tokens
from carelake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, taken string, row int, fingerprint string"
LONG = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, copies, a repeated row, and columns that operators also make."""
    texts = [None, "", " \n\t", LONG, LONG, LONG.upper(), LONG + " psi", "word " * 5000, "é ü 漢字 # $", LONG + "\n" + LONG]
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "a", None, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module", params=["odd", "table"])
def docs(request, spark, odd_docs, small):
    return odd_docs if request.param == "odd" else spark.read.parquet(f"{small}/documents.parquet")


def _texts(docs):
    return sorted((r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect())


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (50, 100), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(i, 1) for i in range(1, 41)} | {(50, 50), (100, 50)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_groups(docs):
    texts = _texts(docs)
    prints = []
    for _, text in texts:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
        parts = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = [i for i, _ in texts]
    while True:
        new = [min(h for q, h in zip(prints, group) if (p ^ q).bit_count() <= 3) for p in prints]
        if new == group:
            break
        group = new
    want = Counter((i, f"{p:016x}", g) for (i, _), p, g in zip(texts, prints, group))
    assert Counter(map(tuple, simhash.near_duplicate_groups(docs).collect())) == want
    kept = {r["doc_id"] for r in simhash.keep_first_of_group(docs).collect()}
    assert kept == {i for i, _, g in want if i == g}


def test_one_row_of_each_group_is_kept(spark):
    """Rows made up for the test: ids that repeat with other texts, repeated rows, and rows without an id."""
    other, third = " ".join(f"w{i}" for i in range(40)), " ".join(f"v{i}" for i in range(40))
    rows = [(1, LONG, "a"), (2, LONG, "a"), (2, other, "a"), (3, other, "a"), (1, LONG, "a"), (1, LONG, "b"),
            (None, third, "a"), (None, third, "a"), (None, third, "b"), (None, other, "a")]
    kept = simhash.keep_first_of_group(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, LONG), (2, other), (None, third)])


def test_large_buckets_link_like_all_pairs():
    rng = np.random.default_rng(3)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 4), dtype=np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(flips, axis=1))
    links = set(zip(*simhash.links_in_bucket(prints, 3)))
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    assert all(close[a, b] for a, b in links)

    def groups(pairs):
        label = list(range(prints.size))
        for _ in label:
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert groups(links) == groups(np.argwhere(close).tolist())


def test_strings_of_earlier_documents_are_removed(docs):
    texts, first = [(i, t.encode()) for i, t in _texts(docs)], {}
    for i, t in texts:
        for k in range(len(t) - 49):
            first.setdefault(t[k:k + 50], i)
    want = Counter()
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(t)))
        want[i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeats.without_repeats(docs).collect())) == want


def _shingles(words):
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_bucket_links_connect_like_all_similar_pairs():
    rng = np.random.default_rng(8)
    base = [b"w%d" % x for x in range(60)]
    texts = []
    for _ in range(150):  # stretches of one text, some with a changed word
        a, n = int(rng.integers(0, 12)), int(rng.integers(12, 48))
        words = base[a:a + n]
        if rng.random() < 0.3:
            words[int(rng.integers(0, n))] = b"other"
        texts.append(words)
    sets = [_shingles(t) for t in texts]
    similar = [(a, b) for a in range(150) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9]

    def groups(links):
        label = list(range(150))
        while any(label[a] != label[b] for a, b in links):
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    links = passages.similar_in_bucket(sets)
    assert groups(links) == groups(similar) and {tuple(sorted(x, reverse=True)) for x in links} <= set(similar)


def _cut(words):
    """First word of each piece, by its definition."""
    codes = [zlib.crc32(w) for w in words]
    pairs = []
    for a, b in zip(codes, codes[1:]):
        h = (a * 0x9E3779B97F4A7C15 ^ b * 0xC2B2AE3D27D4EB4F) % 2**64
        pairs.append(h ^ h >> 31)
    r = passages.REACH
    return [0] + [i + 1 for i, h in enumerate(pairs)
                  if h < min(pairs[max(0, i - r):i], default=2**64) and h <= min(pairs[i + 1:i + 1 + r], default=2**64)]


def _similar_lines(texts):
    """(doc_id, place, words, first doc_id, first place) of each line in a group of similar ones, from all pairs."""
    found = []
    for i, t in texts:
        at = 0
        for line in t.encode().lower().split(b"\n"):
            w = line.split()
            if len(w) >= passages.SHINGLE_WORDS:
                found.append((i, at, tuple(w)))
            at += len(w)
    found = sorted(set(found))
    sets, label = [_shingles(w) for _, _, w in found], list(range(len(found)))
    links = [(a, b) for a in range(len(found)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {(*found[a][:2], len(found[a][2]), *found[g][:2]) for a, g in enumerate(label) if found[a][:2] != found[g][:2]}


def _shared_stretches(texts):
    """The same of each piece that an earlier place holds too, followed word by word to the ends of the pieces beside it."""
    found = defaultdict(set)
    for i, t in texts:
        w = t.encode().lower().split()
        at = [*_cut(w), len(w)]
        for k, (a, b) in enumerate(zip(at, at[1:])):
            if b - a >= passages.MIN_WORDS:
                found[tuple(w[a:b])].add((i, a, tuple(w[at[max(0, k - 1)]:a]), tuple(w[b:at[min(k + 2, len(at) - 1)]])))
    out = set()
    for piece, places in found.items():
        first = min(places)
        for i, a, before, after in places - {first}:
            left = next((k for k, (x, y) in enumerate(zip(before[::-1], first[2][::-1])) if x != y), min(len(before), len(first[2])))
            right = next((k for k, (x, y) in enumerate(zip(after, first[3])) if x != y), min(len(after), len(first[3])))
            out.add((i, a - left, left + len(piece) + right, first[0], first[1] - left))
    return out


def test_repeated_passages(docs):
    texts = _texts(docs)
    got = Counter(map(tuple, passages.repeated_passages(docs).collect()))
    assert got == Counter(_similar_lines(texts) | _shared_stretches(texts))


def _share_found(spark, texts, n):
    """Of each second made-up text, the share of the ``n`` words from its middle on that are found in the text before it."""
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    gone = defaultdict(set)
    for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        gone[r["doc_id"]] |= set(range(r["place"], r["place"] + r["n_words"]))
    return sum(len(gone[i] & set(range(len(t) // 2 - n // 2, len(t) // 2 + n - n // 2))) for i, t in enumerate(texts) if i % 2) / (n * len(texts) // 2)


@pytest.mark.parametrize("around,n,edited", [(0, 10, 0), (0, 50, 0), (40, 51, 0), (40, 100, 0), (40, 100, 1), (0, 100, 1)])
def test_shared_words_are_found(spark, around, n, edited):
    """Texts of made-up words that share ``n`` words, whole or with one changed, alone or amid others."""
    rng = np.random.default_rng(5)

    def text(size):
        return [f"w{x}" for x in rng.integers(0, 100_000, size)]

    texts = []
    for _ in range(300):
        shared = text(n)
        texts.append(text(around) + shared + text(around))
        if edited:
            shared = [*shared]
            shared[int(rng.integers(0, n))] = "changed"
        texts.append(text(around) + shared + text(around))
    assert _share_found(spark, texts, n) > 0.9


def test_variants_of_a_template_link_across_blocks(spark, monkeypatch):
    """Made-up lines that differ in one number; a band holds more of them than a block."""
    monkeypatch.setattr(passages, "BLOCK", 20)
    lines = [(i, LONG + f" {i} " + " ".join(f"z{k}" for k in range(40))) for i in range(150)]
    texts = spark.createDataFrame(lines, "doc_id long, text string")
    assert {tuple(r)[:4] for r in passages.similar_paragraphs(texts).collect()} == {(i, 0, 63, 0) for i in range(1, 150)}


def test_token_ids_round_trip(docs, spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    tokenizer, want, start = Tokenizer.from_file(file), Counter(), 0
    for i, text in _texts(docs):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want[i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
        start += len(ids)
    tokens.write_token_ids(docs, f"{scratch}/ids", file)
    assert Counter(map(tuple, tokens.token_directory(spark, f"{scratch}/ids").collect())) == want


def test_words_encode_like_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE), encoding="utf-8") as f:
        encoder = tokens.WordEncoder(f.read())
    for text in ["a\n b", "a\n\n  b", "  x", "x  ", "it's 12ab!!\t\tz <|endoftext|> q", "a\x1c b\x85c  d", "", "don't  'll ½ ²x _y_"]:
        assert encoder.encode(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_mix_meets_its_targets(docs):
    rows = mixing.mixed(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == [i for i, _ in _texts(docs)]
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    totals = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in totals.values()) == pytest.approx(sum(s for s, _ in totals.values()))
    for source, (size, target) in totals.items():
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == size and target <= 3 * size + 1e-6
        assert abs(sum(r["taken"] for r in own) - target) <= 2 * mixing.BLOCK_WORDS
    assert {tuple(r) for r in rows} == {tuple(r) for r in mixing.mixed(docs).collect()}


def test_blocks_go_to_the_highest_quotients(spark):
    votes = [5300.0, 2417.0, 991.0, 64.0, 10.0, 0.0]
    cells = spark.createDataFrame([(s, f"s{i}", v * (s + 1)) for s in range(3) for i, v in enumerate(votes)],
                                  "shard int, source string, votes double")
    got = {(r["shard"], r["source"]): r["blocks"] for r in mixing.block_quotas(cells, 64).collect()}
    for shard in range(3):
        seats = [0] * len(votes)
        for _ in range(round(sum(votes) * (shard + 1) / 64)):
            best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * seats[i] + 1), -i))
            seats[best] += 1
        assert [got[shard, f"s{i}"] for i in range(len(votes))] == seats


def test_shard_table_is_even_and_stable(docs):
    names = sharding.shard_names(10)
    table = sharding.claim_slots(names, 1009)
    assert sorted(Counter(table).values()) == [100] + [101] * 9
    fewer = sharding.claim_slots(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.15 * 1009
    placed = sharding.placed(docs, names, 1009)
    assert placed.columns == [*docs.columns, "shard"] and placed.count() == docs.count()
    assert placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0


def test_quality_statistics_and_verdicts(docs):
    rows = {r["doc_id"]: r for r in quality.judged(docs).collect()}
    for i, text in _texts(docs):
        words = text.encode().split()
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == (
            len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert rows[i]["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (rows[i]["base_failed"] and rows[i]["kept"])
    kept = quality.kept_documents(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, r in rows.items() if r["kept"]}


def test_quality_follows_the_labels(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    found = quality.judged(spark.read.parquet(f"{medium}/documents.parquet")).filter("NOT base_failed").join(labels, "doc_id")
    right = found.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.95


def test_small_groups_have_their_own_centre(spark):
    """Made-up statistics: a small source of symbol-rich texts beside a large one of prose."""
    rng = np.random.default_rng(4)

    def rows(source, count, symbols):
        return [("en", source, 100, int(rng.integers(440, 560)), int(rng.integers(*symbols)), 0, 0) for _ in range(count)]

    measured = spark.createDataFrame(
        [*rows("prose", 400, (0, 3)), *rows("code", 30, (150, 200)), ("en", "code", 100, 500, 5000, 0, 0)],
        "lang string, source string, " + quality.STATISTICS)
    kept = quality._with_verdict(measured, quality.peer_models(measured)).filter("kept")
    assert {r["source"]: r["count"] for r in kept.groupBy("source").count().collect()} == {"prose": 400, "code": 30}


def test_benchmark_items_are_found(spark, odd_docs):
    items = spark.createDataFrame([(1, LONG), (2, None), (3, " "), (4, "a question that no text holds and its answer"), (5, LONG)],
                                  "item_id long, text string")
    parts = decontaminate.halves(items)
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(odd_docs, parts).collect()}
    holders = {3, 4, 5, 6, 9}
    assert got == {(d, i) for d in holders for i in (1, 5)}
    assert {r["doc_id"] for r in decontaminate.clean_documents(odd_docs, parts).collect()} == set(range(10)) - holders
    assert decontaminate.contaminated(odd_docs, parts.filter("false")).count() == 0


def test_search_equals_plain_search_on_the_table(spark, medium):
    docs, items = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "benchmark"))
    flat = {i: " ".join(t.lower().split()) for i, t in _texts(docs)}
    want = {(d, r["item_id"]) for r in items.collect() for d, t in flat.items() if " ".join(r["text"].lower().split()) in t}
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(docs, decontaminate.halves(items)).collect()}
    assert got == want != set()


def test_mixed_rows_without_ids(spark):
    """Made-up rows without ids, some of them equal, and a column named like the operator's own."""
    texts = [(None, f"w{i % 250} " * 40, s, i % 250) for s, n in (("a", 900), ("b", 300)) for i in range(n)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, copy long")
    got = mixing.mixed_documents(docs, weights=(1, 3))
    assert got.columns == docs.columns
    words = {r["source"]: 40 * r["count"] for r in got.groupBy("source").count().collect()}
    targets = {r["source"]: r["target"] for r in mixing.source_targets(docs.select("source", F.lit(40).alias("size")), (1, 3)).collect()}
    assert targets == {"a": pytest.approx(12_000), "b": pytest.approx(36_000)}
    assert all(abs(words[s] - t) <= 3 * 64 for s, t in targets.items())
    assert all(r["text"].startswith(f"w{r['copy']} ") for r in got.collect())


def test_leaks_do_not_depend_on_the_rows_around(spark):
    """Items of one to five made-up words, in texts that start with the word the last one ended with."""
    rng = np.random.default_rng(3)
    items = [" ".join(f"x{rng.integers(0, 12)}{k}" for _ in range(k)) for k in (1, 2, 3, 4, 5) for _ in range(4)]
    texts = [f"{a} {items[i % 20]} {b}".strip() for i, (a, b) in enumerate(zip(["", "so", "who"] * 20, ["so", "", items[3]] * 20))]
    index = decontaminate.ItemIndex([(i, *(lambda w: (" ".join(w[:-(-len(w) // 2)]), " ".join(w[-(-len(w) // 2):])))(t.split())) for i, t in enumerate(items)])
    alone = [sorted(index.search([t.encode()])[0]) for t in texts]
    assert all(i % 20 in found for i, found in enumerate(alone))
    for _ in range(10):
        order = rng.permutation(len(texts))
        together = index.search([texts[i].encode() for i in order])
        assert [sorted(found) for found in together] == [alone[i] for i in order]


@pytest.mark.parametrize("operator", [
    simhash.near_duplicate_groups, repeats.without_repeats, passages.repeated_passages, mixing.mixed, mixing.mixed_documents,
    sharding.placed, quality.judged, quality.kept_documents])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
