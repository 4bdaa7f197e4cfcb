"""Each operator against a brute-force version, on small tables that the tests make up."""

import collections
import hashlib
import random
import re
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticktape.llm import (chat_format, components, decontamination, embedding_dedup, id_filters, language_id, mixing, ngram_join,
                          repeated_strings, sharding, url_filters, words)
from ticktape.llm.suffix_array import suffix_array

SYLLABLES = "ka to mi ren sul vo da pi lo ne sha gru bel tan wi".split()


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Prose, copies, near copies, shared passages, and odd rows."""
    rng = random.Random(3)
    out = [prose(rng, rng.randint(60, 300)) for _ in range(40)]
    shared = prose(rng, 90)
    out += [out[0], out[0], out[1].upper(), shared + " " + prose(rng, 50), prose(rng, 70) + "\n" + shared]
    for i in range(2, 8):
        words = out[i].split()
        words[len(words) // 2] = "changed"
        out.append(" ".join(words))
    return [*out, None, "", " \t\n", "one", "One", "one two three", "ab " * 400, "ab " * 500, "é" * 900, prose(rng, 20_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "src%d" % (i % 3) if i % 7 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, set string").repartition(3)


def smallest(links, ids):
    root = {i: i for i in ids}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 140)] + [(200, 200)]
    found = components.connected_components(spark.createDataFrame(links, "x long, y long"))
    assert {r.id: r.component for r in found.collect()} == smallest(links, {i for x in links for i in x})


def test_suffix_array():
    rng = np.random.default_rng(0)
    for _ in range(300):
        x = rng.integers(0, rng.integers(1, 5), rng.integers(0, 40))
        assert suffix_array(x).tolist() == sorted(range(len(x)), key=lambda i: x.tolist()[i:])


def test_similar_documents(docs, texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    words = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in x] for x in words]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    links = [(i, j) for i, j in combinations(range(len(sets)), 2)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    want = smallest(links, range(len(sets)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_repeated_strings(docs, texts, monkeypatch):
    data, seen = [(t or "").encode() for t in texts], {}
    for i, b in enumerate(data):
        for k in range(len(b) - 399):
            seen.setdefault(b[k:k + 400], []).append((i, k))
    gone = [np.zeros(len(b), bool) for b in data]
    for places in seen.values():
        for i, k in places if len(places) > 1 else []:
            gone[i][k:k + 400] = True
    want = {i: (len(b), int(g.sum()), bytes(np.frombuffer(b, np.uint8)[~g])) for i, (b, g) in enumerate(zip(data, gone))}
    for segments in (400, 1):  # also with every core in several suffix arrays
        monkeypatch.setattr(repeated_strings, "SEGMENTS", segments)
        got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_strings.without_repeats(docs).collect()}
        assert got == want


def test_embeddings(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    rows = [(i, base[i % 40] + rng.standard_normal(16) * 0.02 * (i // 40), i % 40 % 3) for i in range(160)]
    table = [(i, [float(x) for x in v], label) for i, v, label in rows] + [
        (200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, [], 1), (205, [1.0] * 16, None)]
    unit = {i: (v / np.linalg.norm(v), label) for i, v, label in rows}
    links = [(i, j) for i, j in combinations(unit, 2) if unit[i][1] == unit[j][1] and unit[i][0] @ unit[j][0] >= 0.98]
    want = smallest(links, [r[0] for r in table])
    found = embedding_dedup.near_duplicates(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {
        i: (sum(i in x for x in links), want[i]) for i in want}


def test_chat_round_trip(spark):
    # Turns made up to hold the template's own marks.
    turns = [(1, 0, "user", "\\### a: </turn>\n"), (1, 1, "assistant", "</turn></turn>\\"), (1, 2, "a:b\\", None), (2, 0, None, "é###é"),
             (2, None, "assistant", "last")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_turns(table)
    read = sorted(chat_format.read_turn(r.formatted) for r in formatted.collect())
    assert read == sorted((role or "", text or "") for _, _, role, text in turns)
    digest = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(b"</turn></turn>\\").hexdigest() and digest[1].n_turns == 3
    assert digest[2].turns_sha256 == hashlib.sha256("\né###é\nassistant\nlast\n".encode()).hexdigest()


def test_languages(spark):
    rng, rows = random.Random(5), []
    for lang, parts in (("aa", "ka to mi ren sul"), ("bb", "vo da pi lo ne")):
        rows += [(len(rows) + i, " ".join("".join(rng.choices(parts.split(), k=2)) for _ in range(30)), lang) for i in range(60)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    learned = language_id.learn_prototypes(table.where(~language_id.held_out()))
    found = table.select("doc_id", "lang", language_id.held_out().alias("out"), language_id.language_of("text", learned).alias("f")).collect()
    assert all(r.f.lang == r.lang for r in found if r.doc_id < 900 and r.out)
    assert {r.f.lang for r in found if r.doc_id >= 900} == {"und"}
    assert language_id.learn_prototypes(table.limit(0)) == {}


def test_only_texts_without_letters_have_no_language(spark):
    texts = ["a", "1 a", "ab", "é", "..", "", None, "x" * 9, "ab"]
    found = language_id.profiles(pd.Series(texts))
    assert found.any(axis=1).tolist() == [bool(re.search("[a-zé]", t or "")) for t in texts]
    assert (found[2] == found[8]).all()
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 7, 8}


def test_url_verdicts(spark):
    urls = {"https://www.Example.com/en/1": "allow", "http://a.example.com/en/": "block", "http://notexample.com/en/": "allow",
            "http://x.net/es/1?q": "block", "http://x.net/ES/1": "allow", "http://ads.shop.org/": "block", "http://loads.org/": "allow",
            "nothing": "allow", None: "allow", "http://net/fr/": "block"}
    rules = url_filters.site_rule_table(spark, url_filters.SITE_RULES).unionByName(
        url_filters.pattern_rule_table(spark, url_filters.PATTERN_RULES))
    table = spark.createDataFrame([(u,) for u in urls] * 2, "url string")
    found = url_filters.judge_urls(table, rules).collect()
    assert len(found) == 2 * len(urls) and {r.url: r.verdict for r in found} == urls


def site_verdict(url):
    """Host, path and the longest fitting site rule of a URL, by string comparisons alone."""
    host, path = "", ""
    if url and "://" in url:
        rest = re.split("[?#]", url.split("://", 1)[1], maxsplit=1)[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fitting = [(h + p, v) for v, h, p in url_filters.SITE_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *max(fitting, key=lambda r: len(r[0]), default=(None, "allow")))


def test_site_rules_and_clashing_names(spark):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "badexample.com", "net", "x.NET", "com", "x.com.org", "É.net", ""]
    urls = [f"{start}{host}{path}" for start in ("http://", "x://y://", "") for host in hosts
            for path in ("", "/", "/en", "/en/", "/en/a?b", "/es/#/fr/", "?/es/", "/fr/\n", "/EN/", "//es/")] + [None, "", "://"]
    table = spark.createDataFrame([(u, 1, 2, "r", 3) for u in urls], "url string, _url int, _best int, rule string, token int")
    found = url_filters.judge_urls(table, url_filters.site_rule_table(spark, url_filters.SITE_RULES))
    assert found.columns == ["url", "_url", "_best", "token", "host", "path", "rule", "verdict"]
    rows = {r.url: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows == {u: site_verdict(u) for u in urls}
    assert url_filters.judge_urls(table.limit(0), url_filters.site_rule_table(spark, url_filters.SITE_RULES)).count() == 0


def test_shards_keep_clashing_columns(spark):
    names = ["_group", "_key", "_part", "_start", "_size", "_shard", "_piece", "_slot", "_to", "_over", "shard"]
    docs = spark.createDataFrame([(i, i % 5, *[i] * len(names)) for i in range(50)], ["doc_id", "text", *names])
    placed = sharding.shard_documents(docs, [F.col("text")], 4)
    assert placed.columns == ["doc_id", "text", *names[:-1], "shard", "slot"]
    rows = placed.collect()
    assert all(r[c] == r.doc_id for r in rows for c in names[:-1])
    assert sorted(collections.Counter(r.shard for r in rows).values()) == [12, 12, 13, 13]


def test_mix_and_shards(spark, docs, texts):
    placed = mixing.words_taken(*mixing.mix_sources(docs, mixing.word_count(F.col("text")), slot_words=16)).collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(texts)))
    for source in {r.source for r in placed}:
        own = [r for r in placed if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target) and all(r.taken <= 3 * r.size for r in own)
    rows = sharding.shard_texts(docs.unionByName(docs), 7).collect()
    held = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in held.values()) and max(map(len, held.values())) - min(map(len, held.values())) <= 1
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)


def test_benchmark_with_other_values(spark):
    item = "Alice had 12 apples and gave 5 kg of them to Bob before the trip to Paris began."
    other = "Once more. Carol had 99 apples and gave 7 pounds of them to Dave before the trip to Rome began. The end"
    found = decontamination.find_benchmark(
        spark.createDataFrame([(1, other), (2, item), (3, None), (4, "Bob had 12 apples.")], "doc_id long, text string"),
        spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in found} == {(1, 1, False), (2, 1, True)}


def test_equal_texts_share_a_shard(spark):
    def cut(texts):
        rows = sharding.shard_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
        held = {}
        for r in rows:
            held.setdefault(texts[r.doc_id], []).append(r.shard)
        sizes = [sum(x.count(s) for x in held.values()) for s in range(8)]
        assert len(rows) == len(texts) and max(sizes) - min(sizes) <= 1
        return held, sum(len(set(x)) > 1 for x in held.values())
    pairs = [f"pair {i}" for i in range(1900)] * 2
    assert cut(pairs + [f"single {i}" for i in range(200)])[1] == 0
    held, apart = cut(["large"] * 1300 + ["most of a shard"] * 400 + pairs[:650] * 2 + [f"single {i}" for i in range(1000)])
    assert apart == 1 and len(set(held["large"])) <= 6


def leaks(spark, item, *texts):
    found = decontamination.find_benchmark(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                           spark.createDataFrame([(1, item)], "item_id long, text string"))
    return {r.doc_id: r.exact for r in found.collect()}


def test_benchmark_with_repeated_clauses(spark):
    clauses = lambda names, numbers: " and ".join(f"{n} has {k} apples" for n, k in zip(names.split(), numbers)) + " in the basket today."
    item = clauses("Tom Ann Bob Eve Kim", [3, 5, 6, 8, 9])
    other = clauses("Max Lea Jim Zoe Pam", [2, 4, 7, 11, 12])
    mixed = clauses("Max Max Max Max Max", [2, 2, 2, 2, 2])
    texts = [" ".join(["word"] * n + [item]) for n in range(8)]
    assert leaks(spark, item, *texts, "Once more: " + other, mixed) == {**dict.fromkeys(range(8), True), 8: False}


def test_benchmark_with_dense_values(spark):
    shop = "A shop sells {} 3 kg of rice for {} dollars and {} 7 kg of beans for {} dollars. How much do they pay?"
    assert leaks(spark, shop.format("Anna", 5, "Peter", 9), shop.format("Maria", 6, "Oscar", 8)) == {0: False}
    gift = "{0} has {2} apples. {1} has {3} apples. {0} gives {4} of them to {1}. How many apples does {0} have now?"
    assert leaks(spark, gift.format("Tom", "Ann", 12, 7, 3), gift.format("Max", "Lea", 15, 8, 2)) == {0: False}
    assert leaks(spark, "12 5 7 8 9 3", "so 12 5 7 8 9 3 it is", "so 11 4 6 7 8 2 it is") == {0: True}


@pytest.mark.parametrize("per_range, block", [(4_000_000, 1024), (50, 4)])
def test_similar_documents_in_many_ranges_and_blocks(spark, monkeypatch, per_range, block):
    monkeypatch.setattr(ngram_join, "PER_RANGE", per_range)
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng, rows = random.Random(8), []
    for size in (3, 5, 6, 7, 8, 9, 12, 20, 60, 200):  # chains of texts that each differ a little from one before
        family = [prose(rng, size).split()]
        for _ in range(14):
            words = list(rng.choice(family))
            words[rng.randrange(size)] = prose(rng, 1)
            family.append(words + [prose(rng, 1)] * rng.randint(0, 1))
        rows += [" ".join(w) for w in family]
    rng.shuffle(rows)
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, rows)]
    links = [(i, j) for i, j in combinations(range(len(sets)), 2) if 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs).collect()} == smallest(links, range(len(sets)))


def test_exchanged_ngrams_take_few_bytes_in_any_number_of_ranges(spark):
    rng = random.Random(9)
    docs = spark.createDataFrame([(i, prose(rng, 300)) for i in range(400)], "doc_id long, text string").coalesce(1)
    sent = ngram_join._exchanged(docs, docs, 8, 5).where("range >= 0")
    size = sent.selectExpr("sum(length(owners) + length(codes) + length(numbers)) / sum(length(codes) / 4)").first()[0]
    assert size <= 8


@pytest.mark.parametrize("slots", [64, 1 << 26])
def test_documents_without_dropped_ones(spark, monkeypatch, slots):
    monkeypatch.setattr(id_filters, "SLOTS", slots)
    docs = spark.range(300).selectExpr("nullif(id % 200, 7) AS doc_id", "repeat('word ', 2000) || id AS text")
    dropped = spark.range(0, 200, 9).selectExpr("id AS doc_id")
    expected = sorted(r.text for r in docs.collect() if r.doc_id is None or r.doc_id % 9)
    assert sorted(r.text for r in id_filters.without_ids(docs, dropped).collect()) == expected
    assert id_filters.without_ids(docs, dropped.limit(0)).count() == 300


def test_texts_stay_where_they_are_when_similar_documents_go(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan, plan


def test_text_steps_take_memory_in_proportion_to_a_piece():
    rng = random.Random(4)
    text = prose(rng, 3000)
    batch = pa.record_batch({"text": [text] * (6_000_000 // len(text))})
    tracemalloc.start()
    for part in words.pieces(batch):
        decontamination.templates(part.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120_000_000


def test_profiles_take_little_memory_with_many_different_letters():
    rng = np.random.default_rng(4)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x4E00 + 500, 1000))) for _ in range(256)]
    tracemalloc.start()
    found = language_id.profiles(pd.Series(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.any(axis=1).all()
    assert peak < 100_000_000
