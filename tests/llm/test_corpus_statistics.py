"""Manifest, source divergence and language model against plain versions of them. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ticktape.llm import divergence, language_model, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place long, digest string, term string"
SYLLABLES = "ka to mi ren sul vo da pi lo ne".split()
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def rows():
    """Prose of three sources, one with most rows, repeated rows, a null in every column, and a very long text."""
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 2))).title() for _ in range(n))
    out = [(i, rng.choice(["b", "b", "b", "a", "é"]), rng.choice(["en", "de"]), i, prose(rng.randint(0, 30)) + "é-" * (i % 3)) for i in range(300)]
    out += [out[0], out[0], (5, "b", "en", 5, "other"), (400, None, "en", 1, prose(9)), (401, "", None, 1, prose(9)), (402, "b", "de", None, None),
            (403, "b", "de", 0, ""), (404, "only", "fr", 2, " \t\n1"), (405, "a", "en", 3, prose(20_000)), (None, "a", "en", 3, "x")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With further columns that have names of columns used within."""
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(3)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(r):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r])


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def path(levels, i):
    out = []
    for nodes in levels[:-1]:
        a = i // 16 * 16
        out.append((nodes[a:i], nodes[i + 1 : a + 16]))
        i //= 16
    return out


def test_manifest(docs, rows):
    sources = defaultdict(list)
    for r in rows:
        sources[r[1]].append((r[0] is not None, r[0] or 0, leaf(r), r[0]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([r[2] for r in sorted(sources[s], key=lambda r: r[:3])]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    expected = Counter()
    for j, s in enumerate(names):
        for i, r in enumerate(sorted(sources[s], key=lambda r: r[:3])):
            siblings = [x for a, b in path(trees[s], i) + path(top, j) for x in a + b]
            expected[r[3], r[2], trees[s][-1][0], top[-1][0], digest(*siblings)] += 1
    listed = manifest.build_manifest(docs)
    same = manifest.check_copy(listed, docs).collect()
    assert Counter(tuple(r)[:5] for r in same) == expected
    assert all(r.verified and r.folded_root == r.root for r in same)
    # A copy with one text changed and one row missing.
    copy = docs.where("doc_id is null or doc_id != 7").withColumn("text", F.when(F.col("doc_id") == 9, "changed").otherwise(F.col("text")))
    assert {r.doc_id for r in manifest.check_copy(listed, copy).collect() if not r.verified} == {7, 9}


def share(counts, terms):
    total = sum(counts[t] for t in terms)
    return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(terms)) for t in terms}


def test_source_divergence(docs, rows):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, source, lang, _, text in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    difference = lambda p, q: (p - q) ** 2 // (p + q)
    expected = []
    for lang in documents:
        terms = [t for t, n in documents[lang].items() if n >= 5]
        own = {s: share(c, terms) for (x, s), c in groups.items() if x == lang}
        whole = share(sum((c for (x, _), c in groups.items() if x == lang), Counter()), terms)
        for s, p in own.items():
            pairs = [(sum(difference(p[t], q[t]) for t in terms), o) for o, q in own.items() if o != s]
            words = [(difference(p[t], whole[t]), t) for t in terms if groups[lang, s][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", words, 3)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                expected += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])]
    assert sorted(map(tuple, divergence.compare_sources(docs, 5, 3).collect())) == sorted(expected)


def probabilities(texts):
    """The model's definition, word by word: a function of a word and the one before it."""
    words, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(["<s>", *t], t))

    def discounts(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        if min(n) > 0:
            y = n[0] / (n[0] + 2 * n[1])
            found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
            if all(0 < d <= k for k, d in enumerate(found, 1)):
                return [0, *found]
        return [0, 0.5, 1, 1.5]

    second, first, left = Counter(b for _, b in pairs), Counter(), Counter()
    taken, base = discounts(pairs.values()), discounts(second.values())
    for (a, _), n in pairs.items():
        first[a] += n
        left[a] += taken[min(n, 3)]
    rest = sum(base[min(n, 3)] for n in second.values()) / (len(words) + 1)

    def probability(a, b):
        alone = (second[b] - base[min(second[b], 3)] + rest) / len(pairs)
        n = pairs[a, b]
        return (n - taken[min(n, 3)] + left[a] * alone) / first[a] if first[a] else alone

    return words, probability


@pytest.mark.parametrize("per_file", [40, 1 << 20])
def test_language_model(docs, rows, monkeypatch, per_file):
    monkeypatch.setattr(language_model, "PER_FILE", per_file)
    monkeypatch.setattr(language_model, "WORDS_PER_FILE", per_file)
    tokens = lambda text: [w.translate(LOWER) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["</s>"]
    learned = [tokens(r[4]) for r in rows if r[1] != "b"]
    words, probability = probabilities(learned)
    for before in ["<s>", "unknown", *list(words)[:20]]:
        assert sum(probability(before, w) for w in [*words, "unknown"]) == pytest.approx(1)
    total = sum(words.values())
    found = language_model.score_texts(docs, language_model.train(docs.where("source is null or source != 'b'"))).collect()
    expected = []
    for r in rows:
        t = tokens(r[4])
        expected.append((r[0], len(t), sum(w in words for w in t), total, sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in t),
                         sum(math.log10(probability(a, b)) for a, b in zip(["<s>", *t], t))))
    by_id = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert len(found) == len(expected)
    for a, b in zip(sorted(map(tuple, found), key=by_id), sorted(expected, key=by_id)):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-9, abs=1e-9)


def test_nothing_to_learn_from(docs):
    model = language_model.train(docs.limit(0))
    assert {r.score for r in language_model.score_texts(docs, model).collect()} == {0.0}
    assert language_model.score_texts(docs.limit(0), model).count() == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert divergence.compare_sources(none).count() == 0
    assert manifest.check_copy(manifest.build_manifest(none), docs).count() == 0
