"""Operators over whole corpora against brute force, on rows made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from vocalytics.llm.phrases import collocations
from vocalytics.llm.suffix_dedup import common_prefixes, repeated_spans, suffix_array, without_repeated_bytes
from vocalytics.llm.whitening import whiten

DOCS = "doc_id long, text string, lang string, phrase string, anchor string"


def test_suffixes_are_sorted_with_their_common_prefixes():
    rng = np.random.default_rng(3)
    for _ in range(200):
        data = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(1, 200)).astype(np.uint8)
        raw, order = data.tobytes(), suffix_array(data, len(data))
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = common_prefixes(data, order)
        for a, b in zip(order[:-1], order[1:], strict=True):
            equal = next((k for k in range(len(raw) - max(a, b)) if raw[a + k] != raw[b + k]), len(raw) - max(a, b))
            assert shared[b] == equal


def repeated(texts, length):
    """For each text, whether each byte lies in a string that another place has."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        inside = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                inside[i : i + length] = True
        out.append(inside)
    return out


@pytest.mark.parametrize("shard_bytes", [60, 300, 10**6])
def test_merged_shards_find_the_same_strings(shard_bytes):
    rng = random.Random(4)
    for _ in range(60):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(12, 40))) for _ in range(20)]
        found = repeated_spans(np.zeros(len(texts), np.int64), texts, 12, shard_bytes)
        for text, spans, inside in zip(texts, found, repeated(texts, 12), strict=True):
            covered = np.zeros(len(text), bool)
            for span in spans:
                covered[span["start"] : span["end"]] = True
            assert (covered == inside).all()


def test_memory_is_that_of_one_shard():
    rng = random.Random(7)
    texts = [text for _ in range(100) for text in [rng.randbytes(2000).hex().encode()] * 2]
    tracemalloc.start()
    found = repeated_spans(np.repeat(np.arange(100), 2), texts, 400, 100_000)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [[{"start": 0, "end": 4000}]] * 200
    assert most < 70 * 100_000


def odd_texts():
    rng = random.Random(5)

    def line(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    common, copied = line(90), line(700)
    texts = [None, "", "short", "x" * 5000, "ab" * 40, copied, copied, copied[50:300] + line(200)]
    texts += [line(rng.randrange(300)) + common + line(rng.randrange(300)) for _ in range(40)]
    return texts + [copied[:k] + "#" + copied[k + 1 :] for k in range(20, 700, 40)]


@pytest.mark.parametrize("sizes", [(4_000_000, 12_000_000), (500, 3000)])
def test_bytes_that_repeat_are_removed(spark, sizes):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)] + [(None, texts[4], None, None, None)], DOCS)
    found = {r.doc_id: r for r in without_repeated_bytes(docs, 80, *sizes).collect()}
    raw = [(t or "").encode() for t in [*texts, texts[4]]]
    for i, inside in enumerate(repeated(raw, 80)):
        row = found[i if i < len(texts) else None]
        assert row.kept == np.frombuffer(raw[i], np.uint8)[~inside].tobytes()
        assert sum(s.end - s.start for s in row.removed) == inside.sum()
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))
    assert without_repeated_bytes(docs.limit(0)).count() == 0


def ranked(rows, longest, least, best):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(out)


def test_collocations_match_brute_force(spark):
    rng = random.Random(6)
    words = ["new", "York", "été", "of", "the", "a", "zeta", "Ω"]
    texts = [(None, "en"), ("", None), (" . , ", "en"), ("go " * 300, "fr"), ("one two three. " * 30, None)]
    texts += [("".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ", ", "\n"]) for _ in range(rng.randrange(80))), rng.choice(["en", "fr"])) for _ in range(150)]
    docs = spark.createDataFrame([(1, t, lang, "x", None) for t, lang in texts], DOCS)
    for best in (12, 2000):
        assert sorted(map(tuple, collocations(docs, 4, 5, best).collect())) == ranked(texts, 4, 5, best)
    assert collocations(docs.limit(0)).count() == 0


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 6)) * [1e3, 10, 1, 1, 1e-2, 1] + 1e6
    x[:, 5] = x[:, 3] + 2 * x[:, 1]
    odd = [(1000, None, "x"), (1001, [None] * 6, "x"), (1002, [float("inf")] * 6, "x"), (1003, [1.0], "x")]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    found = whiten(vectors, components=10).toPandas().sort_values("vec_id")
    w = np.stack(found.whitened)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    # One of the six dimensions depends on others.
    expected = (x - x.mean(axis=0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    assert w.shape == (400, 5) and np.allclose(np.abs(w), np.abs(expected), atol=1e-5)
    assert np.allclose(found.explained[0], values[:0:-1] / values.sum()) and found.identity_error[0] < 1e-6
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [len(r.whitened) for r in whiten(same).collect()] == [0, 0, 0]
    assert whiten(vectors.limit(0)).count() == 0
