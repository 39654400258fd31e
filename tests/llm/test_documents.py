"""Text operators against brute force, on small rows made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vocalytics.llm.decontamination import benchmark_matches, without_benchmark
from vocalytics.llm.encoding import default_tokenizer, encoder
from vocalytics.llm.length_histogram import length_histogram
from vocalytics.llm.near_duplicates import near_duplicate_groups
from vocalytics.llm.packing import pack, plan_windows, token_pieces
from vocalytics.llm.pseudonyms import pseudonymize
from vocalytics.llm.quality import fit_quality
from vocalytics.llm.sharding import shard_documents, smallest_capacity
from vocalytics.llm.substring_dedup import without_repeated_passages

DOCS = "doc_id long, text string, shard string, label string"


def words(seed, n):
    rng = random.Random(seed)
    return [f"{rng.choice('bdfglmnprst')}{rng.choice('aeiou')}{rng.randrange(9999)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long, repeated and ordinary rows."""
    base = words(1, 200)
    near = [w if k % 40 else "new" for k, w in enumerate(base)]
    texts = [None, "", " \n ", "one", "x" * 300_000, " ".join(words(2, 60_000)), " ".join(base), " ".join(near)]
    rows = [(i, t, "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id here", None, None), (20, " ".join(base).upper(), "s", "x")], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def components(texts, size, percent):
    sets = {}
    for i, text in texts:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    rng, rows = random.Random(5), []
    for group in range(12):
        base = words(group, 120)
        for _ in range(9):
            edits = rng.randrange(12)
            copy = [rng.choice(base) if rng.random() < edits / 120 else w for w in base]
            rows.append((len(rows), " ".join(copy)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_odd_rows(odd, none):
    found = {r.doc_id: r for r in near_duplicate_groups(odd).collect()}
    assert [found[i].n_shingles for i in (0, 1, 2, 3, 4)] == [0, 0, 0, 1, 1]
    assert found[20].component_id == 6 and found[6].kept and found[None].component_id is None
    assert near_duplicate_groups(odd).count() == odd.count() and near_duplicate_groups(none).count() == 0


def test_encoder_equals_tokenizer(odd):
    from tokenizers import Tokenizer

    texts = [r.text for r in odd.collect()] + ["It's ok. é́. <|endoftext|> a<|ENDOFTEXT|>b c \x1cx. 'll, ×. Σας!!"]
    plain = Tokenizer.from_file(default_tokenizer())
    for text, ids, n in zip(texts, encoder(default_tokenizer()).encode(pa.array(texts)), encoder(default_tokenizer()).count(pa.array(texts)), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids and len(ids) == n


def test_packing_is_an_exact_round_trip(odd, none):
    rows = pack(token_pieces(odd, default_tokenizer(), 2)).toPandas().sort_values(["sequence_id", "offset"])
    for _, sequence in rows.groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 4096
    texts = {r.doc_id: r.text for r in odd.collect()}
    coded = dict(zip(texts, encoder(default_tokenizer()).encode(pa.array(texts.values())), strict=True))
    for doc_id in (0, 3, 5, 7):
        pieces = rows[rows.doc_id == doc_id].sort_values("start")
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == [*coded[doc_id].tolist(), 2]
    assert pack(token_pieces(none, default_tokenizer(), 2)).count() == 0


def test_plan_uses_every_piece_with_little_padding():
    lengths = np.clip(np.exp(np.random.default_rng(0).normal(6.4, 1.1, 50_000)), 1, 4096).astype(int)
    plans, used = plan_windows(dict(Counter(lengths.tolist()))), Counter()
    for parts, count in plans:
        assert sum(parts) <= 4096
        for n in parts:
            used[n] += count
    assert used == Counter(lengths.tolist())
    assert lengths.sum() > 0.98 * 4096 * sum(count for _, count in plans)


def test_length_histogram_answers_every_limit(odd, none):
    lengths = encoder(default_tokenizer()).count(pa.array([r.text for r in odd.collect()]))
    rows = length_histogram(odd, default_tokenizer()).collect()
    assert {r.length: r.documents for r in rows} == Counter(lengths.tolist())
    for r in rows:
        assert r.documents_from == (lengths >= r.length).sum() and r.tokens_from == lengths[lengths >= r.length].sum()
        assert r.tokens_within == np.minimum(lengths, r.length).sum()
    assert length_histogram(none, default_tokenizer()).count() == 0


def test_decontamination_finds_reordered_passages(spark, odd, none):
    item, other = words(50, 40), words(51, 40)
    docs = [
        (1, " ".join(words(60, 300) + item + words(61, 30))),
        (2, " ".join(words(62, 50) + item[20:] + words(63, 50) + item[:20])),
        (3, " ".join(words(64, 300) + item[:8])),
        (4, None),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, " ".join(other)), (9, "two words"), (10, None)], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_matches(docs, bench).collect()}
    assert set(found) == {1, 2} and all(r.item_id == 7 and r.coverage == 1 for r in found.values())
    assert sorted(t.item_word for t in found[2].tiles) == [0, 20]
    assert sorted(r.doc_id for r in without_benchmark(docs, bench).collect()) == [3, 4]
    assert benchmark_matches(odd, bench).count() == 0 and benchmark_matches(none, bench).count() == 0
    assert benchmark_matches(odd, bench.limit(0)).count() == 0 and without_benchmark(odd, bench).count() == odd.count()


def test_repeated_passages_stay_once(spark, odd, none):
    passage = " ".join(" ".join(words(k, 15)) + "." for k in range(70, 74))
    own = [" ".join(words(80 + k, 30)) + "." for k in range(3)]
    rows = [(k, f"{o} Was. {passage} Was. {o[:50]}") for k, o in enumerate(own)]
    done = {r.doc_id: r for r in without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert done[0].text == rows[0][1] and not done[0].removed
    for k in (1, 2):
        span, text = done[k].removed[0], rows[k][1]
        assert text[span.start : span.end].strip() == passage and done[k].text == text[: span.start] + text[span.end :]
    found = {r.doc_id: r.text for r in without_repeated_passages(odd).collect()}
    assert found[0] is None and found[1] == "" and found[3] == "one"
    assert without_repeated_passages(none).count() == 0


def kept(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in without_repeated_passages(docs).orderBy("doc_id").collect()]


def test_short_lines_between_repeated_ones_stay(spark):
    above, below = (" ".join(words(k, 25)) + "." for k in (90, 91))
    listed = ["\n".join(words(k, 30)) for k in (92, 93)]
    texts = [f"{above}\n{own}\n{below}" for own in listed]
    assert kept(spark, *texts, f"{texts[1]}\nMore.") == [texts[0], f"{listed[1]}\n", "More."]


def test_copies_of_any_length_are_emptied(spark):
    texts = ["Two words.", "\n".join(w + "." for w in words(94, 60)), "漢字" + "".join(chr(0x4E00 + 7 * k) for k in range(60))]
    assert kept(spark, *texts, *texts, " two  WORDS.") == [*texts, "", "", "", ""]
    assert kept(spark, f"甲乙{texts[2]}丙", f"丁{texts[2]}戊") == [f"甲乙{texts[2]}丙", "丁戊"]


def test_passages_are_found_inside_sentences(spark):
    first, second, passage = words(95, 30), words(96, 30), words(97, 51)
    texts = [" ".join(w[:15] + passage + w[15:]) for w in (first, second)]
    assert kept(spark, *texts) == [texts[0], " ".join(second)]
    lines = [" ".join(words(k, 12)) + ".\n" for k in (98, 99)]
    assert kept(spark, f"{lines[0]}Own.\n{lines[1]}", f"New one.\n{lines[1]}{lines[0]}") == [f"{lines[0]}Own.\n{lines[1]}", "New one.\n"]


def test_texts_that_lose_nothing_do_not_move(spark):
    passage = words(60, 40)
    rows = [(k, " ".join(words(200 + k, 30))) for k in range(60, 0, -1)]
    copies = [(k, " ".join(words(k, 9) + passage)) for k in (100, 101)]
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        docs = spark.createDataFrame([*rows, *copies], "doc_id long, text string")
        found = [(r.doc_id, r.text) for r in without_repeated_passages(docs).collect()]
    finally:
        spark.conf.set(name, before)
    # A shuffle would bring them into another order.
    assert [r for r in found if r[0] < 100] == rows
    assert dict(found)[100] == copies[0][1] and dict(found)[101].split() == words(101, 9)


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()]
    return sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark, odd, none):
    # Invented values in the formats of real ones.
    texts = ["4111 1111 1111 1111", "x 4111 1111 1111 1111, y", "4111 1111 1111 1112", "31/12/1999", "2000-02-30", "10.0.0.1", "a.b@example.com", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in pseudonymize(docs, "key").orderBy("doc_id").collect()]
    assert luhn(new[0]) and new[0] != texts[0] and new[1] == f"x {new[0]}, y"
    assert new[2] == texts[2] and new[4] == texts[4] and new[7] is None
    assert int(new[3][:2]) > 12 and new[5].count(".") == 3 and new[5] != texts[5] and new[6].endswith("@example.com")
    octets = spark.range(256).select(F.concat(F.lit("10.0.0."), "id").alias("text"))
    assert pseudonymize(octets, "key").distinct().count() == 256
    same = pseudonymize(odd, "key")
    assert same.columns == odd.columns and same.exceptAll(odd).count() == 0 and pseudonymize(none, "key").count() == 0


def test_shards_have_the_smallest_capacity(spark, odd, none):
    def fits(sizes, capacity, shards):
        used, n = 0, 1
        for s in sizes:
            used, n = (used + s, n) if used + s <= capacity else (s, n + 1)
        return n <= shards

    sizes = np.random.default_rng(2).pareto(1.2, 300) * 100 // 1 + 16
    best = smallest_capacity(sizes.astype(int), 7)
    assert fits(sizes, best, 7) and not fits(sizes, best - 1, 7)
    rows = shard_documents(odd, 4).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[r.text or ""].add(r.shard)
    assert len(rows) == odd.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values()) and shard_documents(none).count() == 0


def test_quality_on_held_out_documents(spark, odd, none):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 3 > 0"))
    held = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").select("quality", model.score("text").alias("score")).toPandas()
    good, bad = held.score[held.quality == 1].to_numpy(), held.score[held.quality == 0].to_numpy()
    assert (good[:, None] > bad).mean() > 0.95
    scores = [r[0] for r in odd.select(model.score("text")).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert fit_quality(none, labels).scores(np.zeros((1, 9))).tolist() == [0.5]


def test_long_secrets_and_more_forms_of_numbers_get_pseudonyms(spark):
    # Numbers, addresses and credentials made up for the test.
    values = [
        "0123456789abcdef" * 20, "F0" * 4000, "+33 6 12 34 56 78", "+4915112345678", "030 1234567", "06 12 34 56 78", "+44 (0)20 7946 0018",
        "2001:db8::ff00:42:8329", "fe80::1", "2001:0db8:0000:0000:0000:ff00:0042:8329", "AKIA" + "A1B2C3D4E5F6G7H8", "ghp_" + "aB3dE6gH9k" * 4,
    ]
    plain = ["std::vector and feed::me at 12:30:45", "in 2024 and 2025", "01 02 03", "1.5 + 2 = 3.5", "sk_live_ is a prefix"]
    docs = spark.createDataFrame([(k, f"Ask {v}, or not.") for k, v in enumerate(values + plain)], "doc_id long, text string")
    found = pseudonymize(docs, "kept to ourselves")
    new = [r.text for r in found.orderBy("doc_id").collect()]
    for old, text in zip(values, new, strict=False):
        assert text.startswith("Ask ") and text.endswith(", or not.") and len(text) == len(old) + 13
        assert old not in text and [c.isalnum() for c in text[4:-9]] == [c.isalnum() for c in old]
    assert new[len(values):] == [f"Ask {v}, or not." for v in plain]
    assert new[10][4:8] == "AKIA" and new[2].startswith("Ask +33 ")
    plan = found._jdf.queryExecution()
    assert "kept to ourselves" not in plan.toString() + plan.executedPlan().treeString()
