"""Similar texts compared with all pairs. All texts are made up for the test."""

import random

import pytest

from vocalytics.plans.command_texts import _close_sets, _word_sets, similar_commands


def _texts() -> list[str]:
    """Long texts of the same everyday words, and changed copies of some."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(120)]
    texts = [rng.choices(words, weights=range(1, 121), k=rng.randrange(1, 70)) for _ in range(300)]
    texts += [[w for w in t if rng.random() > 0.12] + rng.choices(words, k=2) for t in texts[:150]]
    return sorted({" ".join(t) for t in texts if t})


@pytest.mark.parametrize("least", [0.4, 0.7, 1.0])
def test_similar_texts_equal_all_pairs(spark, least):
    texts = _texts()
    sets = [set(t.split()) for t in texts]
    pairs = {(texts[i], texts[k]): len(sets[i] & sets[k]) / len(sets[i] | sets[k]) for i in range(len(texts)) for k in range(i + 1, len(texts))}
    found = similar_commands(spark.createDataFrame([(t,) for t in texts], "command_text string"), least).collect()
    assert {(r.text_a, r.text_b): r.similarity for r in found} == {p: s for p, s in pairs.items() if s >= least}
    assert len(found) == len({(r.text_a, r.text_b) for r in found}) > 0


def test_few_texts_are_compared_word_by_word(spark):
    texts = spark.createDataFrame(list(enumerate(_texts())), "id long, text string")
    n = texts.count()
    assert _close_sets(_word_sets(texts).cache(), 0.7).count() < n * n / 2 / 100
