import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import sentence
from wxarchive.llm import word_model
from wxarchive.llm.word_model import Restaurants, packed, pair_probabilities, score_texts, unpacked


def test_seatings_follow_their_distribution():
    """Tables of one dish with 6 customers, against all ways to divide them among tables."""
    discount, strength, base, c, many = 0.75, 1.0, 0.3, 6, 40_000
    ways = np.zeros((c + 1, c + 2))
    ways[1, 1] = 1  # sums over all divisions of n customers among t tables
    for n in range(1, c):
        for t in range(1, n + 1):
            ways[n + 1, t] += ways[n, t] * (n - t * discount)
            ways[n + 1, t + 1] += ways[n, t]
    exact = np.array([ways[c, t] * math.prod((strength + discount * j) * base for j in range(t)) for t in range(1, c + 1)])
    rng = np.random.default_rng(1)
    seats, seen = Restaurants(np.arange(many), np.ones(many), strength), np.zeros(c)
    for sweep in range(12):
        seats.seat(np.full(many, c), np.full(many, base), rng)
        assert seats.discount == discount
        if sweep > 3:
            seen += np.bincount(seats.tables.astype(int), minlength=c + 1)[1:]
    assert np.abs(seen / seen.sum() - exact / exact.sum()).max() < 0.005


def test_many_customers_take_as_many_tables_as_one_by_one():
    rng = np.random.default_rng(2)
    c, discount = 20_000, 0.5
    found = word_model.seated_tables(np.full(300, c), lambda t: (1 + discount * t) * 0.9, discount, rng)[0]
    tables = np.ones(300)
    for seated in range(1, c):
        new = (1 + discount * tables) * 0.9
        tables += rng.random(300) < new / (new + seated - discount * tables)
    assert found.mean() == pytest.approx(tables.mean(), rel=0.1)


def test_probabilities_of_all_words_after_a_context_sum_to_one():
    """Four contexts, one of them never learned, each with all words of a vocabulary."""
    rng = np.random.default_rng(3)
    n = rng.integers(0, 9, (4, 50)) * np.array([[30], [1], [1], [0]])
    base = rng.dirichlet(np.ones(50))
    context, word = (x.ravel() for x in np.indices(n.shape))
    found = pair_probabilities(context, word, n.ravel(), n.sum(1)[context], np.ones(200), base[word], 5, 4, 2).reshape(n.shape)
    assert np.allclose(found.sum(1), 1) and found.min() > 0
    assert np.abs(found[0] - n[0] / n[0].sum()).max() < 0.01


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("seated", [3_000_000, 4_000])  # one task, and many
def test_scores_against_counts_of_single_words(docs, nothing, monkeypatch, seated):
    monkeypatch.setattr(word_model, "SEATED", seated)
    rows = docs.select("doc_id", "text").collect()
    counts = Counter(w for r in rows if r.doc_id % 5 != 1 for w in words(r.text))
    tokens = sum(counts.values())
    found = {r.doc_id: r for r in score_texts(docs, learn=F.col("doc_id") % 5 != 1).collect()}
    assert len(found) == len({r.doc_id for r in rows})
    for r in rows:
        own, n = found[r.doc_id], [counts[w] for w in words(r.text)]
        assert (own.n_tokens, own.n_known, own.train_tokens) == (len(n), sum(c > 0 for c in n), tokens)
        assert own.base_score == pytest.approx(sum(math.log10((c + 0.5) / (tokens + 0.5 * (len(counts) + 1))) for c in n))
        assert own.score < 0
    assert score_texts(nothing, learn=F.lit(True)).count() == 0
    assert all(r.n_known == 0 for r in score_texts(docs, learn=F.lit(None).cast("boolean")).collect())


def test_held_out_texts_are_likelier_than_by_single_words(spark):
    """Made-up texts in which each word mostly follows one other."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(300):
        text = [int(rng.integers(400))]
        for _ in range(80):
            text.append((text[-1] * 7 + 3) % 400 if rng.random() < 0.8 else int(rng.integers(400)))
        rows.append((i, " ".join(f"w{k}" for k in text)))
    rows.append((900, sentence("de", 1)))
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), learn=F.col("doc_id") % 5 != 1).collect()
    held = [r for r in found if r.doc_id % 5 == 1]
    assert sum(r.score for r in held) / sum(r.n_tokens for r in held) > -1.2
    assert sum(r.base_score for r in held) / sum(r.n_tokens for r in held) < -2.4


def test_packed_arrays_come_back():
    for values in (np.arange(9) ** 9, np.zeros(0, np.uint64), np.array([1.5, -2], np.float32)):
        assert (unpacked(packed(values), values.dtype.type) == values).all()
