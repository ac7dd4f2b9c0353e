import random
import re
from collections import Counter

from pyspark.sql import functions as F

from wxarchive.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def made_up_words():
    """Made-up words over few letters, so that many are near each other, and runs of one letter."""
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(500)} | {"a" * k for k in range(6, 12)}
    words |= {"common" + "".join(rng.choices("abcdef", k=rng.randint(1, 4))) for _ in range(300)} | {"x" * 70, "x" * 71}
    return {w: rng.choice([5, 6, 30, 200, 1500, 1500, 9000]) for w in sorted(words)}


def test_near_words_are_all_pairs_with_one_edit(spark):
    counts = made_up_words()
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = {(a, b, counts[b]) for a in counts for b in counts if one_edit(a, b)}
    for size in (10_000, 40):  # one index, and many of which a common beginning fills several
        found = [tuple(r) for r in near_words(df, words_per_index=size).select("word", "near", "near_n").collect()]
        assert len(found) == len(set(found)) and set(found) == expected
    assert len(expected) > 1000


def test_forms_and_roots(spark):
    counts = made_up_words()
    rows = {r.word: r for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert set(rows) == set(counts)
    form, ways = {}, set()
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
        assert (rows[w].n, rows[w].n_near, rows[w].form) == (n, len(near), form[w])
        assert rows[w].form_n == (counts[best] if form[w] else None)
    for w in counts:
        root, steps = w, 0
        while form[root]:
            root, steps = form[root], steps + 1
        ways.add(steps)
        assert rows[w].root == root
    assert {0, 1, 2, 3} <= ways


def test_words_are_counted_in_whole_texts(docs, nothing):
    expected = Counter()
    for r in docs.select("text").collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        expected.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", text) if len(w) >= 6)
    assert {r.word: r.n for r in word_counts(docs).collect()} == {w: n for w, n in expected.items() if n >= 5}
    long = docs.limit(1).select(F.repeat(F.lit("Ärmel-ärmel wordwordword."), 60_000).alias("text"))
    assert {r.word: r.n for r in word_counts(long).collect()} == {"wordwordword": 60_000}
    assert spelling_variants(word_counts(nothing)).count() == 0
