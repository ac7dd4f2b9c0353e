"""Python workers import the library from this checkout; they inherit the variable below."""

import os
import random
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, seq int"
WORDS = {
    "en": "the quick brown fox jumps over the lazy dog while seven small boats drift past the old harbour wall".split(),
    "de": "der schnelle braune fuchs springt über den faulen hund während sieben kleine boote am hafen treiben".split(),
}


def sentence(lang: str, seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n)) + "."


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: two languages, a source with a third of them, repeated rows, null, empty and
    blank texts, a long text, and columns named like those that operators add."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", ROOT)
    rows = []
    for i in range(240):
        lang = "en" if i % 3 else "de"
        text = sentence(lang, i)
        rows.append((i, text, lang, "big" if i % 3 == 0 else f"s{i % 5}", len(text), "own", i))
    long = " ".join(sentence("en", 1000 + k) for k in range(4000))
    odd = [None, "", " \t\n", "one", "12 34 !!", long, "naïve Ünïcode — 漢字 text", sentence("en", 7)]
    rows += [(300 + k, t, None if k % 2 else "en", None, None, None, None) for k, t in enumerate(odd)]
    rows.append(rows[5])  # a repeated row
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.where("doc_id < 0")
