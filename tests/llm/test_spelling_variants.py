"""Spelling variants against a comparison of all pairs, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wavefold.llm.spelling_variants import near_words, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list[str | None], letters: int, least: int, ratio: int) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    close = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(c, key=lambda x: (-counts[x], x)) for w, c in close.items() if c}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, n, len(close[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


@pytest.fixture(scope="module")
def texts():
    """Words that differ by an edit or two, letters in another order, accents, repeated letters, and chains of forms."""
    rng, found = random.Random(5), [None, "", "12 --", "Élan ÉLANS élans " * 9]
    for base, often in (("straße", 300), ("abcabcabc", 60), ("mississippi", 500), ("aaaaaaa", 90)):
        words = {base: often}
        for step in range(3):
            for word in list(words):
                at, letter = rng.randrange(len(word)), rng.choice("abmsé")
                for new in (word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]):
                    words.setdefault(new, max(1, often // 6 ** (step + 1)))
        words[base[::-1]] = 7
        found.append(" ".join(w.upper() if i % 2 else w for i, (w, n) in enumerate(words.items()) for _ in range(n)))
    return found


@pytest.mark.parametrize("letters, least, ratio", [(6, 5, 5), (5, 1, 2), (2, 1, 3)])
def test_equals_all_pairs(spark, texts, letters, least, ratio):
    docs = spark.createDataFrame([(t, "mine", 1) for t in texts], "text string, word string, n int")
    got = spelling_variants(docs, min_letters=letters, min_count=least, ratio=ratio)
    want = expected(texts, letters, least, ratio)
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in got.collect()} == want and len(want) > 10
    assert any(form and root != form for *_, form, _, root in want)


def test_no_documents_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_lists_of_words_are_never_broadcast(spark):
    words = spark.createDataFrame([("letter", 9), ("better", 7)], "word string, n long")
    near = near_words(words, 6)
    assert "BroadcastExchange" not in near._jdf.queryExecution().executedPlan().toString()
    assert {(r.word, r.near) for r in near.collect()} == {("letter", "better"), ("better", "letter")}
