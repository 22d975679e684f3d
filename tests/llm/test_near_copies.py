"""Near copies against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from quarterhour.llm import near_copies
from tests.llm.rows import documents, made_up_texts


def plain_version(rows, size, percent):
    sets = []
    for i, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets.append((i, {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()))
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (a, s) in enumerate(sets):
        for b, t in sets[:k]:
            if None not in (a, b) and s and 100 * len(s & t) >= percent * len(s | t):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return Counter((i, len(s), None if i is None else find(i), i is None or find(i) == i) for i, s in sets)


def template_texts(count, passages, seed=3):
    """Texts of a common template with two of ``passages`` each, and copies of one text with ever more changes."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeinorst", k=rnd.randint(3, 8))) for _ in range(3000)]
    template, base = rnd.choices(words, k=120), rnd.choices(words, k=200)
    parts = [rnd.choices(words, k=25) for _ in range(passages)]
    texts = [" ".join([*template, *rnd.choice(parts), *rnd.choice(parts)]) for _ in range(count)]
    for changes in range(count):
        text = list(base)
        for place in rnd.sample(range(200), changes % 14):
            text[place] = rnd.choice(words)
        texts.append(" ".join(text))
    return texts


def test_copies_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4000)
    rows = [*made_up_texts(), *enumerate(template_texts(60, 12), 500)]
    got = near_copies.find_copies(documents(spark, rows).withColumns({c: F.lit(0) for c in ("set", "id", "row")}), shingle=4)
    want = plain_version(rows, 4, 80)
    assert Counter(map(tuple, got.collect())) == want
    assert sum(not r[3] for r in want) > 50


def test_no_texts(spark):
    assert near_copies.find_copies(documents(spark, [])).count() == 0
    assert near_copies.find_copies(documents(spark, [(1, None), (2, "  ")])).where("kept").count() == 2


def test_similar_pairs_are_almost_never_dropped():
    """Chance that a pair of exactly 80 % fails any of the tests, by the distribution of its differences."""
    differ = 0.2 * 15 / 16
    chances, lost = {0: 1.0}, 0.0
    for limit in near_copies.most_differences(80):
        after = Counter()
        for n, chance in chances.items():
            for k in range(near_copies.BATCH + 1):
                after[n + k] += chance * math.comb(near_copies.BATCH, k) * differ**k * (1 - differ)**(near_copies.BATCH - k)
        lost += sum(c for n, c in after.items() if n > limit)
        chances = {n: c for n, c in after.items() if n <= limit}
    assert lost < 1e-7
