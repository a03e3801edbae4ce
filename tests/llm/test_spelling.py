"""Spelling variants against comparing every two words."""

import random

import pytest
from pyspark.sql import functions as F

from saleslake.llm import spelling

from .corpus import documents


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter makes `b` of `a`."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def expected(words):
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 10 * n else None
    out = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return sorted(out)


def vocabulary(seed, n, letters, sizes=(7, 12)):
    random_, words = random.Random(seed), {}
    while len(words) < n:
        word = "".join(random_.choice(letters) for _ in range(random_.randint(*sizes)))
        for _ in range(3):
            words[word] = random_.choice([2, 3, 5, 30, 400, 5000])
            k = random_.randrange(len(word))
            word = word[:k] + random_.choice(["", random_.choice(letters), word[k] + random_.choice(letters)]) + word[k + 1:]
            if len(word) < sizes[0]:
                break
    return words


@pytest.mark.parametrize("words", [vocabulary(1, 600, "abcdeé"), vocabulary(2, 300, "ab"), {"aaaaaaa" + "a" * k: 2 * 10**k for k in range(6)} | {"x" * 5000: 2, "x" * 5001: 50}],
                         ids=["several letters", "two letters", "runs of one letter"])
def test_variants_equal_comparing_every_two_words(spark, words):
    found = spelling.variants(spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string"))
    assert sorted(map(tuple, found.collect())) == expected(words)


def test_a_group_that_many_words_share_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 40)  # read where the plan is built
    words = {w + "ending": n for w, n in vocabulary(3, 400, "abc", (3, 6)).items()}
    found = spelling.variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect())) == expected(words)


def test_words_of_whole_texts(spark):
    docs = documents(spark, [(1, "Straßen-STRASSEN strassen"), (2, None), (3, ""), (4, "École ÉCOLES Écolesé, strassen " * 2), (5, "q" * 300_000), (5, "q" * 300_000)])
    assert {r.word: r.n for r in spelling.vocabulary(spelling.letter_runs(docs)).collect()} == {"strassen": 4, "Écolesé": 2, "q" * 300_000: 2}
    assert spelling.variants(spelling.vocabulary(spelling.letter_runs(docs.where(F.lit(False))))).count() == 0
