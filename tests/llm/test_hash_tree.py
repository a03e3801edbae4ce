"""The hash tree against one that is built node by node."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from saleslake.llm import hash_tree


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes, at):
    """Root above `nodes`, and all siblings that node `at` meets on its way."""
    siblings = []
    while len(nodes) > 1:
        run = nodes[at // 8 * 8: at // 8 * 8 + 8]
        siblings += run[:at % 8] + run[at % 8 + 1:]
        nodes, at = [digest(*nodes[i: i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], siblings


def expected(rows, some):
    """What verify() returns for `some` of the rows (doc_id, lang, leaf, received), worked out anew for each."""
    languages = sorted({lang for _, lang, *_ in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted((i is not None, i or 0, leaf) for i, own, leaf, _ in rows if own == lang) for lang in languages}
    subroots = [climb([leaf for *_, leaf in trees[lang]], 0)[0] for lang in languages]
    out = []
    for i, lang, leaf, received in some:
        leaves, at, own = [x for *_, x in trees[lang]], trees[lang].index((i is not None, i or 0, leaf)), languages.index(lang)
        low, high = climb(leaves, at), climb(subroots, own)
        changed = subroots[:own] + [climb(leaves[:at] + [received] + leaves[at + 1:], at)[0]] + subroots[own + 1:] if received else None
        folded = changed and climb(changed, own)[0]
        out.append((i, leaf, low[0], high[0], digest(*low[1], *high[1]), folded, folded == high[0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "": 3, "é": 65, "z": hash_tree.BLOCK + 9, **{str(k): 1 + k % 3 for k in range(20)}}])
def test_every_row_is_checked_against_the_whole_tree(spark, sizes):
    random_, rows = random.Random(1), []
    for lang, n in sizes.items():
        for _ in range(n):
            leaf = digest(str(len(rows)))
            rows.append((len(rows) * 7 % 5003, lang, leaf, random_.choice([leaf, leaf, digest("other"), None])))
    random_.shuffle(rows)
    found = hash_tree.verify(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, leaf string, received string, tree string"))
    found, some = {r.leaf: tuple(r) for r in found.collect()}, rows[::40]
    assert len(found) == len(rows) and [found[r[2]] for r in sorted(some, key=str)] == expected(rows, some)


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    leaf = [digest("a"), digest("b")]
    rows = [(1, "en", leaf[0], leaf[0]), (1, "en", leaf[0], leaf[0]), (1, "en", leaf[1], leaf[1]), (None, "en", leaf[1], leaf[1]), (None, None, leaf[0], None)]
    schema = "doc_id long, lang string, leaf string, received string"
    found = hash_tree.verify(spark.createDataFrame(rows, schema)).collect()
    assert [r.verified for r in sorted(found, key=lambda r: r.folded_root is None)] == [True] * 4 + [False]
    assert len({r.root for r in found}) == 1
    assert hash_tree.verify(spark.createDataFrame([], schema)).count() == 0


def test_a_digest_tells_all_fields_apart(spark):
    rows = [(1, "a", "é" * 50_000), (None, "", None), (None, None, ""), (11, "a", None)]
    found = spark.createDataFrame(rows, "x long, y string, z string").select(hash_tree.row_digest("x", "y", F.col("z"))).collect()
    assert [r[0] for r in found] == [row_leaf(*r) for r in rows]
