import re
from collections import defaultdict

from saleslake.llm import decontamination

from .corpus import documents, texts, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(1, " ".join(words(2, 80)[5:40])), (2, "One"), (3, "SEE the-same: few"), (4, None), (5, "?!"), (None, " ".join(words(1, 12))),
         (7, " ".join(words(1, 12))), (7, " ".join(words(1, 12))), (8, " ".join(words(99, 25))), (10, "é")]


def found_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected():
    windows = defaultdict(set)
    for item, text in ITEMS:
        item_words = found_words(text)
        size = min(10, len(item_words))
        for k in range(len(item_words) - size + 1 if size else 0):
            windows[tuple(item_words[k: k + size])].add("" if item is None else str(item))
    out = []
    for doc_id, text in texts():
        own, hit, items = found_words(text), set(), set()
        for window, of in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k: k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    items |= of
        out.append((str(doc_id), len(own), len(hit), sorted(items)))
    return sorted(out)


def test_hits_equal_a_search_for_every_window(spark):
    docs = documents(spark)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.benchmark_hits(docs, docs["doc_id"], items).collect()
    assert sorted((str(r.key), r.n_words, r.n_hit, r["items"]) for r in found) == expected()
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == [i for i, _, hit, _ in expected() if not hit]


def test_empty_tables(spark):
    docs, items = documents(spark), spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, items).count() == docs.count()
    assert decontamination.drop_contaminated(docs.limit(0), items).count() == 0
