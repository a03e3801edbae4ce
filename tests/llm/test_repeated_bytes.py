import hashlib
from collections import Counter

import numpy as np
import pytest

from saleslake.llm import repeated_bytes

from .corpus import documents, texts


def expected(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k: k + length] for _, t in data for k in range(len(t) - length + 1))
    out = []
    for i, text in data:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if seen[text[k: k + length]] > 1:
                gone[k: k + length] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        out.append((i, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("crowd", [500, 1])
def test_removed_bytes_equal_those_of_a_table_of_all_strings(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_bytes, "ANCHOR_SPANS", crowd)
    rows = [r for r in texts() if r[0] != 40] + [(60, "ab" * 150 + "c"), (61, "zz" + "ab" * 140)]
    found = repeated_bytes.remove_repeated_bytes(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found) == expected(rows, 200)


def test_empty_table(spark):
    assert repeated_bytes.remove_repeated_bytes(documents(spark, [])).count() == 0


def test_suffixes_are_sorted_and_compared():
    data = np.frombuffer(b"banana bandana cabana banana bandana", np.uint8)
    starts = np.arange(len(data) - 5)
    suffixes = repeated_bytes.Suffixes(data, starts, 5)
    order = suffixes.sort(np.zeros(len(starts), np.int64))
    strings = [bytes(data[s: s + 5]) for s in starts]
    assert [strings[i] for i in order] == sorted(strings)
    assert suffixes.repeated(np.zeros(len(starts), np.int64)).tolist() == [strings.count(s) > 1 for s in strings]
