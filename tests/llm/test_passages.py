import random

import numpy as np

from saleslake.llm import passages

from .corpus import documents, texts, words


def test_shared_passages_are_found_with_their_ends(spark):
    found = {(r.doc_id, r.first_id): r for r in passages.repeated_passages(documents(spark)).collect()}
    passage = " ".join(words(2, 80))
    one = found[22, 20]
    assert (one.start, one.end, one.n_words, one.identity) == (0, len(passage), 80, 1.0)
    other = found[21, 20]
    assert other.n_words == 80 and other.start == len("\n".join(words(7, 10))) + 1
    assert found[9, 3].n_words == 120 and 0.98 < found[9, 3].identity < 1
    assert {a for a, _ in found} == {5, 9, 11, 21, 22}


def test_a_passage_with_scattered_edits_is_one(spark):
    passage, random_ = words(11, 200), random.Random(0)
    edited = list(passage)
    for at in range(12, 200, 25):
        edited[at] = random_.choice(["new", "old"])
    rows = [(1, " ".join(words(12, 30) + passage)), (2, " ".join(edited + words(13, 30)))]
    one, = passages.repeated_passages(documents(spark, rows)).collect()
    assert one.n_words == 200 and one.identity == 1 - 8 / 200


def test_repeats_are_cut_from_later_documents_only(spark):
    docs = documents(spark)
    cut = passages.remove_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    by_id = {r.doc_id: r.text for r in cut.collect()}
    before = dict(texts())
    assert by_id[22] == "" and by_id[20] == before[20] and by_id[3] == before[3]
    assert by_id[21] == "\n".join(words(7, 10)) + "\n\n"
    assert by_id[30] is None and by_id[35] == before[35]


def test_passages_start_at_whole_words(spark):
    """The shared text is longer than the margins, and all its words are of two-byte letters."""
    shared = ["".join(chr(0xE0 + ord(c) - 97) for c in w) for w in words(14, 900)]
    rows = [(i, " ".join(words(20 + i, 15) + shared[i * 3: 880 + i] + words(30 + i, 15))) for i in range(6)]
    cut = {r.doc_id: r.text for r in passages.remove_repeats(documents(spark, rows)).collect()}
    assert cut[0] == rows[0][1]
    for i, text in rows[1:]:
        assert set(cut[i].split()) <= set(text.split()) and len(cut[i].split()) < 60


def test_empty_table(spark):
    assert passages.repeated_passages(documents(spark, [])).count() == 0
    assert passages.remove_repeats(documents(spark, [])).count() == 0


def test_word_distance_equals_the_table_method():
    random_ = random.Random(5)
    for _ in range(50):
        a, b = ([random_.randint(0, 4) for _ in range(random_.randint(0, 90))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        assert passages.word_distance(a, b) == row[-1]


def test_a_chain_runs_forward_in_both_texts():
    """The match at (100, 10) lies behind (50, 50) in one text only, so it ends a chain of its own."""
    x = np.array([0, 50, 100, 100, 150, 5000, 5050])
    y = np.array([0, 50, 10, 100, 150, 300, 350])
    assert passages.chains(x, y) == [(0, 2), (0, 4), (5, 6)]


def test_a_strong_passage_hides_no_later_one():
    """Any gap between two passages of the same texts leaves both."""
    for gap in (400, 1500, 10_000):
        x = np.concatenate([np.arange(50) * 50, 2450 + gap + np.arange(10) * 50])
        assert passages.chains(x, x + 7) == [(0, 49), (50, 59)]


def test_both_sides_of_a_rewritten_paragraph_are_found(spark):
    for new in (60, 250, 1600):
        one, other = words(41, 400), words(42, 80)
        rows = [(1, " ".join(one + words(43, new) + other)), (2, " ".join(one + words(44, new) + other))]
        assert sorted(r.n_words for r in passages.repeated_passages(documents(spark, rows)).collect()) == [80, 400]


def test_an_earlier_part_of_a_passage_diverts_nothing(spark):
    """Document 1 holds the first 45 of 60 words, and 2 to 4 hold short phrases of a passage of 50."""
    for seed in range(50, 56):
        sixty, fifty = words(seed, 60), words(seed + 10, 50)
        rows = [(1, " ".join(sixty[:45] + words(70, 30)))]
        rows += [(i, " ".join(words(70 + i, 20) + fifty[at: at + 17] + words(80 + i, 20))) for i, at in ((2, 0), (3, 16), (4, 33))]
        rows += [(i, " ".join(words(90 + i, 30) + sixty + words(110 + i, 90) + fifty + words(130 + i, 9))) for i in (10, 20)]
        found = passages.repeated_passages(documents(spark, rows)).select("doc_id", "first_id", "n_words", "identity").distinct()
        assert sorted(map(tuple, found.collect())) == [(20, 10, 50, 1.0), (20, 10, 60, 1.0)]


def test_different_words_between_two_passages_spoil_neither(spark):
    one, other = words(151, 52), words(152, 52)
    rows = [(i, " ".join(one + [w[:4] for w in words(152 + i, 38)] + other)) for i in (1, 2)]
    found = passages.repeated_passages(documents(spark, rows)).select("n_words", "identity").distinct().collect()
    assert list(map(tuple, found)) == [(52, 1.0)]
    assert passages.equal_stretches(np.arange(200, dtype=np.uint64), np.r_[np.arange(60), np.arange(90, 150)].astype(np.uint64)) == [(0, 0, 60), (90, 60, 60)]


def test_most_edited_passages_are_found(spark):
    """100 words of which 15 are replaced at random places."""
    random_, rows = random.Random(3), []
    for i in range(0, 120, 2):
        passage = words(200 + i, 100)
        edited = list(passage)
        for at in random_.sample(range(100), 15):
            edited[at] = "new"
        rows += [(i, " ".join(words(400 + i, 40) + passage)), (i + 1, " ".join(words(600 + i, 40) + edited))]
    found = passages.repeated_passages(documents(spark, rows)).select("doc_id").distinct().count()
    assert found >= 0.95 * 60


def test_a_passage_of_very_many_texts_is_found_in_all(spark):
    """So many texts of one batch hold it that they are linked there."""
    passage = words(800, 60)
    rows = [(i, " ".join(words(900 + i, 10 + i % 5) + passage + words(1200 + i, 10))) for i in range(3 * passages.BUSY_SEED)]
    found = passages.repeated_passages(documents(spark, rows)).where("n_words >= 60").select("doc_id").distinct().collect()
    assert sorted(r.doc_id for r in found) == list(range(1, len(rows)))


def test_agreement_from_many_places_at_once():
    """Forward and backward, past one edit each, and never beyond the words that may be looked at."""
    own = np.arange(40, dtype=np.uint64)
    other = np.r_[own[:10], 99, own[11:20], own[21:40]].astype(np.uint64)  # one word replaced, one left out
    start, room = np.array([[0, 0, 12], [0, 0, 12]]), np.array([[40, 13, 3], [39, 13, 2]])
    assert passages.extended(own, other, start, room).T.tolist() == [[40, 39], [10, 10], [2, 2]]
    assert passages.extended(own, other, np.array([[39], [38]]), np.array([[40], [39]]), -1).T.tolist() == [[40, 39]]
    assert passages.edits(own, other) == 2


def test_changed_words_near_its_ends_cost_a_passage_nothing(spark):
    """50 words, of which the second, the last but one and three others are replaced."""
    rows = []
    for i in range(0, 40, 2):
        passage = words(1500 + i, 50)
        edited = [w if at not in (1, 15, 24, 36, 48) else "new" for at, w in enumerate(passage)]
        rows += [(i, " ".join(words(1600 + i, 40) + passage + words(1700 + i, 9))), (i + 1, " ".join(words(1800 + i, 30) + edited + words(1900 + i, 9)))]
    found = passages.repeated_passages(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.first_id, r.n_words, r.identity) for r in found) == [(i + 1, i, 50, 0.9) for i in range(0, 40, 2)]


def test_short_stretches_grow_to_equal_words_only():
    """Words 10 to 54 agree, then 55 to 57 differ and 58 to 60 agree; nothing else does."""
    own, other = np.arange(100, dtype=np.uint64), np.arange(100, 200, dtype=np.uint64)
    other[10:55], other[58:61] = own[10:55], own[58:61]
    ends, room = np.array([[[9], [9]], [[55], [55]]]), np.array([[[10], [10]], [[45], [45]]])
    assert passages.completed(own, other, ends, room).T.tolist() == [[0, 6]]
    assert passages.completed(own, other, ends, np.minimum(room, 3)).T.tolist() == [[0, 0]]


def test_long_texts_keep_their_places(spark):
    """The passage lies past the first 65,536 bytes, and both ids stand for two texts each."""
    passage = words(2000, 60)
    long = [" ".join(words(2001 + i, 12_000) + passage + words(2003 + i, 5)) for i in range(2)]
    rows = [(1, long[0]), (1, " ".join(words(2005, 70))), (2, long[1]), (2, " ".join(words(2006, 70)))]
    one, = passages.repeated_passages(documents(spark, rows)).collect()
    at = [text.index(" ".join(passage)) for text in long]
    assert min(at) > 65_536 and (one.doc_id, one.first_id, one.n_words, one.first_start, one.start) == (2, 1, 60, *at)
