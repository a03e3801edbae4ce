"""Token operators against encoding each whole text on its own."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from saleslake.llm import packing, section_tokens, sequence_files, tokens
from saleslake.llm.hashing import text_bytes
from saleslake.llm.tokens import Encoder
from saleslake.session import scratch_dir

from .corpus import documents, texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [t for _, t in texts()] + ["  a  b ", "é è\u00a0 x\u2003 y \u3000z  \n\n z", "don't I'LL  's 12 34!!  ?? \t a", "語 の　 テ  <|endoftext|> x"]


@pytest.fixture(scope="module")
def tokenizer():
    out = Tokenizer.from_file(FILE)
    out.encode_special_tokens = True
    return out


def ids(tokenizer, text, end):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_remembered_pieces_give_the_ids_of_whole_texts(tokenizer):
    import pyarrow as pa

    with open(FILE, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for _ in range(2):
        found, ends = encoder.encode(*text_bytes(pa.array(TEXTS)))
        for text, a, b in zip(TEXTS, ends[:-1], ends[1:]):
            assert found[a:b].tolist() == ids(tokenizer, text, 0)[:-1].tolist()


def test_forgotten_pieces_are_encoded_again(tokenizer, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    with open(FILE, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for text in TEXTS * 2:
        found, _ = encoder.encode(*text_bytes(pa.array([text, "a few words are met again"], pa.string())))
        assert found.tolist() == [*ids(tokenizer, text, 0)[:-1], *ids(tokenizer, "a few words are met again", 0)[:-1]]
    assert encoder.again.any()


def test_rows_that_repeat_an_id_or_have_none_are_kept(spark, tokenizer):
    rows = [(i, t) for i, t in texts() if i is None or i == 50]
    expected = sorted((str(i), zlib.crc32(ids(tokenizer, t, 2).tobytes())) for i, t in rows)
    assert sorted((str(r.doc_id), r.ids_crc32) for r in packing.pack(documents(spark, rows)).collect()) == expected
    folder = scratch_dir(spark, "test-sequences")
    found = sequence_files.read_checksums(sequence_files.write_sequences(documents(spark, rows), folder), folder).collect()
    assert sorted((str(r.doc_id), r.ids_crc32) for r in found) == sorted((str(i), zlib.crc32(ids(tokenizer, t, 0).tobytes())) for i, t in rows)
    counts = Counter((r.doc_id, r.section, r.n_tokens) for r in section_tokens.section_tokens(documents(spark, rows)).collect())
    assert counts == Counter((i, 0, len(ids(tokenizer, t, 0)) - 1) for i, t in rows)


def test_packed_pieces_fill_sequences_without_gaps(spark, tokenizer):
    rows = [(i, t) for i, t in texts() if i is not None and i != 50]
    found = packing.pack(documents(spark, rows), room=64, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows:
        own, at = ids(tokenizer, text, 2), 0
        for number, r in enumerate(sorted(by_doc[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.length == 64 or number == 0) == (number, at, True)
            assert r.ids == own[at: at + r.length].tolist() and r.ids_crc32 == zlib.crc32(own[at: at + r.length].tobytes())
            at += r.length
        assert at == len(own)
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    least = -(-sum(r.length for r in found) // 64)
    assert len(by_sequence) <= least * 1.02 + 1


def test_plans_hold_every_piece_once():
    random = np.random.default_rng(3)
    for n in (0, 1, 50, 5000):
        counts = np.bincount(random.integers(1, 129, n), minlength=129)
        plan, held = packing.plan(counts, 128), np.zeros(129, np.int64)
        for lengths, takes, times in plan:
            assert (lengths * takes).sum() <= 128
            held[lengths] += takes * times
        assert (held == counts).all()


def test_plans_come_close_to_perfect_packings():
    """Lengths that can fill all sequences to the last token."""
    random_, sets = np.random.default_rng(4), [[187, 343, 494, 191, 388, 445]]
    for n in (2, 5, 12, 40):
        cuts = np.sort(random_.choice(np.arange(60, 960), (n, 2)))
        sets.append([x for a, b in cuts if b - a > 20 for x in (a, b - a, 1024 - b)])
    for lengths in sets:
        counts = np.bincount(lengths, minlength=1025) * 10_000
        assert sum(times for *_, times in packing.plan(counts, 1024)) <= 1.01 * counts @ np.arange(1025) / 1024


def test_files_give_back_every_text(spark, tokenizer):
    rows = [(i, t) for i, t in texts() if i is not None and i != 50]
    folder = scratch_dir(spark, "test-sequences")
    index = sequence_files.write_sequences(documents(spark, rows), folder, length=32)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in sequence_files.read_checksums(index, folder).collect()}
    at = 0
    for doc_id, text in sorted(rows):
        own = ids(tokenizer, text, 0)
        assert found.pop(doc_id) == (at, len(own), zlib.crc32(own.tobytes()))
        at += len(own)
    assert not found


def test_sequences_and_masks_are_at_known_places(tmp_path):
    writer = sequence_files.SequenceWriter(str(tmp_path / "new" / "a.arrow"), 8)
    stream = np.arange(8 * 256 * 2 + 13)
    for part in np.array_split(stream, 7):
        writer.write(part)
    writer.close()
    reader = sequence_files.SequenceReader(str(tmp_path / "new" / "a.arrow"))
    assert reader.sequence(300)[0].tolist() == stream[2400:2408].tolist() and reader.sequence(300)[1].all()
    assert reader.sequence(513)[0].tolist() == [*stream[-5:], 0, 0, 0] and reader.sequence(513)[1].tolist() == [True] * 5 + [False] * 3
    assert reader.stretch(2000, 2100).tolist() == stream[2000:4100].tolist()


def test_section_tokens_add_up_and_follow_the_first_character(spark, tokenizer):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(100, "a\n\n\nb\n"), (101, "\n")]
    found = Counter((r.doc_id, r.section, r.start, r.n_chars, r.n_tokens) for r in section_tokens.section_tokens(documents(spark, rows)).collect())
    expected = Counter()
    for doc_id, text in rows:
        text = text or ""
        starts = [0, *(i + 1 for i, c in enumerate(text) if c == "\n"), len(text) + 1]
        offsets = [a for a, _ in tokenizer.encode(text, add_special_tokens=False).offsets]
        for k, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            expected[doc_id, k, a, min(b, len(text)) - a, sum(a <= x < b for x in offsets)] += 1
    assert found == expected


def test_empty_tables(spark):
    docs = documents(spark, [])
    folder = scratch_dir(spark, "test-sequences")
    assert packing.pack(docs).count() == section_tokens.section_tokens(docs).count() == 0
    assert sequence_files.read_checksums(sequence_files.write_sequences(docs, folder), folder).count() == 0


def test_files_hold_the_ids_of_a_large_vocabulary(spark, tmp_path):
    large = Tokenizer(models.WordLevel({"?": 1, "one": 2, "two": 70_000}, unk_token="?"))
    large.pre_tokenizer = pre_tokenizers.Whitespace()
    large.save(str(tmp_path / "large.json"))
    folder = str(tmp_path / "files")
    row, = sequence_files.write_sequences(documents(spark, [(1, "one two one")]), folder, 8, str(tmp_path / "large.json")).collect()
    reader = sequence_files.SequenceReader(f"{folder}/tokens-{row.file:06d}.arrow")
    assert reader.stretch(row["at"], row.n_tokens).tolist() == [2, 70_000, 2, 0]


def test_best_configuration_drops_lengths_that_shorter_ones_outdo():
    class Counted(np.ndarray):
        seen = 0

        def __getitem__(self, at):
            out = super().__getitem__(at)
            Counted.seen += np.size(out)
            return out

    rng = np.random.default_rng(3)
    lengths, room = np.arange(1, 301), 300
    values = lengths * rng.uniform(1, 2, 300)
    best = np.zeros(room + 1)
    for size in range(1, room + 1):
        best[size] = (best[size - lengths[:size]] + values[:size]).max()
    found = packing.best_configuration(lengths, values.view(Counted), room)
    assert found @ lengths <= room and np.isclose(found @ values, best[room])
    assert Counted.seen < 10 * len(lengths)  # not every length against every room
