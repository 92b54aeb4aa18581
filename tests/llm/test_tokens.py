"""Token counts, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from commitlens.llm import counts, packing, token_files, words

LONG = "many words of one long text " * 2_000
#: Made-up texts with odd white space, letters and special tokens.
TEXTS = [
    (4, "Hello world, hello  world.\n\nIt's 1234 o'clock"),
    (2, None),
    (7, ""),
    (9, " lead and trail \t"),
    (1, "İstanbul ǅ é é 中文字 a\x1cb　c"),
    (3, "x<|endoftext|>y <|endoftext|>"),
    (3, "x<|endoftext|>y <|endoftext|>"),
    (None, "no id"),
    (8, LONG),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "web", 1) for i, t in TEXTS], "doc_id long, text string, word string, row int")


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))


def test_counts_equal_the_library(documents):
    path, library = tokenizer("byte_bpe_50k.json")
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in TEXTS]
    found = counts.token_counts(documents, path, limit=10).collect()
    assert by_id((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == by_id(want)
    assert all(r.over_limit == (r.n_tokens > 10) for r in found)


def test_counts_of_no_documents(documents):
    path, _ = tokenizer("byte_bpe_50k.json")
    assert counts.token_counts(documents.limit(0), path).count() == 0


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 150_000, dtype=np.uint32).astype("<u4").tobytes()
    for part in (ids, ids[:4], b""):
        assert token_files.from_planes(*token_files.to_planes(part)) == part


def test_words_of_many_texts_are_encoded_together(monkeypatch):
    path, library = tokenizer("word_bpe_49k.json")
    encoder = words.WordEncoder(path)
    # Made-up words, none of them twice.
    texts = [" ".join(f"Wo{a}rd{b}é'S..." for b in "abcdefghij") for a in "klmnopqrst"]
    alone = []
    monkeypatch.setattr(encoder, "_encode_whole", lambda text: alone.append(text) or b"")
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))]
    assert not any(alone)
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_every_character_is_encoded_as_the_library_does(monkeypatch):
    monkeypatch.setattr(words, "TOGETHER", 10_000)
    path, library = tokenizer("word_bpe_49k.json")
    # Made-up texts; some mix characters of many kinds.
    texts = [text for c in map(chr, range(0x3100)) for text in (f"A{c}b {c} '{c}'s", f"{c}9{c}{c}.")]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in words.WordEncoder(path).encode(pa.array(texts).slice(1))]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts[1:]]


def test_token_files_round_trip_in_order(spark, documents, tmp_path):
    path, library = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(documents, path, str(tmp_path / "ids"), end_id=1)
    found = by_id((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    start = 0
    want = []
    for i, text in by_id((i, t or "") for i, t in TEXTS):
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        want.append((i, start, ids))
        start += len(ids)
    assert found == want


def test_packing_places_every_piece_without_gaps(documents):
    path, library = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(documents, path, max_tokens=512).collect()
    total = sum(len(library.encode(t or "", add_special_tokens=False)) + 1 for _, t in TEXTS)
    assert sum(r.length for r in rows) == total
    assert len({r.sequence_id for r in rows}) == -(-total // 512)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert all(r.length == 512 for r in rows if r.doc_id == 8 and r.piece < max(x.piece for x in rows if x.doc_id == 8))


def test_best_fit_keeps_every_capacity():
    lengths = np.sort(np.random.default_rng(2).integers(1, 60, 400))[::-1]
    sequence, offset = packing.best_fit(lengths, max_tokens=100, max_documents=4, max_attention=3_000)
    for s in np.unique(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 4
        assert (own**2).sum() <= 3_000 or len(own) == 1
        assert sorted(offset[sequence == s]) == [0, *np.cumsum(own)[:-1]]
