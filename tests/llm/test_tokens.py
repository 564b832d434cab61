import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from refaudit.llm import packing, token_files, tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizer(path):
    words = tokens.WordTokenizer(path)
    texts = [
        None, "", "  lead  trail ", "I'm they'll 'sch İ ŉ ª º ² 12ab cd 😀ok", "Héllo Wörld's ½ İstanbul ΑΣ ΣΑΣ foo\x1cbar!\x1c!",
        "áb ＡＢ １２ 漢字 a　b x_y __", "<|endoftext|>z A<|ENDOFTEXT|>", "The THE the",
    ]
    for chosen in (texts, texts[:5], texts[-1:]):
        ids, ends = words.encode(pa.array(chosen, pa.string()))
        start = 0
        for text, end in zip(chosen, ends):
            assert ids[start:end].tolist() == words.whole.encode(text or "", add_special_tokens=False).ids
            start = end


def test_forgotten_words_are_learned_again(path, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_ENTRIES", 4)
    words = tokens.WordTokenizer(path)
    for text in ("one two three,", "two four five", "one, two six seven", "eight nine two", "one three, 漢字 two"):
        ids, _ = words.encode(pa.array([text]))
        assert ids.tolist() == words.whole.encode(text, add_special_tokens=False).ids
        assert words.count(pa.array([text])).tolist() == [len(ids)]
    assert len(words.words.new) + len(words.words.old) < 12


def test_packing_places_every_token_once(odd_documents, path):
    rows = packing.pack(odd_documents, path, length=64, window_sequences=4).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    position = rows.sequence_id * 64 + rows.offset
    assert position.iloc[0] == 0
    assert ((position + rows.length).values[:-1] == position.values[1:]).all()
    assert (rows.offset + rows.length).max() <= 64
    words = tokens.WordTokenizer(path)
    # Each piece is the stated run of its document's ids.
    held = {}
    for r in odd_documents.collect():
        held.setdefault(r.doc_id, []).append([*words.whole.encode(r.text or "", add_special_tokens=False).ids, 2])
    for r in rows.itertuples():
        ids = next(i for i in held[r.doc_id] if len(i) == r.doc_tokens)
        piece = np.array(ids[r.start : r.start + r.length], "<u4")
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
    assert rows.length.sum() == sum(len(i) for own in held.values() for i in own)
    covered = Counter((r.doc_id, i) for r in rows.itertuples() for i in range(r.start, r.start + r.length))
    assert covered == Counter((doc, i) for doc, own in held.items() for ids in own for i in range(len(ids)))
    assert set(rows.doc_id) == {r.doc_id for r in odd_documents.collect()}


def test_windows_keep_the_target_shares(spark, path):
    rows = [(i, "word " * 20, None, "a" if i % 4 else "b") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    packed = packing.pack(docs, path, length=64, targets={"a": 0.5, "b": 0.5}, window_sequences=16).toPandas()
    window = packed.groupby(["window", "source"]).length.sum().unstack().fillna(0)
    full = window[(window > 0).all(axis=1)].iloc[:-1]
    assert len(full) > 3
    assert ((full["a"] - full["b"]).abs() <= 2 * 21).all()


def test_an_empty_source_is_a_queue_of_its_own(spark, path):
    rows = [(i, "word " * 5, source) for i, source in enumerate(["", None, "a"] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    packed = packing.pack(docs, path, length=16, window_sequences=2).toPandas()
    assert packed.length.sum() == 30 * 6
    assert set(packed.doc_id) == set(range(30))


def test_packing_nothing(no_documents, path):
    assert packing.pack(no_documents, path).count() == 0


def test_token_files_round_trip(odd_documents, path, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 4096)
    end = 49407
    width = token_files.write_token_files(odd_documents, f"{scratch}/files", path, end)
    found = token_files.document_tokens(odd_documents.sparkSession, f"{scratch}/files", width, end).toPandas()
    words = tokens.WordTokenizer(path, plain_specials=True)
    want = sorted(len(words.whole.encode(r.text or "", add_special_tokens=False).ids) for r in odd_documents.collect())
    assert sorted(found.tokens) == want
    assert found.ended.all()


def test_token_file_without_last_end(spark, scratch):
    with open(f"{scratch}/one.bin", "wb") as f:
        f.write(np.array([5, 6, 9, 9, 7], "<u2").tobytes())
    found = token_files.document_tokens(spark, scratch, 2, 9).orderBy("document").collect()
    assert [(r.first_token, r.tokens, r.ended) for r in found] == [(0, 2, True), (3, 0, True), (4, 1, False)]


def test_documents_that_run_over_many_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 8)
    monkeypatch.setattr(token_files, "TASK_BLOCKS", 2)
    rng = np.random.default_rng(3)
    want = []
    for name in "abc":
        ids = rng.choice([5, 6, 7, 8, 9], 300, p=[0.3, 0.3, 0.2, 0.15, 0.05]).astype("<u4")
        ids.tofile(f"{scratch}/{name}.bin")
        ends = np.flatnonzero(np.append(ids, 9) == 9)
        starts = [0, *(ends[:-1] + 1)]
        want += [(name, i, a, b - a, b < 300) for i, (a, b) in enumerate(zip(starts, ends)) if a < 300]
    found = token_files.document_tokens(spark, scratch, 4, 9).collect()
    assert sorted((r.file[-5], r.document, r.first_token, r.tokens, r.ended) for r in found) == want
