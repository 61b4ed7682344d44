"""Token files: the library's ids come back, and single answers match the plain array."""

import io
import os
import sys
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from grist.llm import token_index, tokens
from grist.llm.storage import new_folder

# Made-up texts with odd characters.
TEXTS = [None, "", " ", "Hello, WORLD's  end\n\tnow", "é e\u0301 ΑΣ Σ ß ﬁ 日本語 a\x1cb c\x85d e\u00a0f\u3000g", "<|endoftext|> x<|startoftext|>", "1234 $$$ ab$c it's İI ÀÉ, É. ª. ,. .", "e\u0301a, Ŀa ŉa ǅ x."]


def test_words_encode_as_the_whole_text():
    path = tokens.vocabulary_path()
    plain, quick = Tokenizer.from_file(path), tokens.WordEncoder(path)
    for _ in range(2):
        for text, ids in zip(TEXTS, quick.encode([t and t.encode() for t in TEXTS]), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_real_texts_encode_alike(spark, sf001):
    path = tokens.vocabulary_path()
    plain, quick = Tokenizer.from_file(path), tokens.WordEncoder(path)
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    for text, ids in zip(texts, quick.encode([t and t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_ids_do_not_depend_on_earlier_texts():
    path = tokens.vocabulary_path()
    plain, quick = Tokenizer.from_file(path), tokens.WordEncoder(path)
    rng = np.random.default_rng(8)
    # Made-up words of Latin letters, marks that join them, and ends of sentences.
    letters = [*"aeiIsSzZ", *map(chr, range(0xC0, 0x250)), "\u0301", "\u0307", "\u0327", "'", ".", ".", ","]
    words = ["İ", "İ."] + ["".join(rng.choice(letters, rng.integers(1, 4))) for _ in range(20_000)]
    words += [w + end for w in words for end in (".", ",")]
    for part in (words, words[::-1]):
        for at in range(0, len(part), 500):
            some = part[at : at + 500]
            for word, ids in zip(some, quick.encode([w.encode() for w in some]), strict=True):
                assert np.frombuffer(ids, "<u4").tolist() == plain.encode(word, add_special_tokens=False).ids, word


def test_new_words_reach_the_tokenizer_together():
    quick = tokens.WordEncoder(tokens.vocabulary_path())
    rng = np.random.default_rng(3)
    # Made-up words of plain and accented letters.
    texts = [" ".join("".join(rng.choice([*"aeinorst\u00e9"], 7)) for _ in range(500)).encode() for _ in range(4)]
    calls = []

    def note(_frame, event, called):
        if event == "c_call" and type(getattr(called, "__self__", None)).__module__.startswith("tokenizers"):
            calls.append(called.__name__)

    sys.setprofile(note)
    try:
        quick.encode(texts)
    finally:
        sys.setprofile(None)
    assert 0 < len(calls) < 10


@pytest.mark.parametrize("n,top", [(0, 1), (1, 2), (1000, 1), (70_000, 49_000), (140_000, 90_000)])
def test_access_count_and_locate(n, top):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.integers(0, top, n), rng.integers(0, top, n))
    file = token_index.TokenFile(io.BytesIO(token_index.build(ids, [4, None], [0, n])))
    assert file.tokens().tolist() == ids.tolist()
    assert file.documents()[0] == [4, None]
    for i in rng.integers(0, n, 20).tolist() if n else []:
        token, where = int(ids[i]), np.flatnonzero(ids == ids[i])
        k = int(np.searchsorted(where, i))
        assert (file.token(i), file.count(token), file.count(token, 0, i), file.locate(token, k)) == (token, len(where), k, i)
    assert file.count(top + 200_000) == 0


def test_documents_come_back_in_order(spark):
    path = tokens.vocabulary_path()
    plain = Tokenizer.from_file(path)
    rows = [(7 * i % 23, TEXTS[i % len(TEXTS)], "x") for i in range(23)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    folder = new_folder(spark, "test-tokens")
    files = token_index.write_token_files(df, folder, path, file_tokens=40)
    got = sorted(map(tuple, token_index.read_token_files(files, folder).collect()))
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected
    assert not [x for x in os.listdir(folder.uri.removeprefix("file:")) if x.startswith(".")]
    folder.remove()
    empty = token_index.write_token_files(df.limit(0), folder, path)
    assert token_index.read_token_files(empty, folder).collect() == []
