"""Encoding and decoding equal the tokenizers library, word by word and in Spark."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from snowgraph.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(PATH)


def texts() -> list[str]:
    rng = random.Random(11)
    letters = ["a", "e", "th", "in", "tion", "ing", "S", "É", "é", "ß", "Σ", "İ", "ж", "中", "1",
               "23", "'s", "'LL", "!", "!!", ".", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>", "\ua7dc", "\u1c89", "\U00010d50", "\U0001f600", "\x1c", "\x85",
               " ", "　", " ", " ", "\n", "x", "o", "l", "ab", "-", "_", "½"]
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(3000)]
    words = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randrange(1, 14)))
             for _ in range(20000)]
    return [*made, " ".join(words), "a" * 5000, "!" * 3001, "", " \n"]


@pytest.mark.parametrize("remembered", [5, bpe.REMEMBERED])
def test_equals_library(library, monkeypatch, remembered):
    monkeypatch.setattr(bpe, "REMEMBERED", remembered)
    model = bpe.WordBpe(open(PATH).read())
    made = texts()
    for at in range(0, len(made), 100):
        some = made[at:at + 100]
        for text, got in zip(some, model.encode(some)):
            expected = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(got, "<u4").tolist() == expected, text[:80]
            assert model.decode(got) == library.decode(expected, skip_special_tokens=False)


def test_documents(spark, tmp_path, library):
    rows = [(1, "Some words, some Words.", 7), (2, None, 7), (None, "", None), (1, "x" * 9000, 7)]
    spark.createDataFrame(rows, "doc_id long, text string, ids int").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256)
           for r in bpe.document_tokens(spark, str(tmp_path)).collect()}
    expected = set()
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.add((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                      hashlib.sha256(decoded.encode()).hexdigest()))
    assert got == expected


def test_decodes_in_spark(spark):
    docs = spark.createDataFrame([(1, "Two words"), (2, None)], "decoded int, text string")
    ids = bpe.encode(docs)
    assert [r.decoded for r in bpe.decode(ids.union(ids.selectExpr("NULL", "decoded").limit(1))).collect()] == [
        "two</w> words</w>", "", None]


def test_words_merged_together_are_as_merged_alone():
    model, rng = bpe.WordBpe(bpe._definition(None)), random.Random(4)
    words = ["".join(rng.choices("aeinrst1é", k=rng.randrange(1, 40))) for _ in range(500)] + ["a", "aaaaaaa"]
    words = [w.encode().decode("latin-1").translate(model.to_characters) + bpe.END for w in words]
    alone = [np.array(model.merge(w), "<u4").tobytes() for w in words]
    assert model.merge_together(words) == alone
    assert model.encode_words(words) == alone
