"""The stages in a row, over a small corpus made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from snowgraph.llm.bpe import VOCABULARY

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline(spark, tmp_path):
    rng = random.Random(12)
    prose = lambda: "\n".join(" ".join(
        rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else "".join(rng.choices("abcdeiorst", k=5))
        for _ in range(12)) for _ in range(8))
    texts = {i: prose() for i in range(150)}
    leak, notice = "what is the name of the city by the old river?", "one line\ntwo lines\nthree lines"
    texts |= {i: "\n".join("$$$ *** " + line.upper() for line in prose().split("\n")) for i in range(200, 220)}
    texts |= {300: texts[0], 301: prose() + ". " + leak, 302: prose() + "\n" + notice,
              303: notice + "\n" + prose(), 304: None, 305: ""}
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts.items()], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 220, 2) if i in texts],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The copy keeps no line of its own, so it is empty like 304 and 305.
    assert set(got) == {*range(150), 300, 302, 303}
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    texts[303] = texts[303].removeprefix(notice + "\n")
    for i in (0, 77, 302, 303):
        ids = np.frombuffer(got[i].ids, "<u4").tolist()
        assert ids == encoder.encode(texts[i], add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
    assert got[303].n_chars == len(texts[303]) and got[300].n_tokens == 0
