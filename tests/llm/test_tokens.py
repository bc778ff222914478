"""Token counts against encoding every text whole, and what the cache stores."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from parity.llm.tokens import token_counts

FOLDER = os.environ["TOKENIZER_DIR"]


def whole(name, texts):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        import sentencepiece
        return [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)]
    import tokenizers
    return [len(x.ids) for x in tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def odd_texts():
    """Texts that mix words with all kinds of white space, controls and special strings."""
    rng = random.Random(3)
    parts = ["it's", "Stra\u00dfe", "42", "...", "\u65e5\u672c", " ", "  ", "\t", "\n", "\r\n", "\x1c", "\x85", "\xa0", "\u2003", "\u200b",
             "<|endoftext|>", "\u00e9", "'ll", "\x00", "\U0001f600", "!?", "a"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(3000)] + ["", "word " * 50_000, "x" * 20_000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_encoding_whole_texts(spark, documents, tmp_path, name):
    texts = odd_texts()
    got = token_counts(documents(*texts), os.path.join(FOLDER, name), str(tmp_path)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == whole(name, texts)
    assert [r.n_bytes for r in got] == [len(t.encode()) for t in texts]


def test_only_new_texts_are_encoded(spark, documents, tmp_path):
    model = os.path.join(FOLDER, "byte_bpe_50k.json")

    def versions():
        stored = spark.read.option("recursiveFileLookup", True).schema("digest binary, n_tokens long").parquet(str(tmp_path))
        return sorted(r["count"] for r in stored.groupBy(F.input_file_name()).count().groupBy(
            F.regexp_extract("input_file_name()", "_version=([^/]+)", 1)).sum("count").toDF("v", "count").collect())

    first = token_counts(documents("one two", "one two", None, ""), model, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in first) == [(0, 2), (1, 2), (2, 0), (3, 0)]
    assert versions() == [2]
    second = token_counts(documents("one two", "three", "three"), model, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in second) == [(0, 2), (1, 1), (2, 1)]
    assert versions() == [1, 2]
    assert token_counts(documents("x").limit(0), model, str(tmp_path)).count() == 0


def test_other_files_are_refused(documents, tmp_path):
    with pytest.raises(ValueError, match="none of"):
        token_counts(documents("x"), "model.bin", str(tmp_path))
