"""Rows without ids, repeated rows without words, and strings of special tokens, all made up."""

import os

import numpy as np
import pytest

from uptake.llm import exact_duplicates, reports
from uptake.llm.tables import shared_path
from uptake.llm.tokens import Encoder, tokenizer_file


def test_copies_without_ids_are_dropped(spark):
    rows = [(None, "a b", 1), (None, "a  b", 2), (None, "a b", 3), (4, "c", 4), (None, "c", 5), (None, "d", 6), (7, None, 7), (8, " ", 8)]
    kept = exact_duplicates.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, hash int"))
    assert sorted("".join((r.text or "").split()) for r in kept.collect()) == ["", "ab", "c", "d"]


def test_repeated_rows_without_words_stay_in_the_mix(spark):
    rows = [(1, "", "s"), (1, "", "s"), (2, None, "s"), (3, "three words here", "s"), (3, "three words here", "s"), (4, "x", None)]
    folder = shared_path(spark, "mix-input")
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    assert sorted(r.doc_id for r in reports.source_mix(spark, folder).collect()) == [1, 1, 2, 3, 3, 4]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_special_strings_as_the_tokenizer_has_them():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file())
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y, z.", "no special text, at all."]
    for text, ids in zip(texts, Encoder.of(tokenizer_file()).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
