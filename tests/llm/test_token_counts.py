"""Token counts against the library that the vocabulary file is made for."""

import os
import random

import pytest
from tokenizers import Tokenizer

from radarlake.llm import token_counts
from radarlake.llm.token_counts import VOCABULARY, WordCounter, count_tokens, read_merges

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
PIECES = ["Don't", "it'LL", "ΣΑΣ", "İstanbul", "naïve", "naïve", "12,345", "!!!???", "漢字かな", "한국어", "ẞ", "ǅ", "\x1c", "\x85",
          "　", "\n\n", "😀", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>x", "zzzzzzz", "aaaaaaaaaa", "՘", "\U00010940"]


@pytest.fixture(scope="module")
def counter():
    with open(PATH, encoding="utf-8") as file:
        return WordCounter(read_merges(PATH), file.read())


def expected(texts):
    library = Tokenizer.from_file(PATH)
    return [len(found.ids) for found in library.encode_batch([text or "" for text in texts], add_special_tokens=False)]


def made_up_texts(n):
    draw = random.Random(6)
    texts = ["".join(draw.choice(PIECES) + draw.choice(["", " ", " "]) for _ in range(draw.randrange(30))) for _ in range(n)]
    texts += ["".join(chr(draw.randrange(1, 0x3100)) for _ in range(20)) for _ in range(n)]
    return texts + ["".join(draw.choice("abcdeéz") for _ in range(draw.randrange(200))) for _ in range(n)]


def test_counts_match_the_library(counter):
    texts = [None, "", " \n", *made_up_texts(700)]
    assert counter.count(texts).tolist() == expected(texts)


def test_long_texts_in_parts(counter, monkeypatch):
    texts = ["", *made_up_texts(100), " ".join(made_up_texts(100))]
    monkeypatch.setattr(token_counts, "PART_CHARS", 40)
    monkeypatch.setattr(token_counts, "WORDS_AT_ONCE", 50)
    assert counter.count(texts).tolist() == expected(texts)


def test_documents_keep_their_columns(spark, odd_docs, no_docs):
    docs = odd_docs.withColumnRenamed("digest", "N_tokens")
    rows = count_tokens(docs, PATH).collect()
    assert [row.n_tokens_ for row in rows] == expected([row.text for row in docs.collect()])
    assert [row[:6] for row in rows] == [tuple(row) for row in docs.collect()]
    assert count_tokens(no_docs, PATH).collect() == []
