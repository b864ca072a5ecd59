"""Number of tokens of every text under a byte-pair vocabulary with word ends, without building token ids.

Texts are split into words, and each different word of a batch is merged once. All of them are merged together:
their symbols lie in one array, word after word, and each step joins the pair of lowest rank in every word at
the same time. What is left when no pair can be joined are the tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from radarlake.llm.text import read_documents, unused_name, whole_text

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
# Long texts are cut at spaces, which no word spans, and words are counted so many at a time.
PART_CHARS = 1 << 20
WORDS_AT_ONCE = 1 << 19
# Scripts whose letters, digits and cases are the same in every Unicode version of the libraries in use. A text with
# other characters is split by the vocabulary's own rules, which takes longer.
SETTLED = regex.compile(r"[\u0000-\u052F\u1E00-\u1EFF\u2010-\u2027\u2030-\u205E\u20A0-\u20BF"
                        r"\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3]*+")
NONE = np.int32(2**31 - 1)


def read_merges(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(letters, pairs, ranks, results) of a vocabulary file in the JSON format of the tokenizers library.

    letters[0] and letters[1] hold the symbol of each byte within a word and at its end. pairs holds the joinable
    pairs (left symbol * 2^32 + right symbol) in order, ranks their ranks; results has the joined symbol by rank."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Bytes that print stand for themselves, the others for the code points from 256 on, in order.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spelled = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - plain))}
    symbols, end = model["vocab"], model["end_of_word_suffix"]
    letters = np.array([[symbols[spelled[b] + last] for b in range(256)] for last in ("", end)], np.int64)
    pairs = np.array([symbols[a] << 32 | symbols[b] for a, b in model["merges"]], np.int64)
    order = np.argsort(pairs)
    return letters, pairs[order], order.astype(np.int32), np.array([symbols[a + b] for a, b in model["merges"]], np.int64)


class WordCounter:
    """Counts the tokens of texts. merges: as read_merges gives them; rules: the vocabulary file's content."""

    def __init__(self, merges: tuple[np.ndarray, ...], rules: str):
        self.letters, self.pairs, self.ranks, self.results = merges
        self.rules = Tokenizer.from_str(rules)
        special = [token.content for token in self.rules.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.word = regex.compile(r"\p{L}++|'(?:[stmd]|re|ve|ll)|\p{N}|[^\s\p{L}\p{N}]++")

    def words(self, text: str) -> list[str]:
        """Words of a text without special tokens, in the form in which they are merged."""
        if SETTLED.fullmatch(text):
            # A capital sigma becomes the same small letter everywhere, at the end of a word too.
            return self.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        text = self.rules.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.rules.pre_tokenizer.pre_tokenize_str(text)]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    def tokens(self, words: pa.Array) -> np.ndarray:
        """Number of tokens of each word (none empty)."""
        _, ends, values = words.cast(pa.large_binary()).buffers()
        ends = np.frombuffer(ends, np.int64)[1:len(words) + 1]
        data = np.frombuffer(values, np.uint8)[:ends[-1]]
        count = np.diff(ends, prepend=0)
        symbol, word = self.letters[0][data], np.repeat(np.arange(len(words)), count)
        symbol[ends - 1] = self.letters[1][data[ends - 1]]
        rank = np.full(len(symbol), NONE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self.rank(symbol[inner], symbol[inner + 1])
        while len(symbol):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(word)])
            lowest = np.minimum.reduceat(rank, first)
            going = np.repeat(lowest != NONE, size)
            joined = np.flatnonzero((rank == np.repeat(lowest, size)) & going)
            if len(joined) > 1 and (np.diff(joined) == 1).any():
                # In a row of equal symbols every other pair is joined, from the left.
                fresh = np.r_[True, np.diff(joined) > 1]
                order = np.arange(len(joined))
                joined = joined[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]
            count -= np.bincount(word[joined], minlength=len(count))
            symbol[joined] = self.results[rank[joined]]
            rank[joined] = rank[joined + 1]
            going[joined + 1] = False
            place = np.cumsum(going) - 1
            symbol, word, rank = symbol[going], word[going], rank[going]
            # Only pairs with a joined symbol have a new rank.
            at = place[joined]
            touched = np.zeros(len(word) + 1, bool)
            touched[at] = touched[at - 1] = True  # at the very first symbol, -1 marks the spare place
            changed = np.flatnonzero(touched[:-1])
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.rank(symbol[changed], symbol[changed + 1])
        return count

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text; 0 for null."""
        total = np.zeros(len(texts), np.int64)
        words: list[str] = []
        owner: list[tuple[int, int]] = []

        def settle() -> None:
            if words:
                distinct = pa.array(words, pa.large_string()).dictionary_encode()
                tokens = np.r_[0, np.cumsum(self.tokens(distinct.dictionary)[np.asarray(distinct.indices)])]
                row, end = np.array(owner).T
                np.add.at(total, row, np.diff(tokens[end], prepend=0))
                words.clear()
            owner.clear()

        for row, text in enumerate(texts):
            for i, piece in enumerate(self.special.split(text or "")):
                total[row] += i > 0
                start = 0
                while start < len(piece):
                    space = piece.find(" ", start + PART_CHARS)
                    end = space if space >= 0 else len(piece)
                    words.extend(self.words(piece[start:end]))
                    owner.append((row, len(words)))
                    start = end
                    if len(words) >= WORDS_AT_ONCE:
                        settle()
        settle()
        return total


def count_tokens(docs: DataFrame, vocabulary: str, name: str = "n_tokens") -> DataFrame:
    """docs with one more column: the number of tokens of `text`, no begin or end token added.

    Null, empty and blank texts have none. Strings of special tokens inside a text count as one token each. Repeated
    rows and extra columns stay as they are, and an empty table stays empty."""
    name = unused_name(docs, name)
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast((read_merges(vocabulary), file.read()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or WordCounter(*shared.value)
            yield batch.append_column(name, pa.array(counter.count(batch.column("text").to_pylist())))

    return docs.mapInArrow(counted, T.StructType([*docs.schema, T.StructField(name, T.LongType())]))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counted = count_tokens(read_documents(spark, data_dir).select("doc_id", "text"), path)
    return counted.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
