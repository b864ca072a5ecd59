"""Byte-pair encoding of whole texts, however long.

Most texts are encoded as they are. A long text is cut into parts that Spark spreads over its tasks, and
the token lists are then concatenated as a tree. Where a part starts with a space after a word, the
cut can't touch a token. A long stretch without spaces is cut in its middle: there the tokens around
the join are encoded again in a growing window, until the window starts and ends with the very tokens
that both sides already had.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radarlake.llm.text import read_documents, unused_name, whole_text

VOCABULARY = "byte_bpe_50k.json"
PART_CHARS = 1 << 15
# Tokens on either side that have to agree before a join counts as settled.
AGREEING = 3
# Split pattern of byte-level vocabularies: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """(ranks, special tokens) of a byte-level BPE file in the JSON format of the tokenizers library.

    The file spells bytes as printable characters: those that print stand for themselves, the others
    follow from code point 256 on, in order. Ids rise in the order of the merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - plain))}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    return {bytes(spelled[c] for c in token): i for token, i in content["model"]["vocab"].items()
            if token not in special}, special


class Codec:
    """Encoder and decoder of one vocabulary; special tokens in a text get their own ids."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8", "replace")

    def token_bytes(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())


def starts_character(data: bytes) -> bool:
    return not data or data[0] & 0xC0 != 0x80


def joined(codec: Codec, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Tokens of the text whose two halves have the tokens left and right."""
    reach = 4 * AGREEING
    while True:
        before, after = left[-reach:], right[:reach]
        all_left, all_right = len(before) == len(left), len(after) == len(right)
        start = codec.token_bytes(before)
        # A window has to begin and end between characters, not inside one.
        clean = (all_left or starts_character(start)) and (
            all_right or starts_character(codec.token_bytes(right[reach:reach + 4])))
        if clean:
            window = codec.encode((start + codec.token_bytes(after)).decode())
            if (all_left or np.array_equal(window[:AGREEING], before[:AGREEING])) and (
                    all_right or np.array_equal(window[-AGREEING:], after[-AGREEING:])):
                return np.concatenate([left[:len(left) - len(before)], window, right[len(after):]])
        reach = reach * 2 if clean else reach + 1


def concatenated(codec: Codec, parts: list[tuple[bool, np.ndarray]]) -> np.ndarray:
    """Tokens of a text from those of its parts, neighbours first. A part whose flag is set starts at a
    place that no token spans."""
    while len(parts) > 1:
        pairs = [(flag, np.concatenate([a, b]) if apart else joined(codec, a, b))
                 for (flag, a), (apart, b) in zip(parts[::2], parts[1::2], strict=False)]
        parts = pairs + parts[len(pairs) * 2:]
    return parts[0][1]


def cut(text: str, size: int) -> Iterator[tuple[bool, str]]:
    """(flag, part) pieces of a text: up to a space after a word within the second half of `size`
    characters, else exactly `size` characters."""
    start, flag = 0, True
    space = re.compile(r"(?<=\S) ")
    while len(text) - start > size:
        found = None
        for found in space.finditer(text, start + size // 2, start + size):
            pass
        end = found.start() if found else start + size
        yield flag, text[start:end]
        start, flag = end, found is not None
    yield flag, text[start:]


def encode_documents(docs: DataFrame, vocabulary: str, part_chars: int = PART_CHARS,
                     name: str = "token_ids") -> DataFrame:
    """docs with one more column: the token ids of `text` (array of int; empty for null or empty texts).

    Repeated rows and extra columns stay as they are."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    name, row, part, apart = (unused_name(docs, x) for x in (name, "text_row", "text_part", "text_apart"))
    columns = docs.columns

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or Codec(*ranks.value)
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                ids = [codec.encode(text or "") for text in some.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*some.columns, lists], [*some.schema.names, name])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                flags, texts = zip(*cut(text, part_chars), strict=True)
                same = pa.Table.from_batches([batch.slice(i, 1)]).take(pa.array([0] * len(texts)))
                same = same.set_column(same.schema.get_field_index("text"), "text", pa.array(texts))
                yield from (same.append_column(part, pa.array(range(len(texts)), pa.int32()))
                            .append_column(apart, pa.array(flags)).combine_chunks().to_batches())

    def whole(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(part)
        ids = [np.asarray(x.values) for x in pieces.column(name)]
        tokens = concatenated(Codec(*ranks.value), list(zip(pieces.column(apart).to_pylist(), ids, strict=True)))
        result = pieces.slice(0, 1).select(columns)
        text = "".join(pieces.column("text").to_pylist())
        result = result.set_column(result.schema.get_field_index("text"), "text", pa.array([text]))
        return result.append_column(name, pa.array([tokens], pa.list_(pa.int32())))

    schema = T.StructType([*docs.schema, T.StructField(name, T.ArrayType(T.IntegerType()))])
    long = F.char_length(whole_text()) > part_chars
    keyed = docs.where(long).withColumn(row, F.monotonically_increasing_id())
    keys = T.StructType([*keyed.schema, T.StructField(part, T.IntegerType()), T.StructField(apart, T.BooleanType())])
    encoded_parts = (keyed.mapInArrow(parts, keys).repartition(row, part)
                     .mapInArrow(encoded, T.StructType([*keys, T.StructField(name, T.ArrayType(T.IntegerType()))])))
    return docs.where(~long).mapInArrow(encoded, schema).unionByName(
        encoded_parts.groupBy(row).applyInArrow(whole, schema))


def decode_documents(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """encoded with one more column: the text that the ids stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or Codec(*ranks.value)
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                texts = pa.array([codec.decode(np.asarray(x.values)) for x in some.column(ids)], pa.string())
                yield pa.RecordBatch.from_arrays([*some.columns, texts], [*some.schema.names, name])

    return encoded.mapInArrow(decoded, T.StructType([*encoded.schema, T.StructField(name, T.StringType())]))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    encoded = encode_documents(read_documents(spark, data_dir).select("doc_id", "text"), vocabulary_path())
    decoded = decode_documents(encoded.select("doc_id", "token_ids"), vocabulary_path())
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
