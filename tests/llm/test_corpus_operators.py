"""Every operator against a brute-force version or exact expectation, on rows that the tests build."""

import collections
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from radarlake.llm import (bpe, exact_dedup, near_dedup, pseudonyms, quality_rules, repeated_passages, source_mixing,
                           url_rules)
from radarlake.llm.labels import training_labels
from radarlake.llm.quality_model import QualityModel
from radarlake.llm.toxicity import ToxicityModel


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_match_plain_counting(spark, odd_docs):
    looped = spark.createDataFrame([(8, "a b c a b c a\n\nb c\nb c", "en", "s", "d", "q")], odd_docs.schema)
    rows = quality_rules.judged(odd_docs.union(looped), {}, name="found").select("text", "found.*").collect()
    for row in rows:
        found = words(row.text)
        windows = collections.Counter(zip(found, found[1:], found[2:]))
        covered = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", row.text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_rules_drop_symbol_noise(spark, prose):
    noise = " ".join(word + "%$&#" for word in words(prose * 3))
    docs = spark.createDataFrame([(i, prose, "en") for i in range(20)] + [(99, noise, "en")],
                                 "doc_id long, text string, lang string")
    extra = " ".join(f"word{i}" for i in range(60))
    docs = docs.withColumn("text", F.concat("text", F.lit(extra)))
    assert 99 not in [row.doc_id for row in quality_rules.keep_good_documents(docs).collect()]


def test_exact_duplicates_keep_one_row_per_text(odd_docs):
    rows = exact_dedup.duplicate_groups(odd_docs, exact_dedup.new_index(odd_docs.sparkSession)).collect()
    groups = collections.defaultdict(list)
    for row in odd_docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    assert len(rows) == odd_docs.count() and sum(row.kept for row in rows) == len(groups)
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    for row in rows:
        ids = by_digest[row.text_sha256]
        assert row.group_size == len(ids) and row.keep_id == min((i for i in ids if i is not None), default=None)


def test_index_remembers_earlier_batches(spark, odd_docs):
    index = exact_dedup.new_index(spark, buckets=4)
    assert exact_dedup.drop_duplicates(odd_docs, index).count() == 7
    later = spark.createDataFrame([(0, "one two three", "en", "a", "d", "q"), (9, "new", "en", "a", "d", "q")],
                                  odd_docs.schema)
    assert [row.doc_id for row in exact_dedup.drop_duplicates(later, index).collect()] == [9]


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 7 + 1), "abcd"[i % 4] if i % 9 else None) for i in range(4000)],
                                 "doc_id long, text string, source string")
    rows = source_mixing.mixed_sizes(docs).collect()
    assert sorted(rows) == sorted(source_mixing.mixed_sizes(docs).collect())
    taken, targets = collections.Counter(), {}
    for row in rows:
        taken[row.source_size] += row.taken
        targets[row.source_size] = row.target
        assert row.taken <= 2 * row.size
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(abs(taken[size] - target) <= 7 for size, target in targets.items())
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(row.text)) for row in mixed.collect()) == sum(row.taken for row in rows)


def test_repeated_passages_match_a_scan_of_all_strings(spark):
    rng = np.random.default_rng(1)
    text = ["".join(rng.choice(list("abcdefg hé"), 900)) for _ in range(12)]
    passage = text[0][100:700]
    texts = [*text, text[1], passage[:420] + text[2], text[3] + passage[150:], "ab" * 400, None, "", passage[:399]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[i:i + 400] for t in data for i in range(len(t) - 399))
    for row in repeated_passages.remove_repeated(docs).collect():
        gone = np.zeros(len(data[row.doc_id]), bool)
        for i in range(len(gone) - 399):
            if seen[data[row.doc_id][i:i + 400]] > 1:
                gone[i:i + 400] = True
        assert row.n_removed == gone.sum() and row.n_spans == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()
        assert bytes(row.kept) == np.frombuffer(data[row.doc_id], np.uint8)[~gone].tobytes()


def test_near_duplicates_share_a_class(odd_docs):
    rows = near_dedup.near_duplicate_classes(odd_docs).collect()
    classes = {(row.doc_id, row.class_id) for row in rows}
    assert {(1, 1), (2, 1), (5, 1), (6, 6), (7, 7), (3, 3), (4, 3), (None, None)} == classes
    assert len(rows) == odd_docs.count() and sum(row.kept for row in rows) == len({c for _, c in classes})
    assert near_dedup.drop_near_duplicates(odd_docs).columns == odd_docs.columns


def test_near_duplicates_are_found_among_many_loose_copies(spark):
    # Made-up texts: 253 loose copies of one text, any two of them less than 0.8 alike, and close copies of three.
    def edited(text, places, name):
        return [f"{name}-{at}" if at in places else word for at, word in enumerate(text)]

    base = [f"word{i}" for i in range(7 * 69)]
    texts = [edited(base, {69 * k + 3 * ((a + b * k) % 23) for k in range(7)}, f"{a}-{b}")
             for a in range(0, 22, 2) for b in range(23)]
    texts += [edited(texts[i], range(20, 480, 53), "copy") for i in (50, 100, 200)]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.class_id for row in near_dedup.near_duplicate_classes(docs).collect()}
    assert found == {i: i for i in range(253)} | {253: 50, 254: 100, 255: 200}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    code = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
    one, other = rng.integers(1, 9, 300), rng.integers(1, 9, 300)
    lowest = near_dedup.signatures(2, np.repeat([0, 1], 300), np.tile(code, 2), np.r_[one, other])
    wanted = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (lowest[0] == lowest[1]).mean() == pytest.approx(wanted, abs=0.15)


def test_pseudonyms_keep_format_and_links():
    # Invented values: a card number and an account number with valid check digits, an address, a date.
    values = ["4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32", "192.168.0.17", "2024-02-29", "ann.b@mail.example.com"]
    text = " and ".join(values)
    new, count = pseudonyms.pseudonymised(text, b"key")
    assert count == len(values) and (new, count) == pseudonyms.pseudonymised(text, b"key")
    assert not any(value in new for value in values)
    assert pseudonyms.pseudonymised(new, b"other")[1] == len(values)  # still valid values of their kinds
    ordinary = "4111 1111 1111 1112, 300.1.1.1, 2023-02-30, version 4.0 of 1234567"
    assert pseudonyms.pseudonymised(ordinary, b"key") == (ordinary, 0)
    assert sorted(pseudonyms.permuted(i, 1000, b"k", "x") for i in range(1000)) == list(range(1000))


def test_tokens_match_the_tokenizers_library(odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    encoded = bpe.encode_documents(odd_docs, bpe.vocabulary_path(), part_chars=300)
    rows = bpe.decode_documents(encoded, bpe.vocabulary_path()).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row.token_ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_url_verdicts(spark):
    urls = ["http://WWW.Example.com/en/1?q", "http://a.example.com/en/x", "https://b.net/fr/", "https://b.net/de/#en",
            None, "no scheme", "http://com", "x://casino.org/de"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_rules.judged_urls(pages).collect()}
    assert found[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[1] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert found[2][2:] == ("net/fr/", "block") and found[3] == ("b.net", "/de/", None, "allow")
    assert found[4] == found[5] == ("", "", None, "allow") and found[6][:3] == ("com", "", None)
    assert found[7][3] == "block"


@pytest.mark.parametrize(("model", "label"), [(QualityModel, "quality"), (ToxicityModel, "toxic")])
def test_classifiers_find_held_out_documents(spark, model, label):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "labels"))
    scores = model(docs, training_labels(labels, label)).score(docs)
    tested = scores.join(labels.where("pmod(crc32(cast(doc_id as string)), 5) = 0"), "doc_id")
    mean = {row[0]: row[1] for row in tested.groupBy(label).agg(F.avg("score")).collect()}
    assert mean[1] - mean[0] > 0.5
    empty = model(docs.limit(0), training_labels(labels, label)).score(docs.limit(3))
    assert all(0 <= row.score <= 1 for row in empty.collect())


def test_stages_accept_odd_and_empty_tables(spark, odd_docs, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, "").columns[:len(odd_docs.columns)] == odd_docs.columns
        assert stage(spark, no_docs, "").count() == 0
        stage(spark, odd_docs, "").write.format("noop").mode("overwrite").save()
