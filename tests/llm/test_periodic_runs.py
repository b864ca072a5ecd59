"""Runs of repeated phrases against a search by definition."""

import random

import pytest

from radarlake.llm.periodic_runs import collapse_runs, lyndon_groups, word_runs_of


def runs_by_definition(words, min_periods, min_words):
    """(start, length, period) of every run, trying every period at every place."""
    n, found = len(words), set()
    for period in range(1, n // min_periods + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(all(words[i] == words[i + q] for i in range(at, at + length - q)) for q in range(1, period))
            if end > at and length >= max(min_words, min_periods * period) and not smaller:
                found.add((at, length, period))
            at = end + 1
    return found


def some_words(draw):
    letters = draw.choice([1, 2, 2, 3])
    words = [draw.randrange(letters) for _ in range(draw.randrange(1, 25))]
    phrase = [draw.randrange(letters) for _ in range(draw.randrange(1, 5))]
    words = words[:7] + phrase * draw.randrange(1, 7) + words[7:]
    numbers = {word: i for i, word in enumerate(sorted(set(words)))}
    return [numbers[word] for word in words]


def test_groups_hold_equal_longest_lyndon_words():
    draw = random.Random(3)
    for _ in range(300):
        words = some_words(draw)
        group, length = lyndon_groups(words)
        lyndon = [next((j - i for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words) - i)
                  for i in range(len(words))]
        assert length.tolist() == lyndon
        found = [tuple(words[i:i + k]) for i, k in enumerate(lyndon)]
        assert len(set(zip(group.tolist(), found, strict=True))) == len(set(found)) == len(set(group.tolist()))


@pytest.mark.parametrize("min_periods", [3, 4])
def test_runs_match_their_definition(min_periods):
    draw = random.Random(4)
    for _ in range(500):
        words = some_words(draw)
        assert word_runs_of(words, min_periods, 6) == runs_by_definition(words, min_periods, 6)


def test_texts_keep_the_first_period_of_each_run(spark):
    texts = {1: "start\n" + "buy  now\t" * 5 + "buy the end", 2: "so " * 5, 3: "so " * 6, 4: None, 5: "", 6: " \n ",
             7: "é 漢 " * 4, 8: "a b c\nd"}
    docs = spark.createDataFrame([(i, text, "kept") for i, text in texts.items()] * 2, "doc_id long, text string, Runs string")
    rows = collapse_runs(docs).collect()
    assert len(rows) == 16 and all(row.Runs == "kept" for row in rows)
    found = {row.doc_id: (row.text, [tuple(run) for run in row.runs_]) for row in rows}
    assert found == {1: ("start buy now the end", [(1, 11, 2)]), 2: ("so so so so so", []), 3: ("so", [(0, 6, 1)]),
                     4: ("", []), 5: ("", []), 6: ("", []), 7: ("é 漢", [(0, 8, 2)]), 8: ("a b c d", [])}


def test_long_and_odd_texts(spark, odd_docs, no_docs):
    draw = random.Random(5)
    long = [f"w{draw.randrange(50)}" for _ in range(3000)] * 5
    long = long[:9000] + ["again"] * 1000 + long[9000:]
    docs = spark.createDataFrame([(1, " ".join(long))], "doc_id long, text string")
    row = collapse_runs(docs).first()
    numbers = {word: i for i, word in enumerate(sorted(set(long)))}
    assert [tuple(run) for run in row.runs] == [(9000, 1000, 1)]
    assert word_runs_of([numbers[word] for word in long], 3, 6) >= {(0, 9000, 3000), (9000, 1000, 1)}
    assert row.text.split() == long[:9001] + long[10000:]
    assert collapse_runs(odd_docs).count() == odd_docs.count()
    assert collapse_runs(no_docs).collect() == []


def test_two_periods_are_refused(odd_docs):
    with pytest.raises(ValueError):
        collapse_runs(odd_docs, min_periods=2)
