"""Quality rules: counts that expose broken documents, and the distance of a text from its language.

Two histograms describe a text: the classes of its characters, and its share of each common word of
a language. Both are compared with the averages of that language over the whole corpus by the
Jensen-Shannon distance (0: equal, 1: nothing shared). Prose stays close to its language; shouted
text, symbol noise, tables and looped words drift away. Short texts scatter widely, so a histogram
counts only from a least length on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.llm.text import bound, read_documents, unused_name, whole_text, words

# Frequent function words of each language, as written inside a sentence.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by at are this from".split(),
    "de": "der die und in den von zu das sich mit auf für des ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour par avec qui dans pas sur au".split(),
    "es": "de la que el en y los se las del un por con no una para su es al lo".split(),
}
# Character classes in the order in which they are taken out of the words; what is left is "other".
CLASSES = (
    ("lower", r"[a-z\p{Ll}]+"),
    ("upper", r"\p{Lu}+"),
    ("digit", r"\p{Nd}+"),
    ("symbol", r"[#*$%&|<>]+"),
    ("punctuation", r"\p{P}+"),
)


@dataclass(frozen=True)
class Limits:
    """A document is kept if every distance that its length allows to judge is at most the limit."""

    class_distance: float = 0.2
    word_distance: float = 0.3
    least_chars: int = 200
    least_words: int = 50


def text_and_words() -> Column:
    return bound(whole_text(), lambda text: F.struct(text.alias("text"), words(text).alias("tokens")))


def class_counts(text: Column, tokens: Column) -> Column:
    """Struct of the number of characters in each class."""

    def take(rest: Column, classes, done: list[Column]) -> Column:
        if not classes:
            return F.struct(*done, F.char_length(rest).alias("other"))
        (name, pattern), *others = classes
        return bound(F.regexp_replace(rest, pattern, ""), lambda left: take(
            left, others, [*done, (F.char_length(rest) - F.char_length(left)).alias(name)]))

    return bound(F.array_join(tokens, ""), lambda joined: take(
        joined, CLASSES, [(F.char_length(text) - F.char_length(joined)).alias("space")]))


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """Number of words inside windows of `width` words that occur at least twice in the text.

    Each window becomes one number: its hash, with its position in the low bits. Sorting them
    puts equal windows side by side, and the positions found then cover up to `width` words each."""
    bits = F.ceil(F.log2(F.size(tokens) + F.lit(2))).cast("int")

    def numbered(hashes: Column, bits: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        return F.sort_array(F.transform(starts, lambda word, i: F.call_function(
            "shiftleft", F.xxhash64(word, *[F.get(hashes, i + k) for k in range(1, width)]), bits).bitwiseOR(i)))

    def positions(keys: Column, bits: Column) -> Column:
        def equal(key: Column, other: Column) -> Column:
            return F.call_function("shiftrightunsigned", key.bitwiseXOR(other), bits) == 0

        found = F.filter(keys, lambda key, i: equal(key, F.get(keys, i + 1)) | equal(key, F.get(keys, i - 1)))
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.sort_array(F.transform(found, lambda key: key.bitwiseAND(low)))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(width)), F.lit(width))),
            F.lit(0).cast("long"), lambda total, x: total + x)

    hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    return bound(bits, lambda b: bound(bound(hashes, lambda h: numbered(h, b)),
                                       lambda keys: bound(positions(keys, b), covered)))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def class_shares(counts: Column) -> Column:
    names = ["space", *[name for name, _ in CLASSES], "other"]
    total = sum((counts[name] for name in names[1:]), counts[names[0]])
    return F.array(*[F.try_divide(counts[name].cast("double"), total) for name in names])


def common_word_shares(tokens: Column, language: str) -> Column:
    """Share of each common word of the language among the words, and last of all other words."""
    listed = COMMON_WORDS[language]

    def shares(common: Column) -> Column:
        counts = [F.size(common) - F.size(F.array_remove(common, word)) for word in listed]
        return F.transform(F.array(*counts, F.size(tokens) - F.size(common)),
                           lambda n: F.try_divide(n.cast("double"), F.size(tokens)))

    return bound(F.filter(tokens, lambda word: word.isin(listed)), shares)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms whose shares sum to 1."""

    def half(share: Column, other: Column) -> Column:
        return F.when(share > 0, share * F.log2(2 * share / (share + other))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: half(a, b) + half(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def language_references(docs: DataFrame, limits: Limits = Limits()) -> dict[str, tuple[list[float], list[float]]]:
    """Average histograms (character classes, common words) of each language of COMMON_WORDS over
    all documents that are long enough. At most one row per listed language reaches the driver.
    A language without such a document has no reference."""
    def histograms(row: Column) -> Column:
        common = F.lit(None)
        for language in COMMON_WORDS:
            common = F.when(F.col("lang") == language, common_word_shares(row["tokens"], language)).otherwise(common)
        long_enough = (F.char_length(row["text"]) >= limits.least_chars) & (F.size(row["tokens"]) >= limits.least_words)
        return F.when(long_enough, F.concat(
            bound(class_counts(row["text"], row["tokens"]), class_shares), common))

    n_classes = len(CLASSES) + 2
    shares = docs.where(F.col("lang").isin(list(COMMON_WORDS))).select(
        "lang", F.posexplode(bound(text_and_words(), histograms)).alias("place", "share"))
    averages = {(row.lang, row.place): row.share
                for row in shares.groupBy("lang", "place").agg(F.avg("share").alias("share")).collect()}

    def average(language: str, places: range) -> list[float]:
        return [averages[language, place] for place in places]

    return {language: (average(language, range(n_classes)),
                       average(language, range(n_classes, n_classes + len(listed) + 1)))
            for language, listed in COMMON_WORDS.items() if (language, 0) in averages}


def judged(docs: DataFrame, references: dict, limits: Limits = Limits(), name: str = "quality") -> DataFrame:
    """docs with one more column `name`: a struct of n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, class_distance, word_distance, base_failed and kept.

    A document without language is held against every reference and judged by the nearest. In a language
    without reference, no distance tells good texts from bad, so only the base rules decide.
    Empty and null texts have no words, so they fail the base rules."""

    def distance(row: Column, kind: int) -> Column:
        def to(language: str) -> Column:
            shares = class_shares(row["counts"]) if kind == 0 else common_word_shares(row["tokens"], language)
            return jensen_shannon(shares, F.array(*map(F.lit, references[language][kind])))

        if not references:
            return F.lit(None).cast("double")
        known = [to(language) for language in references]
        nearest = F.when(F.col("lang").isNull(), F.least(*known) if len(known) > 1 else known[0])
        for language in references:
            nearest = F.when(F.col("lang") == language, to(language)).otherwise(nearest)
        return nearest

    def measured(row: Column) -> Column:
        n_words = F.size(row["tokens"]).cast("long")
        return F.struct(
            n_words.alias("n_words"),
            (F.char_length(row["text"]) - row["counts"]["space"]).cast("long").alias("word_chars"),
            row["counts"]["symbol"].cast("long").alias("n_symbols"),
            repeated_lines(row["text"]).alias("n_dup_lines"),
            repeated_window_words(row["tokens"]).alias("n_repeat_words"),
            F.when(F.char_length(row["text"]) >= limits.least_chars, distance(row, 0)).alias("class_distance"),
            F.when(n_words >= limits.least_words, distance(row, 1)).alias("word_distance"))

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        near = (F.coalesce(m["class_distance"] <= limits.class_distance, F.lit(True))
                & F.coalesce(m["word_distance"] <= limits.word_distance, F.lit(True)))
        return F.struct(*[m[name].alias(name) for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance",
            "word_distance")], failed.alias("base_failed"), (~failed & near).alias("kept"))

    parts = bound(text_and_words(), lambda row: F.struct(
        row["text"].alias("text"), row["tokens"].alias("tokens"),
        class_counts(row["text"], row["tokens"]).alias("counts")))
    return docs.withColumn(name, bound(bound(parts, measured), verdict))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_documents(spark, data_dir)
    return judged(docs, language_references(docs)).select("doc_id", "quality.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that pass the quality rules, with their columns as they were."""
    name = unused_name(docs, "quality")
    return judged(docs, language_references(docs), name=name).where(F.col(name)["kept"]).drop(name)
