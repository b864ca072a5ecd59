"""Personal data replaced by pseudonyms of the same format.

Card numbers, bank accounts, phone numbers, network addresses, mail addresses, secrets and dates are found
by pattern and checked (issuer, grouping, check digits, ranges, calendar), so ordinary numbers stay as they are.
Phone numbers need a country code, or an area code in the form (555) 123-4567 or 555-123-4567. Each value is then
permuted among all values of its format by a Feistel network under a secret key: digits stay digits,
letters stay letters, separators stay in place, and check digits are made valid again. Equal values get equal
pseudonyms in every document, so records stay linked; without the key they can't be turned back.
"""

from __future__ import annotations

import datetime
import hashlib
import hmac
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from radarlake.llm.text import read_documents, unused_name

KEY_SETTING = "spark.radarlake.pseudonymKey"
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
PATTERN = re.compile(r"""
    (?P<mail>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}\b)
  | \b(?i:token|secret|password|api[_-]?key)\b\s*[=:]\s*["']?(?P<secret>[A-Za-z0-9_-]{16,})
  | (?P<date>(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d/-]|\.\d))
  | (?P<address>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d))
  | (?P<account>\b[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
  | (?P<phone>(?<![\w+])\+\d{1,3}[ ]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d))
  | (?P<local>(?<![\w(])\(\d{3}\)[ ]?\d{3}[ .-]\d{4}(?![\d-])|(?<![\w.+-])[2-9]\d\d-\d{3}-\d{4}(?![\w-]))
  | (?P<card>(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d]|-\d))
""", re.VERBOSE | re.ASCII)
# Leading digits of the card networks with the lengths that they issue, so that a number which merely has a valid
# check digit, as every tenth does, isn't taken for a card: Visa, Mastercard (two ranges), American Express,
# Diners Club, JCB, Discover, UnionPay and Maestro. Four digits tell each network.
ISSUED = re.compile(r"""
    4(?:\d{12}|\d{15}|\d{18}) | 5[1-5]\d{14} | (?:222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720)\d{12} | 3[47]\d{13}
  | 3(?:0[0-5]|[689]\d)\d{11} | 35(?:2[89]|[3-8]\d)\d{12} | (?:6011|64[4-9]\d|65\d\d)\d{12} | 62\d{14,17}
  | (?:5018|5020|5038|5893|6304|6759|676[1-3])\d{9,15}
""", re.VERBOSE | re.ASCII)
NETWORK_DIGITS = 4
# Enough digits for every card number that starts within a match.
CARD_DIGITS = re.compile(r"\d(?:[ -]?\d){12,36}", re.ASCII)
# How card numbers are usually written: in one piece, in fours, or as 4-6-5 and 4-6-4.
USUAL_CARD = re.compile(r"\d+|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5}", re.ASCII)


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """Keyed permutation of 0 .. size - 1: a Feistel network over the next even number of bits, applied
    again while the result lies outside the range."""
    half = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(8):
            message = f"{kind}:{size}:{turn}:{right}".encode()
            left, right = right, left ^ (int.from_bytes(hmac.digest(key, message, hashlib.sha256)) & mask)
        value = left << half | right
        if value < size:
            return value


def respelled(text: str, key: bytes, kind: str) -> str:
    """text with its ASCII letters and digits permuted as one number, each place within its own alphabet."""
    number, size, places = 0, 1, []
    for at, sign in enumerate(text):
        for alphabet in ALPHABETS:
            if sign in alphabet:
                number, size = number * len(alphabet) + alphabet.index(sign), size * len(alphabet)
                places.append((at, alphabet))
    number, signs = permuted(number, size, key, kind), list(text)
    for at, alphabet in reversed(places):
        number, rest = divmod(number, len(alphabet))
        signs[at] = alphabet[rest]
    return "".join(signs)


def luhn_digit(digits: str) -> int:
    """Check digit that makes digits a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def account_check(country: str, rest: str) -> int:
    """The two check digits of a bank account number (ISO 7064, modulo 97)."""
    return 98 - int("".join(str(int(c, 36)) for c in rest + country + "00")) % 97


def respaced(like: str, signs: str) -> str:
    """signs with the separators of `like` at their places."""
    rest = iter(signs)
    return "".join(next(rest) if c.isalnum() else c for c in like)


def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a value, or None if the value isn't valid for its kind."""
    signs = re.sub(r"[^A-Za-z0-9]", "", value)
    if kind == "card":
        if not ISSUED.fullmatch(signs) or luhn_digit(signs[:-1]) != int(signs[-1]):
            return None
        body = signs[:NETWORK_DIGITS] + respelled(signs[NETWORK_DIGITS:-1], key, kind)
        return respaced(value, f"{body}{luhn_digit(body)}")
    if kind == "account":
        if account_check(signs[:2], signs[4:]) != int(signs[2:4]):
            return None
        body = respelled(signs[4:], key, kind)
        return respaced(value, f"{signs[:2]}{account_check(signs[:2], body):02}{body}")
    if kind == "phone":
        if not 8 <= len(signs) <= 15:
            return None
        country = re.match(r"\+\d+", value)[0] if re.match(r"\+\d{1,3}[ (]", value) else value[:2]
        return country + respaced(value[len(country):], respelled(signs[len(country) - 1:], key, kind))
    if kind == "local":
        area = re.match(r"\(?\d{3}", value)[0]
        return area + respaced(value[len(area):], respelled(signs[3:], key, kind))
    if kind == "address":
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(str(x) for x in permuted(int.from_bytes(bytes(parts)), 1 << 32, key, kind).to_bytes(4))
    if kind == "date":
        form = "%Y-%m-%d" if value[4] == "-" else "%d.%m.%Y" if value[2] == "." else "%m/%d/%Y"
        if form == "%m/%d/%Y" and int(value[:2]) > 12:
            form = "%d/%m/%Y"
        try:
            day = datetime.datetime.strptime(value, form).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        day = FIRST_DAY + permuted(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, kind)
        return datetime.date.fromordinal(day).strftime(form)
    if kind == "mail":
        name, _, ending = value.rpartition(".")
        return f"{respelled(name.lower(), key, kind)}.{ending}"
    return respelled(value, key, kind)


def candidates(kind: str, text: str, start: int, end: int, stop: int) -> list[tuple[int, int]]:
    """Spans that may hold the value where the pattern matched start to end, likeliest first.

    The pattern takes neighbouring groups of digits or letters along, so cards are sought wherever groups are divided
    as on a card, and accounts and phone numbers at every shorter length."""
    if kind == "card":
        groups = [group.span() for group in re.finditer(r"[0-9]+", text[start:CARD_DIGITS.match(text, start, stop).end()])]
        found = []
        for i, (first, _) in enumerate(groups):
            digits = 0
            for left, right in groups[i:]:
                digits += right - left
                # The last group may go on behind the digits looked at.
                whole = start + right == stop or not text[start + right:start + right + 1].isdigit()
                if 13 <= digits <= 19 and whole and start + first < end and USUAL_CARD.fullmatch(
                        text, start + first, start + right):
                    found.append((-digits, start + first, start + right))
        return [(first, last) for _, first, last in sorted(found)]
    if kind in ("account", "phone"):
        borders = [at for at in range(start + 1, end) if not text[at].isalnum() and text[at - 1].isalnum()]
        least = 12 if kind == "account" else 8
        return [(start, at) for at in [end, *reversed(borders)] if sum(map(str.isalnum, text[start:at])) >= least]
    return [(start, end)]


def values(text: str, key: bytes, start: int, stop: int) -> Iterator[tuple[int, int, str]]:
    """(start, end, pseudonym) of every value of text between start and stop, in order."""
    while match := PATTERN.search(text, start, stop):
        first, last = match.span(match.lastgroup)
        for left, right in candidates(match.lastgroup, text, first, last, stop):
            new = pseudonym(match.lastgroup, text[left:right], key)
            if new is not None:
                yield from values(text, key, first, left)
                yield left, right, new
                start = right
                break
        else:
            # Another value may begin at the next group inside the match.
            start = next((at for at in range(first + 1, last) if not text[at].isalnum()), last)


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """(text with pseudonyms, number of values replaced)."""
    parts, done, count = [], 0, 0
    for start, end, new in values(text, key, 0, len(text)):
        parts += text[done:start], new
        done, count = end, count + 1
    return ("".join([*parts, text[done:]]), count) if count else (text, 0)


def pseudonymise(docs: DataFrame, key: bytes, count: str = "n_replaced") -> DataFrame:
    """docs with pseudonyms in `text`, and the number of replaced values in a new column.

    Null texts stay null with 0 values, repeated rows and extra columns stay, and an empty table stays empty. A text of
    any length is searched as a whole. The same key gives the same pseudonyms in every run."""
    count = unused_name(docs, count)

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, 0) if text is None else pseudonymised(text, key) for text in batch.column("text").to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array([text for text, _ in done], pa.string())
            columns[count] = pa.array([n for _, n in done], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(replaced, T.StructType([*docs.schema, T.StructField(count, T.LongType())]))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for its personal data.

    The key is the setting spark.radarlake.pseudonymKey; if unset, a new random key is drawn, and
    pseudonyms can't be linked with those of other runs."""
    key = spark.conf.get(KEY_SETTING, None)
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymise(docs, key.encode() if key else secrets.token_bytes(32))
