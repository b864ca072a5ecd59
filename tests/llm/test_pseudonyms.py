import datetime
import random
import re

import pytest

from radarlake.llm.pseudonyms import luhn_digit, pseudonymise, pseudonymised


# Invented values with valid check digits.
@pytest.mark.parametrize(("value", "text"), [
    ("4111 1111 1111 1111", "{} 12/27"), ("4111 1111 1111 1111", "{} 123"), ("4111 1111 1111 1111", "12 {}"),
    ("4111 1111 1111 1111", "1234 {} 99"), ("4111111111111111", "7 {} 12"), ("3782 822463 10005", "{} 11/26"),
    ("4111 1111 1111 1111", "AB12 3456 {}"), ("BE68 5390 0754 7034", "{} AND"), ("BE68 5390 0754 7034", "{} FROM HERE"),
])
def test_values_next_to_other_groups_are_replaced(value, text):
    alone, _ = pseudonymised(value, b"key")
    assert alone != value
    assert pseudonymised(text.format(value), b"key") == (text.format(alone), 1)


def test_dates_with_the_day_first_keep_their_order():
    new = [pseudonymised(f"{day}/12/1980", b"key") for day in range(13, 32)]
    assert all(count == 1 and datetime.datetime.strptime(text, "%d/%m/%Y") for text, count in new)
    assert pseudonymised("31/02/1980 and 13/13/1980", b"key")[1] == 0


def test_ordinary_numbers_stay():
    draw = random.Random(7)
    rows = [" ".join(str(draw.randrange(10 ** draw.choice([2, 3, 4, 5]))) for _ in range(10)) for _ in range(1000)]
    assert sum(pseudonymised(row, b"key")[1] > 0 for row in rows) <= 10
    years = [" ".join(str(year) for year in range(first, first + 12)) for first in range(1400, 2100)]
    assert all(pseudonymised(row, b"key") == (row, 0) for row in [*years, "10 20 30 40 50 60 70 80 90 100"])
    # Invented order numbers with a valid check digit, but no card network's leading digits.
    orders = [f"{n}{luhn_digit(str(n))}" for n in range(912345678901234, 912345678901334)]
    assert all(pseudonymised(order, b"key")[1] == 0 for order in orders)


@pytest.mark.parametrize("value", ["(555) 123-4567", "(017) 555-7713", "212-555-0187"])
def test_national_phone_numbers_keep_area_and_format(value):
    new, count = pseudonymised(f"call {value}, please", b"key")
    assert count == 1 and value not in new
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {value}, please") and re.findall(r"\d{3}", value)[0] in new
    assert pseudonymised("part 12-212-555-0187 or 212-555-0187-9", b"key")[1] == 0


def test_odd_long_and_empty_tables(spark, odd_docs, no_docs):
    rows = pseudonymise(odd_docs, b"key").collect()
    assert [row.text for row in rows] == [row.text for row in odd_docs.collect()] and not any(row.n_replaced for row in rows)
    assert pseudonymise(no_docs, b"key").collect() == []
    long = "some words 12 " * 100_000
    row, = pseudonymise(spark.createDataFrame([(1, long + "4111 1111 1111 1111 " + long)], "doc_id long, text string"), b"key").collect()
    assert row.n_replaced == 1 and row.text.startswith(long) and row.text.endswith(long)
