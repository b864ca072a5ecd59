import pytest

SCHEMA = "doc_id long, text string, lang string, source string, digest string, Quality string"
PROSE = ("the ship left of the harbour and it was on the way to that island as a storm came from the west with rain "
         "in the night this was by far at its worst be it as it may they are safe for now and the crew is glad of it ")


@pytest.fixture
def prose():
    return PROSE


@pytest.fixture
def odd_docs(spark):
    """Small documents with nulls, empty and repeated rows, ties and columns whose names may clash."""
    rows = [(1, PROSE * 3, "en", "b"), (2, PROSE * 3, "en", "b"), (2, PROSE * 3, "en", "b"), (3, None, None, None),
            (4, "", "xx", "a"), (None, "  one\ttwo \n three", "en", None), (None, "one two three", None, "a"),
            (5, PROSE * 3 + "and one more word", "en", "a"), (6, "漢字é😀 " * 200, "ja", "c"), (7, "x" * 5000, "en", "c")]
    return spark.createDataFrame([(*row, "d", "q") for row in rows], SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
