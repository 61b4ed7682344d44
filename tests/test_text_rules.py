"""Splitting, blank, integer and tokenizer rules, against direct Python versions."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grist.functions.text import (
    is_blank,
    is_blank_word_entry,
    parse_int32,
    parse_int64,
    split_fields,
    space_words,
    whitespace_tokens,
)
from grist.plans.text import count_space_words, count_tokens_excluding
from grist.sources.text import read_word_list

# java.lang.Character.isWhitespace: note U+00A0 is absent.
JAVA_WHITESPACE = set(" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\u1680\u2028\u2029\u205f\u3000") | {
    chr(c) for c in list(range(0x2000, 0x2007)) + list(range(0x2008, 0x200B))
}


def java_split(s, sep):
    """String.split with a one-character separator: trailing empty pieces removed."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_word_count_fixture(spark):
    # Text lines made up for the test, with doubled, leading and trailing spaces.
    lines = ["the cat  sat ", " The cat", "", "   ", "cat\tsat"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.word: r.n for r in count_space_words(df).collect()}
    assert got == {"": 3, "The": 1, "cat": 2, "cat\tsat": 1, "sat": 1, "the": 1}


def test_word_count_excluding_fixture(spark):
    lines = ["the cat  sat ", " The cat", "", "   ", "cat\tsat"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    listed = spark.createDataFrame([(w,) for w in ["the", "", "  ", "sat ", "the"]], "word string")
    got = {r.word: r.n for r in count_tokens_excluding(df, listed).collect()}
    assert got == {"The": 1, "cat": 3, "sat": 2}


def test_word_list_keeps_untrimmed_entries(spark):
    words = ["the", "", "  ", "\t", "sat ", "The", " of"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    assert sorted(r.word for r in read_word_list(df).collect()) == sorted(["the", "sat ", "The", " of"])


@pytest.mark.parametrize(
    "line,expected",
    [("a,,b,,", ["a", "", "b"]), (",a", ["", "a"]), (",,,", []), ("", [""]), ("a", ["a"]), (None, None)],
)
def test_split_drops_trailing_empty_fields(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_fields("line", ",").alias("f")).first().f == expected


# Lines mixing separators, spaces, tabs, CR and non-ASCII text, made up for the test.
_text = st.text(alphabet=st.sampled_from(list(",\t ab\r\u00a0\u3000\u00e9\U0001d11e")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(_text, min_size=1, max_size=15))
def test_split_matches_java_rule(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.f for r in df.select(split_fields("line", ",").alias("f")).collect()]
    assert got == [java_split(x, ",") for x in lines]
    got = [r.f for r in df.select(space_words("line").alias("f")).collect()]
    assert got == [java_split(x, " ") for x in lines]
    got = [r.f for r in df.select(whitespace_tokens("line").alias("f")).collect()]
    import re

    assert got == [re.findall(r"[^ \t\n\r\f]+", x) for x in lines]


def test_blank_follows_java_whitespace(spark):
    samples = ["", " ", "\t", "\u3000", "\u00a0", " a ", "\u2007", "\u2028 ", "\x1c", "x", None]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.b for r in df.select(is_blank("s").alias("b")).collect()]
    expected = [None if s is None else all(c in JAVA_WHITESPACE for c in s) for s in samples]
    assert got == expected


def test_low_char_entries(spark):
    samples = ["", " ", "\t\x00", "\u00a0", "a"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    assert [r.b for r in df.select(is_blank_word_entry("s").alias("b")).collect()] == [
        True, True, True, False, False
    ]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("7", 7), ("+13", 13), ("013", 13), ("-0", 0), ("-1", -1), ("2147483647", 2147483647),
        ("-2147483648", -2147483648), ("2147483648", None), (" 7", None), ("7 ", None),
        ("7.0", None), ("0x0d", None), ("１３", None), ("", None), ("+", None), ("n/a", None),
    ],
)
def test_parse_int32(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_int32("s").alias("v")).first().v == expected


def test_parse_int64_range(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",), ("0123",)], "s string")
    assert [r.v for r in df.select(parse_int64("s").alias("v")).collect()] == [
        9223372036854775807, None, 123
    ]


def test_counts_do_not_depend_on_partitioning(spark):
    lines = [f"w{i % 7} w{i % 3}  x" for i in range(200)]
    a = spark.createDataFrame([(x,) for x in lines], "line string")
    one = Counter(tuple(r) for r in count_space_words(a.coalesce(1)).collect())
    many = Counter(tuple(r) for r in count_space_words(a.repartition(7)).collect())
    assert one == many
