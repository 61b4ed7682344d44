"""Column expressions shared by the operators and queries."""

from grist.functions.text import (
    is_blank,
    is_blank_word_entry,
    parse_int32,
    parse_int64,
    split_fields,
    space_words,
    whitespace_tokens,
)
from grist.functions.case import convert_case, register_sql_functions
from grist.functions.hashing import string_hash31, hash_bucket, utf16_sort_key
from grist.functions.timeparse import parse_event_time

__all__ = [
    "is_blank",
    "is_blank_word_entry",
    "parse_int32",
    "parse_int64",
    "split_fields",
    "space_words",
    "whitespace_tokens",
    "convert_case",
    "register_sql_functions",
    "string_hash31",
    "hash_bucket",
    "utf16_sort_key",
    "parse_event_time",
]
