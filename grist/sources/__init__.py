"""Readers and writers."""

from grist.sources.tables import read_table
from grist.sources.text import read_lines, read_word_list
from grist.sources.sinks import (
    OutputExistsError,
    replace_table,
    write_key_values,
    write_lines,
)
from grist.sources.jdbc import read_jdbc

__all__ = [
    "read_table",
    "read_lines",
    "read_word_list",
    "OutputExistsError",
    "replace_table",
    "write_key_values",
    "write_lines",
    "read_jdbc",
]
