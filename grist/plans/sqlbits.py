"""DuckDB SQL fragments used by the reference SQL of the queries.

They restate the text rules of ``grist.functions.text`` in DuckDB so that a
query's result can be checked against an independent engine.
"""

# Java whitespace (Character.isWhitespace) as an RE2 character class:
# space, tab, LF, VT, FF, CR, U+001C-U+001F, U+1680, U+2000-U+2006,
# U+2008-U+200A, U+2028, U+2029, U+205F, U+3000.
JAVA_WHITESPACE_CLASS = (
    r"[ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]"
)


def split_fields(col: str, sep_sql: str) -> str:
    """Split dropping trailing empty fields; ``sep_sql`` is a SQL expression."""
    t = f"rtrim({col}, {sep_sql})"
    return (
        f"(CASE WHEN {t} = '' AND {col} <> '' THEN []::VARCHAR[] "
        f"ELSE string_split({t}, {sep_sql}) END)"
    )


def is_blank(col: str) -> str:
    return f"regexp_full_match({col}, '{JAVA_WHITESPACE_CLASS}*')"


def parse_int(col: str, sql_type: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS {sql_type}) END)"


def field(list_col: str, index0: int) -> str:
    """Field ``index0`` (0-based) of a DuckDB list, null when absent."""
    return f"{list_col}[{index0 + 1}]"


def event_time(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, "
        r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?') "
        f"THEN TRY_STRPTIME({col}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END)"
    )
