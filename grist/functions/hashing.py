"""The 31-multiplier string hash over UTF-16 code units, and UTF-16 ordering.

Output files of the secondary sort are chosen by ``h = 31*h + unit`` folded
over the key's UTF-16 code units in 32-bit arithmetic, masked to 31 bits and
taken modulo the file count. That fold is exactly ``java.lang.String.hashCode``,
so it is evaluated on the JVM through Spark's built-in ``reflect`` (Spark's own
``hash`` is Murmur3, a different function). The same fold written with
``aggregate`` over the UTF-16BE code units is kept as
:func:`string_hash31_fold`; it is several times slower per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296
_MASK_31 = 0x7FFFFFFF


def _sql_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def string_hash31(key: Column | str) -> Column:
    """Unsigned 32-bit value of the 31-multiplier hash, as bigint (null for a null key)."""
    key = _sql_name(key)
    signed = F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), key).cast("bigint")
    return F.when(key.isNotNull(), F.pmod(signed, F.lit(_TWO_POW_32)))


def string_hash31_fold(key: Column | str) -> Column:
    """The same value as :func:`string_hash31`, folded over the UTF-16 code units."""
    key = _sql_name(key)
    units = F.regexp_extract_all(F.hex(F.encode(key, "UTF-16BE")), F.lit("[0-9A-F]{4}"), 0)
    return F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: (h * 31 + F.conv(u, 16, 10).cast("bigint")) % _TWO_POW_32,
    )


def hash_bucket(key: Column | str, buckets: int) -> Column:
    """Bucket number in ``[0, buckets)``: the hash masked to 31 bits, modulo ``buckets``."""
    return (string_hash31(key).bitwiseAND(F.lit(_MASK_31)) % buckets).cast("int")


def utf16_sort_key(key: Column | str) -> Column:
    """Binary key that sorts strings by UTF-16 code units, as Java compares them."""
    return F.encode(_sql_name(key), "UTF-16BE")
