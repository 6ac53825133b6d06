"""Scalar column expressions for numbers, timestamps and ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Initial value of the id hash, which is updated as h * 31 + c for each UTF-16 code unit c.
ID_HASH_SEED = 7

# Maximum id length for which the hash polynomial is unrolled.
_MAX_UNROLLED_LENGTH = 27


def is_finite(column: str) -> Column:
    """Return true for a finite number, and false for null, NaN or infinity."""
    return F.expr(f"coalesce(abs({column}) < double('inf'), false)")


def rounded_sort_key(column: str) -> Column:
    """Return a sort key rounded to nine decimals, so that ties do not depend on summation order."""
    return F.expr(f"rint({column} * 1e9)")


def power_of_ten_tier(count_col: str) -> Column:
    """Round a positive count down to a power of ten, returning 0 for null."""
    return F.expr(f"coalesce(bigint(rpad('1', length(string({count_col})), '0')), 0)")


def power_of_two_tier(count_col: str) -> Column:
    """Round a positive count down to a power of two."""
    return F.expr(f"shiftleft(1L, length(bin({count_col})) - 1)")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    midnight_micros = f"unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {MICROS_PER_DAY})"
    return F.expr(f"date_from_unix_date(int(({midnight_micros}) DIV {MICROS_PER_DAY}))")


def id_hash(column: str) -> Column:
    """Return the signed 32-bit polynomial hash of an id, or null for a null id.

    Folding over the code units with ``aggregate`` is slow, so short ASCII ids use an unrolled polynomial over
    their bytes, packed into a few integers.
    """

    def byte_from_end(offset: int) -> str:
        hex_chunk = f"substr(hex(concat(chr({ID_HASH_SEED}), {column})), {-14 * (offset // 7 + 1)}, 14)"
        return f"(shiftright(coalesce(bigint(conv({hex_chunk}, 16, 10)), 0), {8 * (offset % 7)}) & 255)"

    terms = (
        f"{byte_from_end(offset)} * {pow(31, offset, 2**32)}L"
        for offset in range(_MAX_UNROLLED_LENGTH + 1)
    )
    code_units = f"regexp_extract_all(hex(encode({column}, 'UTF-16BE')), '....', 0)"
    folded = f"aggregate({code_units}, {ID_HASH_SEED}L, (h, unit) -> (h * 31 + bigint(conv(unit, 16, 10))) % {2**32})"
    is_short_ascii = (
        f"octet_length({column}) = least(length({column}), {_MAX_UNROLLED_LENGTH})"
    )
    # Keep the terms outside the conditional so that subexpression elimination computes each packed integer once.
    unsigned = f"({' + '.join(terms)}) * int({is_short_ascii}) + if({is_short_ascii}, 0, {folded})"
    return F.expr(f"int(({unsigned} + {2**31}) % {2**32} - {2**31})")
