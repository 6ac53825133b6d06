"""Column expressions for parsing uploaded CSV text without trimming or type inference."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,9}\z"


def split_data_lines(column: str) -> Column:
    """Split file content into lines, dropping the header and any lines that are empty or contain only spaces."""
    lines = F.filter(F.split(column, r"\r?\n"), lambda line: F.trim(line) != "")
    return F.filter(lines, lambda _, position: position > 0)


def extract_raw_field(column: str, position: int) -> Column:
    """Extract the raw field at a zero-based position, or '' if the line has too few fields."""
    return F.regexp_extract(
        column,
        r"\A" + ",".join([f"(?>{_FIELD_PATTERN})"] * (position + 1)),
        position + 1,
    )


def unquote_field(column: str) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes, returning null if the result is empty."""
    unquoted = F.expr(
        f"""replace(substring({column}, 2, length({column}) - 2), '""', '"')"""
    )
    return F.nullif(
        F.when(
            F.col(column).rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted
        ).otherwise(F.col(column)),
        F.lit(""),
    )


def parse_integer(column: str) -> Column:
    """Parse an optional sign followed by one to nine ASCII digits, returning null for anything else."""
    return F.when(F.col(column).rlike(_INTEGER_PATTERN), F.col(column).cast("int"))
