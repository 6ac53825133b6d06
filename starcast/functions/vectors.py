"""Column expressions for factor vectors stored as arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_error_reason(column: str, rank: int) -> Column:
    """Return the validation failure reason, or null if the vector has exactly ``rank`` finite elements."""
    return F.expr(f"""
        CASE WHEN {column} IS NULL THEN 'missing'
             WHEN size({column}) != {rank} THEN 'wrong_length'
             WHEN exists({column}, x -> x IS NULL OR NOT abs(x) < double('inf')) THEN 'not_finite'
        END""")


def dot(left: str, right: str, rank: int) -> Column:
    """Return the double-precision dot product, unrolled to stay within whole-stage codegen."""
    return F.expr(
        " + ".join(f"double(get({left}, {i})) * get({right}, {i})" for i in range(rank))
    )


def build_vector(template: str, rank: int) -> Column:
    """Build an array from a SQL expression template, replacing ``{i}`` with each element's index."""
    return F.expr(f"array({', '.join(template.format(i=i) for i in range(rank))})")


def hashed_fraction(key: str, seed: int | str) -> str:
    """Return SQL that hashes a key to a uniform value in [0, 1), so results are deterministic across task retries."""
    return f"(shiftrightunsigned(xxhash64({key}, {seed}), 11) / {2**53})"


def random_vector(
    key: str, rank: int, seed: int, low: float = -1.0, high: float = 1.0
) -> Column:
    """Generate a reproducible initial vector for each key, with elements between ``low`` and ``high``."""
    fraction = hashed_fraction(key, f"{seed}, {{i}}")
    return build_vector(f"{low}D + {high - low}D * {fraction}", rank)
