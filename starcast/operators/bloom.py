"""A fixed-size Bloom filter that drops most non-matching rows before a join shuffles them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.workspace import materialize

# The filter is stored as a table of its non-zero 64-bit words, so at most this many 16-byte rows are broadcast.
# The false positive rate stays low up to about 20 million keys and rises beyond that.
FILTER_WORDS = 1 << 20


def apply_bloom_filter(
    df: DataFrame, key_hashes: DataFrame, *hash_exprs: str
) -> DataFrame:
    """Keep rows where any SQL ``hash_exprs`` value is in the single-column ``key_hashes``, plus false positives."""

    def build_word_and_mask(hash_expr: str) -> tuple[str, str]:
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (40, 46)
        )
        return f"pmod({hash_expr}, {FILTER_WORDS})", f"({mask})"

    entries = (
        key_hashes.toDF("value")
        .selectExpr(*build_word_and_mask("value"))
        .toDF("_word", "_bits")
    )
    words = materialize(entries.groupBy("_word").agg(F.expr("bit_or(_bits) AS _bits")))
    flagged = df.withColumn("_passes", F.lit(False))
    for word_index, mask in map(build_word_and_mask, hash_exprs):
        probed = flagged.withColumn("_word", F.expr(word_index)).join(
            F.broadcast(words), "_word", "left"
        )
        flagged = probed.withColumn(
            "_passes", F.expr(f"_passes OR (_bits & {mask}) = {mask}")
        ).drop("_word", "_bits")
    return flagged.filter("_passes").select(df.columns)
