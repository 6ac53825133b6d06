"""Group near-duplicate documents using an exact metric-space join on the Jaccard similarity of word shingles.

Identical texts are deduplicated into one node. ``shingles`` selects the initial pivots and their regions,
``voronoi`` joins each region recursively, and the resulting links are merged into connected components. Shingles
are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import pack_binary, iter_text_blocks
from starcast.llm.components import distinct_nodes, join_by_digest, with_components
from starcast.llm.shingles import assign_regions, shingle_sets
from starcast.llm.tables import digest, doc_key, run_steps, text_or_empty
from starcast.llm.voronoi import spanning_links
from starcast.operators.bloom import apply_bloom_filter
from starcast.workspace import materialize


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for Jaccard near-duplicate detection.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a similarity of at least
    ``min_similarity``. ``task_shingles`` limits the size of the sets that one task compares at a time, and does
    not affect the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    task_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "shingles need a word or more, and the similarity must be above 0 and at most 1"
            )


def jaccard_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` marks the document with that
    id. A text that is null or has no words is never linked. Rows with a null or duplicate ``doc_id`` are linked by
    their own text: null ids sort last, and ties are broken by a hash of the text. Rows with the same id and text
    get the same result. Other columns are ignored.
    """
    return _assign_components(docs, settings).select(
        "doc.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return the kept row of each ``jaccard_groups`` group with all its columns, dropping exact duplicates too."""
    kept_docs = _assign_components(docs, settings).filter("kept")
    rows = docs.select(doc_key().alias("doc"), F.struct("*").alias("row"))
    return (
        rows.dropDuplicates(["doc"]).join(kept_docs, "doc", "left_semi").select("row.*")
    )


def _assign_components(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    shingle_size = settings.shingle_words
    threshold = Fraction(settings.min_similarity).limit_denominator(10_000)
    texts = docs.select(doc_key().alias("doc"), text_or_empty().alias("text"))

    @F.arrow_udf("bigint")
    def count_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(np.diff(shingle_sets(block, shingle_size)[0]))
            for block in iter_text_blocks(batches)
        )

    @F.arrow_udf("binary")
    def pack_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pack_binary(*shingle_sets(block, shingle_size))
            for block in iter_text_blocks(batches)
        )

    def compute_components() -> DataFrame:
        stats = texts.select(
            "doc.doc_id", digest(F.col("text")), count_shingles("text")
        ).toDF("id", "digest", "n_shingles")
        rows = materialize(stats)
        nodes = distinct_nodes(rows.filter("n_shingles > 0"))
        regions = materialize(assign_regions(texts, nodes, shingle_size, threshold))
        candidates = apply_bloom_filter(
            texts, regions.selectExpr("xxhash64(doc)"), "xxhash64(doc)"
        ).join(regions, "doc")
        shingled = candidates.select(
            "regions", "node", "centrality", pack_shingles("text").alias("shingles")
        )
        shingled = materialize(
            shingled.withColumn("n_shingles", F.expr("length(shingles) DIV 8"))
        )
        links = spanning_links(
            shingled.withColumn("region", F.explode("regions")),
            threshold,
            settings.task_shingles,
        )
        return join_by_digest(
            rows, with_components(nodes.drop("n_shingles"), links)
        ).selectExpr(
            "struct(id AS doc_id, digest.high AS text_hash) AS doc",
            "n_shingles",
            "coalesce(component_id, id) AS component_id",
            "node IS NULL OR leads AND id <=> first_id AS kept",
        )

    return run_steps(docs.sparkSession, compute_components)
