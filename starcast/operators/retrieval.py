"""Top-k maximum inner product search that avoids scoring every query-item pair.

Queries have ``query_id`` and ``vector``, the catalog has ``item_id`` and ``vector``, and excluded (``barred``)
pairs have ``query_id`` and ``item_id``. A catalog measured to be small is broadcast and searched map-side.
For a larger one only subsets are broadcast: first a shortlist for each cone of query directions, then the outer
shell, the items farthest from the centroid. A subset resolves a query if no item outside it could enter the
query's top k. For the remaining queries the catalog is partitioned into regions of similar vectors: a query
searches its most promising region first, then only regions whose score upper bound can still beat its k-th score.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.ball_search import (
    BallIndex,
    Spread,
    compute_bounding_balls,
    search_top_k,
    build_ball_index,
    score_upper_bounds,
    partition_vectors,
)
from starcast.functions.cones import Cones
from starcast.functions.matrices import to_matrix
from starcast.functions.vectors import hashed_fraction
from starcast.operators.least_squares import gram_matrix
from starcast.operators.ordering import top_k_excluding, add_row_numbers
from starcast.operators.skew import lookup, mark_hot_keys, top_k
from starcast.session import default_num_partitions, fits_broadcast
from starcast.workspace import materialize

# Maximum number of regions per catalog. This bounds the size of every broadcast per-region table.
MAX_REGIONS = 16_384

_SAMPLE_PER_REGION = 32
_SAMPLE_FOR_CONES = 1 << 14
_FEWEST_TO_SHORTLIST = 1 << 14
_QUERY_BUCKETS = 1 << 16
_ROUTES_AT_ONCE = 1 << 20
_FIRST_LAYER_ROWS = 512
_LAYER_GROWTH = 4
_MATCHES = "query_id string, place int, item_id string, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for top-k search.

    Without ``probes`` the result is exact. With it the search is approximate, as in an inverted file (IVF) index:
    once a query has ``k`` matches, it visits only its ``probes`` most promising regions, and groups within a block,
    so it may miss a few items. With ``decimals``, scores that are equal at that precision tie. Ties are broken by
    the smallest item id. Disable ``rim_first`` for vectors of equal norm, which have no useful outer shell or
    shortlists.
    """

    rank: int
    k: int = 10
    probes: int | None = None
    decimals: int | None = None
    broadcast_bytes: int = 32 << 20
    block_rows: int = 20_000
    rim_first: bool = True

    @property
    def scale(self) -> float | None:
        """The multiplier applied to a score before it is rounded to an integer for comparison."""
        return None if self.decimals is None else 10.0**self.decimals

    @property
    def tie_width(self) -> float:
        """The maximum difference between two scores that can still tie."""
        return 1 / self.scale if self.scale else 0.0


def find_top_matches(
    queries: DataFrame, catalog: DataFrame, barred: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return each query's top ``k`` non-excluded items as ``query_id``, ``place``, ``item_id`` and ``score``."""
    n_items, id_bytes = catalog.selectExpr(
        "count(*)", "coalesce(sum(octet_length(item_id)), 0)"
    ).first()
    if n_items == 0:
        return queries.sparkSession.createDataFrame([], _MATCHES)
    n_bytes = id_bytes + n_items * 8 * (search.rank + 2)
    use_shortlists = search.rim_first and n_items >= _FEWEST_TO_SHORTLIST
    if n_bytes <= search.broadcast_bytes and not use_shortlists:
        return _search_broadcast(queries, catalog, barred, search)

    pruned_catalog = materialize(_prune_duplicate_vectors(catalog, barred, search))
    is_zero = F.expr("forall(vector, x -> x = 0)")
    zero_queries = materialize(queries.filter(is_zero).select("query_id"))
    unresolved = queries.filter(~is_zero)
    matches = _top_k_matches(
        _get_zero_vector_candidates(
            zero_queries, catalog, _get_query_exclusions(zero_queries, barred), search
        ),
        search,
    )
    max_broadcast_rows = search.broadcast_bytes * n_items // n_bytes
    strategies = (
        [_search_shortlists, _search_outer_shell]
        if use_shortlists
        else [_search_outer_shell]
    )
    for strategy in (
        strategies if search.rim_first and max_broadcast_rows > search.k else []
    ):
        if (
            results := strategy(
                unresolved, pruned_catalog, barred, search, max_broadcast_rows
            )
        ) is None:
            continue
        results = materialize(results)
        matches = matches.unionByName(results.filter("place IS NOT NULL"))
        unresolved_ids = materialize(results.filter("place IS NULL").select("query_id"))
        if unresolved_ids.isEmpty():
            return matches
        unresolved = materialize(
            unresolved.join(unresolved_ids, "query_id", "left_semi")
        )
        barred = _get_query_exclusions(unresolved_ids, barred)
    region_matches = _search_regions(
        unresolved, pruned_catalog, _get_query_exclusions(unresolved, barred), search
    )
    return matches.unionByName(_top_k_matches(region_matches, search))


def _get_query_exclusions(queries: DataFrame, barred: DataFrame) -> DataFrame:
    query_ids = queries.select("query_id")
    exclusions = lookup(
        barred,
        F.broadcast(query_ids) if fits_broadcast(query_ids) else query_ids,
        "query_id",
        "left_semi",
    )
    return mark_hot_keys(materialize(exclusions.distinct()))


def _index_block(items: pa.Table, rank: int) -> tuple:
    """Return a block's ids in tie-break order, its vectors and its ball index, as plain picklable values."""
    items = items.sort_by("item_id")
    vectors = to_matrix(items["vector"], rank)
    groups, balls = build_ball_index(vectors)
    return items["item_id"].combine_chunks(), vectors, groups, tuple(balls)


def _match_block(
    queries: pa.RecordBatch, block: tuple, search: SearchConfig
) -> pa.RecordBatch:
    """Search one indexed block for queries with a minimum score (``floor``) and excluded item ids (``barred``)."""
    return _to_match_batch(queries, block, *_top_k_in_block(queries, block, search))


def _top_k_in_block(
    queries: pa.RecordBatch, block: tuple, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    item_ids, vectors, groups, balls = block
    excluded_query_idx = pc.list_parent_indices(queries["barred"]).to_numpy()
    excluded_item_idx = (
        pc.index_in(pc.list_flatten(queries["barred"]), item_ids)
        .fill_null(-1)
        .to_numpy()
    )
    in_block = excluded_item_idx >= 0
    return search_top_k(
        to_matrix(queries["vector"], search.rank),
        vectors,
        (groups, BallIndex(*balls)),
        search.k,
        (excluded_query_idx[in_block], excluded_item_idx[in_block]),
        queries["floor"].to_numpy(),
        search.scale,
        search.probes,
    )


def _to_match_batch(
    queries: pa.RecordBatch, block: tuple, rows: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    item_ids = block[0]
    query_idx, position = np.nonzero(scores > -np.inf)
    return pa.record_batch(
        {
            "query_id": queries["query_id"].take(query_idx),
            "place": (position + 1).astype(np.int32),
            "item_id": item_ids.take(rows[query_idx, position]),
            "score": scores[query_idx, position],
        }
    )


def _search_broadcast(
    queries: DataFrame, catalog: DataFrame, barred: DataFrame, search: SearchConfig
) -> DataFrame:
    spark = queries.sparkSession
    broadcast_block = spark.sparkContext.broadcast(
        _index_block(catalog.toArrow(), search.rank)
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_match_block(batch, broadcast_block.value, search) for batch in batches)

    return _match_with_broadcast_items(queries, catalog, barred, match_batches)


def _match_with_broadcast_items(
    queries: DataFrame, items: DataFrame, barred: DataFrame, match: Callable
) -> DataFrame:
    """Apply ``match`` to batches of queries, each with its ``barred`` list restricted to the broadcast items."""
    # Filtering to the broadcast items bounds each exclusion list by the number of those items.
    exclusions = barred.join(
        F.broadcast(items.select("item_id")), "item_id", "left_semi"
    )
    exclusion_lists = exclusions.groupBy("query_id").agg(
        F.expr("collect_set(item_id) AS barred")
    )
    repartitioned = queries.repartition(
        default_num_partitions(queries.sparkSession), "query_id"
    )
    return (
        repartitioned.join(exclusion_lists, "query_id", "left")
        .withColumn("floor", F.lit(-math.inf))
        .mapInArrow(match, _MATCHES)
    )


def _to_unresolved_batch(queries: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per query with a null ``place``, marking it as unresolved."""
    column_types = {"place": pa.int32(), "item_id": pa.string(), "score": pa.float64()}
    null_columns = {
        name: pa.nulls(len(queries), dtype) for name, dtype in column_types.items()
    }
    return pa.record_batch({"query_id": queries["query_id"], **null_columns})


def _fit_cones(queries: DataFrame, catalog: DataFrame, rank: int) -> Cones | None:
    """Fit cones on bounded-size samples, or return None if there are no queries."""

    def sample_vectors(rows: DataFrame, key: str, n_rows: int) -> np.ndarray:
        sampled = rows.filter(
            f"{hashed_fraction(key, 0)} * {n_rows} < {_SAMPLE_FOR_CONES}"
        )
        return to_matrix(sampled.select("vector").toArrow()["vector"], rank)

    query_sample = sample_vectors(queries, "query_id", queries.count())
    n_items = catalog.count()
    return (
        Cones.fit(query_sample, sample_vectors(catalog, "item_id", n_items), n_items)
        if len(query_sample)
        else None
    )


def _get_shortlisted_items(catalog: DataFrame, cones: Cones, rank: int) -> DataFrame:
    """Return the items on any shortlist, with the first ``tier`` that contains them."""

    def filter_shortlisted(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, len(cones.axes)):
            in_tier = cones.listed(to_matrix(batch["vector"], rank)).any(axis=2)
            yield batch.append_column("tier", pa.array(in_tier.argmax(axis=0))).filter(
                in_tier.any(axis=0)
            )

    return materialize(
        catalog.mapInArrow(
            filter_shortlisted, catalog.withColumn("tier", F.expr("0L")).schema
        )
    )


def _search_shortlists(
    queries: DataFrame,
    catalog: DataFrame,
    barred: DataFrame,
    search: SearchConfig,
    most_rows: int,
) -> DataFrame | None:
    """Search the shortlist tiers that fit in ``most_rows``, with the same output as ``_search_outer_shell``.

    Return None if there are no usable shortlists.
    """
    if (cones := _fit_cones(queries, catalog, search.rank)) is None:
        return None
    shortlisted = _get_shortlisted_items(catalog, cones, search.rank)
    cumulative_sizes = shortlisted.selectExpr(
        *(f"count_if(tier <= {tier})" for tier in range(len(cones.bars)))
    ).first()
    if not 0 < cumulative_sizes[0] <= most_rows:
        return None
    n_tiers = sum(size <= most_rows for size in cumulative_sizes)
    shortlisted = shortlisted.filter(f"tier < {n_tiers}").drop("tier")
    items = shortlisted.toArrow().sort_by("item_id")
    chunks = _split_batches(items.to_batches(), len(cones.axes))
    membership = np.hstack(
        [
            cones.listed(to_matrix(chunk["vector"], search.rank))[:n_tiers]
            for chunk in chunks
        ]
    )
    shortlists_by_tier = [
        [np.flatnonzero(column).astype(np.int32) for column in tier.T]
        for tier in membership
    ]
    shortlist_index = (
        items["item_id"].combine_chunks(),
        to_matrix(items["vector"], search.rank),
        shortlists_by_tier,
    )
    broadcast_index = queries.sparkSession.sparkContext.broadcast(shortlist_index)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _match_shortlists(batch, cones, broadcast_index.value, search)

    return _match_with_broadcast_items(queries, shortlisted, barred, match_batches)


def _match_shortlists(
    batch: pa.RecordBatch, cones: Cones, shortlist_index: tuple, search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Search each query's shortlists tier by tier until its k-th score exceeds the upper bound for all other items."""
    item_ids, vectors, shortlists_by_tier = shortlist_index
    for tier, shortlists in enumerate(shortlists_by_tier):
        assigned_cones, upper_bounds = cones.ceilings(
            to_matrix(batch["vector"], search.rank), tier
        )
        is_unresolved = np.ones(len(batch), bool)
        for cone, item_idx in enumerate(shortlists):
            query_idx = np.flatnonzero(
                (assigned_cones == cone) & np.isfinite(upper_bounds)
            )
            if not len(query_idx) or len(item_idx) < search.k:
                continue
            block = (
                item_ids.take(item_idx),
                vectors[item_idx],
                [np.arange(len(item_idx))],
                compute_bounding_balls(vectors, [item_idx]),
            )
            for chunk in np.array_split(
                query_idx,
                min(
                    len(query_idx) * len(item_idx) // _ROUTES_AT_ONCE + 1,
                    len(query_idx),
                ),
            ):
                rows, scores = _top_k_in_block(batch.take(chunk), block, search)
                is_resolved = scores[:, -1] > upper_bounds[chunk] + search.tie_width
                is_unresolved[chunk[is_resolved]] = False
                yield _to_match_batch(
                    batch.take(chunk[is_resolved]),
                    block,
                    rows[is_resolved],
                    scores[is_resolved],
                )
        batch = batch.filter(is_unresolved)
    yield _to_unresolved_batch(batch)


def _select_outer_shell(
    catalog: DataFrame, rank: int, most_rows: int
) -> tuple[DataFrame, Spread, float]:
    """Return the outermost items with their ``distance``, the catalog's spread, and the cutoff no other item exceeds."""
    gram = gram_matrix(
        catalog.selectExpr("concat(vector, array(1D)) AS padded"), "padded", rank + 1
    )
    spread = Spread.from_gram(gram)
    shell_fraction = min(most_rows / float(gram[-1, -1]), 1.0)

    @F.arrow_udf("double")
    def distance(vectors: pa.Array) -> pa.Array:
        return pa.array(spread.distances(to_matrix(vectors, rank)))

    with_distance = materialize(catalog.withColumn("distance", distance("vector")))
    (cutoff,) = with_distance.approxQuantile(
        "distance", [1 - 0.95 * shell_fraction], 0.05 * shell_fraction
    )
    return with_distance.filter(F.col("distance") > cutoff), spread, cutoff


def _search_outer_shell(
    queries: DataFrame,
    catalog: DataFrame,
    barred: DataFrame,
    search: SearchConfig,
    rim_rows: int,
) -> DataFrame:
    """Return matches for the queries the outer shell resolves, and a row with a null ``place`` for each other query.

    A query searches progressively larger layers until its k-th score exceeds the upper bound for all inner items.
    """
    shell, spread, cutoff = _select_outer_shell(catalog, search.rank, rim_rows)
    items = shell.toArrow().sort_by([("distance", "descending")])
    layer_sizes = [len(items)] if len(items) else []
    while layer_sizes and layer_sizes[0] >= _FIRST_LAYER_ROWS * _LAYER_GROWTH:
        layer_sizes.insert(0, layer_sizes[0] // _LAYER_GROWTH)
    distances = np.append(items["distance"].to_numpy(), cutoff)
    layers = [
        (_index_block(items[:size], search.rank), distances[size])
        for size in layer_sizes
    ]
    broadcast_layers = queries.sparkSession.sparkContext.broadcast(layers)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, layer_cutoff in broadcast_layers.value:
                upper_bounds = (
                    spread.ceilings(
                        to_matrix(batch["vector"], search.rank), layer_cutoff
                    )
                    + search.tie_width
                )
                with_floors = batch.drop_columns("floor").append_column(
                    "floor", pa.array(upper_bounds)
                )
                rows, scores = _top_k_in_block(with_floors, block, search)
                is_resolved = scores[:, -1] > upper_bounds
                yield _to_match_batch(
                    batch.filter(is_resolved),
                    block,
                    rows[is_resolved],
                    scores[is_resolved],
                )
                batch = batch.filter(~is_resolved)
            yield _to_unresolved_batch(batch)

    return _match_with_broadcast_items(queries, shell, barred, match_batches)


def _top_k_matches(matches: DataFrame, search: SearchConfig) -> DataFrame:
    score = (
        F.col("score")
        if search.scale is None
        else F.rint(F.col("score") * search.scale)
    )
    ranked = top_k(matches, ["query_id"], [score.desc(), "item_id"], search.k)
    return ranked.select("query_id", "place", "item_id", "score")


def _prune_duplicate_vectors(
    catalog: DataFrame, barred: DataFrame, search: SearchConfig
) -> DataFrame:
    """Among items with identical vectors, keep only the smallest ids that could appear in some query's top k."""
    # A bucket's count bounds the exclusions of every query in it, and counting by bucket avoids shuffling ids.
    bucket_counts = barred.groupBy(F.pmod(F.hash("query_id"), _QUERY_BUCKETS)).count()
    max_exclusions = bucket_counts.selectExpr("coalesce(max(count), 0)").first()[0]
    if (
        catalog.groupBy(F.xxhash64("vector"))
        .count()
        .filter(f"count > {search.k + max_exclusions}")
        .isEmpty()
    ):
        return catalog.select("item_id", "vector")
    numbered = add_row_numbers(catalog, ["vector"], ["item_id"], "twins_ahead")
    return numbered.filter(f"twins_ahead < {search.k + max_exclusions}").select(
        "item_id", "vector"
    )


def _get_zero_vector_candidates(
    queries: DataFrame, catalog: DataFrame, barred: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return candidates for zero-vector queries. All items tie, so bounds prune nothing and only id order matters."""
    candidates = top_k_excluding(
        queries, catalog.select("item_id"), ["item_id"], barred, "query_id", search.k
    )
    return candidates.withColumn("score", F.lit(0.0))


def _search_regions(
    queries: DataFrame, catalog: DataFrame, barred: DataFrame, search: SearchConfig
) -> DataFrame:
    items, regions, balls = _partition_catalog(catalog, search)
    exclusion_lists = materialize(
        lookup(barred, items.drop("vector"), "item_id", "inner")
        .groupBy("query_id", "region", "block")
        .agg(F.expr("collect_list(item_id) AS barred"))
    )

    def probe_regions(query_df: DataFrame, home: bool) -> DataFrame:
        return _search_blocks(
            _route_queries(query_df, regions, balls, search, home),
            items,
            exclusion_lists,
            search,
        ).drop("place")

    home_matches = materialize(
        _top_k_matches(
            probe_regions(queries.withColumn("floor", F.lit(-math.inf)), home=True),
            search,
        )
    )
    floors = home_matches.filter(f"place = {search.k}").selectExpr(
        "query_id", f"score - {search.tie_width}D AS floor"
    )
    with_floors = queries.join(floors, "query_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(-math.inf))
    )
    return home_matches.drop("place").unionByName(
        probe_regions(materialize(with_floors), home=False)
    )


def _partition_catalog(
    catalog: DataFrame, search: SearchConfig
) -> tuple[DataFrame, pa.Table, BallIndex]:
    """Return the items with their ``region`` and ``block``, and the non-empty regions' sizes and bounding balls."""
    n_items = catalog.count()
    n_regions = min(math.ceil(n_items / search.block_rows), MAX_REGIONS)
    n_sampled = n_regions * _SAMPLE_PER_REGION
    oversampled = catalog.filter(
        f"{hashed_fraction('item_id', 0)} < {2 * n_sampled / n_items}D"
    )
    sample = (
        oversampled.orderBy(F.xxhash64("item_id"))
        .limit(n_sampled)
        .select("vector")
        .toArrow()
    )
    sample_vectors = to_matrix(sample["vector"], search.rank)
    centroids = np.array(
        [
            sample_vectors[rows].mean(axis=0)
            for rows in partition_vectors(sample_vectors, _SAMPLE_PER_REGION)
        ]
    )

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, len(centroids)):
            vectors = to_matrix(batch["vector"], search.rank)
            nearest = (2 * vectors @ centroids.T - (centroids**2).sum(axis=1)).argmax(
                axis=1
            )
            region_columns = {
                "region": nearest,
                "distance": np.linalg.norm(vectors - centroids[nearest], axis=1),
                "length": np.linalg.norm(vectors, axis=1),
            }
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "vector": batch["vector"],
                    **region_columns,
                }
            )

    schema = "item_id string, vector array<double>, region bigint, distance double, length double"
    assigned = materialize(
        catalog.selectExpr("item_id", "cast(vector AS array<double>)").mapInArrow(
            assign_regions, schema
        )
    )
    region_stats = materialize(
        assigned.groupBy("region").agg(
            F.expr(f"ceil(count(*) / {search.block_rows}) AS n_blocks"),
            F.expr("max(distance) AS radius"),
            F.expr("max(length) AS longest"),
        )
    )
    items = assigned.join(F.broadcast(region_stats), "region").selectExpr(
        "item_id", "vector", "region", "pmod(xxhash64(item_id), n_blocks) AS block"
    )
    regions = region_stats.toArrow().sort_by("region")
    balls = BallIndex(
        centroids[regions["region"].to_numpy()],
        regions["radius"].to_numpy(),
        regions["longest"].to_numpy(),
    )
    return items, regions, balls


def _split_batches(
    batches: Iterator[pa.RecordBatch], n_regions: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the size of a rows-by-regions matrix."""
    batch_size = max(_ROUTES_AT_ONCE // n_regions, 1)
    for batch in batches:
        yield from (
            batch.slice(start, batch_size) for start in range(0, len(batch), batch_size)
        )


def _route_queries(
    queries: DataFrame,
    regions: pa.Table,
    balls: BallIndex,
    search: SearchConfig,
    home: bool,
) -> DataFrame:
    """Route each query to its best region if ``home``, else to every other region whose bound reaches its ``floor``."""
    region_ids = regions["region"].to_numpy()
    n_blocks = regions["n_blocks"].to_numpy()

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, len(region_ids)):
            vectors = to_matrix(batch["vector"], search.rank)
            route_mask = (vectors @ balls.centres.T).argmax(axis=1)[
                :, None
            ] == np.arange(len(region_ids))
            if not home:
                route_mask = ~route_mask & (
                    score_upper_bounds(vectors, balls, search.probes)
                    >= batch["floor"].to_numpy()[:, None]
                )
            query_idx, region_idx = np.nonzero(route_mask)
            routed = batch.take(query_idx).append_column(
                "region", pa.array(region_ids[region_idx])
            )
            yield routed.append_column("n_blocks", pa.array(n_blocks[region_idx]))

    schema = "query_id string, vector array<double>, floor double, region bigint, n_blocks bigint"
    return queries.selectExpr(
        "query_id", "cast(vector AS array<double>)", "floor"
    ).mapInArrow(route_batches, schema)


def _search_blocks(
    routed: DataFrame,
    items: DataFrame,
    exclusion_lists: DataFrame,
    search: SearchConfig,
) -> DataFrame:
    """Match routed queries against their region's blocks, salting by ``lane`` to spread a hot region over many tasks.

    Routed rows far outnumber queries, so they are computed twice rather than materialized, and shuffled only
    to their tile, where they are joined to the exclusion lists.
    """
    lane_counts = routed.groupBy("region").agg(
        F.expr(f"ceil(count(*) / {search.block_rows}) AS n_lanes")
    )
    lane_counts = F.broadcast(materialize(lane_counts))
    lane_expr = "pmod(xxhash64(query_id), n_lanes) AS lane"
    tiled_queries = routed.join(lane_counts, "region").selectExpr(
        "query_id",
        "vector",
        "floor",
        "region",
        lane_expr,
        "explode(sequence(0L, n_blocks - 1)) AS block",
    )
    tiled_items = items.join(lane_counts, "region").selectExpr(
        *items.columns, "explode(sequence(0L, n_lanes - 1)) AS lane"
    )
    tiled_exclusions = exclusion_lists.join(lane_counts, "region").selectExpr(
        *exclusion_lists.columns, lane_expr
    )

    def match_tile(queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        block_items = tile_data.filter(tile_data["item_id"].is_valid())
        if not len(queries) or not len(block_items):
            return pa.table({})
        block = _index_block(block_items, search.rank)
        exclusions = tile_data["barred"].take(
            pc.index_in(queries["query_id"], tile_data["query_id"].combine_chunks())
        )
        batches = (
            queries.append_column("barred", exclusions).combine_chunks().to_batches()
        )
        return pa.Table.from_batches(
            [_match_block(batch, block, search) for batch in batches]
        )

    tile_keys = ("region", "block", "lane")
    tile_data = tiled_items.unionByName(tiled_exclusions, allowMissingColumns=True)
    return (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tile_data.groupBy(*tile_keys))
        .applyInArrow(match_tile, _MATCHES)
    )
