"""Common table expressions (CTEs) and SQL fragments shared by several queries."""

_IS_COMPLETE = "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"

TRAIN = f"train AS (SELECT * FROM train_ratings WHERE {_IS_COMPLETE})"

TEST = f"test AS (SELECT * FROM test_ratings WHERE {_IS_COMPLETE})"

SIDES = """sides AS (
    SELECT 'user' AS side, user_id AS id, * FROM train
    UNION ALL
    SELECT 'item', item_id, * FROM train)"""

CELLS = """cells AS (
    SELECT user_id, item_id, arg_max(rating, line_no) AS rating, max(line_no) AS line_no, count(*) AS n_rows
    FROM train GROUP BY user_id, item_id)"""

MEANS = """user_means AS (SELECT user_id, avg(rating::DOUBLE) AS user_mean FROM train GROUP BY user_id),
item_means AS (SELECT item_id, avg(rating::DOUBLE) AS item_mean FROM train GROUP BY item_id)"""

JOIN_MEANS = "LEFT JOIN user_means USING (user_id) LEFT JOIN item_means USING (item_id)"

FALLBACK = "coalesce(user_mean, item_mean, 2.5)"

FALLBACK_SOURCE = """CASE WHEN user_mean IS NOT NULL THEN 'user_mean'
    WHEN item_mean IS NOT NULL THEN 'item_mean' ELSE 'default' END"""

BAND_COUNTS = """count(*) FILTER (abs_error < 1) AS band_1,
    count(*) FILTER (abs_error >= 1 AND abs_error < 2) AS band_2,
    count(*) FILTER (abs_error >= 2 AND abs_error < 3) AS band_3,
    count(*) FILTER (abs_error >= 3 AND abs_error < 4) AS band_4,
    count(*) FILTER (abs_error > 4) AS band_5,
    count(*) FILTER (abs_error = 4) AS n_unbanded"""

LOGGED_PREDICTIONS = f"""{TEST},
models AS (SELECT DISTINCT model_name FROM prediction_log),
predictions AS (
    SELECT model_name, user_id, item_id, arg_max(prediction, log_id) AS prediction
    FROM prediction_log WHERE isfinite(prediction) GROUP BY ALL),
scored AS (
    SELECT *, abs(rating - prediction) AS abs_error FROM test JOIN predictions USING (user_id, item_id))"""

_IS_VALID_VECTOR = (
    "len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10"
)

VECTORS = f"""user_vectors AS (SELECT user_id, features::DOUBLE[] AS u FROM user_factors WHERE {_IS_VALID_VECTOR}),
item_vectors AS (SELECT item_id, features::DOUBLE[] AS v FROM item_factors WHERE {_IS_VALID_VECTOR})"""

JOIN_VECTORS = (
    "LEFT JOIN user_vectors USING (user_id) LEFT JOIN item_vectors USING (item_id)"
)

EVENTS = """usable_events AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
      AND (kind = 'delete' OR kind = 'rate' AND rating IS NOT NULL)),
new_ratings AS (SELECT * FROM usable_events WHERE kind = 'rate'),
deciding AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS n_events FROM usable_events
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, event_id DESC) = 1)"""


def dot_product_sql(left: str, right: str) -> str:
    """Build a SQL expression for the dot product of two 10-element lists."""
    return "(" + " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(1, 11)) + ")"


def parsed_lines_sql(files_table: str) -> str:
    """Build the ``parsed`` CTE: one row per CSV data line, with its ``file_id``, fields and ``status``."""
    return rf"""data_lines AS (
    SELECT file_id, unnest([l FOR l IN regexp_split_to_array(csv_text, '\r?\n') IF trim(l, ' ') != ''][2:]) AS line
    FROM {files_table}),
split_lines AS (
    SELECT file_id,
           [nullif(CASE WHEN regexp_full_match(f, '("[^"]*")+') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
    FROM data_lines),
parsed AS (
    SELECT file_id, fields[1] AS user_id, fields[2] AS item_id,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]{{1,9}}') THEN fields[3]::INT END AS rating,
           CASE WHEN user_id IS NULL THEN 'missing_user' WHEN item_id IS NULL THEN 'missing_item'
                WHEN fields[3] IS NULL THEN 'missing_rating' WHEN rating IS NULL THEN 'bad_rating'
                ELSE 'ok' END AS status
    FROM split_lines)"""


def correlations_sql(ratings_table: str, cte_name: str = "correlations") -> str:
    """Build a CTE with ``n`` and ``pearson`` for every ordered item pair with a co-rater, including self-pairs."""
    return f"""{cte_name} AS MATERIALIZED (
    SELECT item_id, neighbor_id, n,
           sign(cov) * sqrt((cov * cov)::DOUBLE / nullif(var_x * var_y, 0)::DOUBLE) AS pearson
    FROM (SELECT item_id, neighbor_id, count(*) AS n,
                 count(*) * sum(x * y) - sum(x) * sum(y) AS cov,
                 count(*) * sum(x * x) - sum(x) * sum(x) AS var_x,
                 count(*) * sum(y * y) - sum(y) * sum(y) AS var_y
          FROM (SELECT a.item_id, b.item_id AS neighbor_id, a.rating::BIGINT AS x, b.rating::BIGINT AS y
                FROM {ratings_table} a JOIN {ratings_table} b USING (user_id))
          GROUP BY item_id, neighbor_id))"""


CORRELATIONS = f"{TRAIN}, {CELLS}, {correlations_sql('cells')}"

NEIGHBORS = f"""{CORRELATIONS}, {TEST}, {MEANS},
neighbors AS MATERIALIZED (
    SELECT t.user_id, t.item_id, c.item_id AS neighbor_id, c.rating AS neighbor_rating, c.n_rows,
           coalesce(p.n, 0) AS n, p.pearson
    FROM (SELECT DISTINCT user_id, item_id FROM test SEMI JOIN train USING (item_id)) t
    JOIN cells c USING (user_id)
    LEFT JOIN correlations p ON p.item_id = t.item_id AND p.neighbor_id = c.item_id)"""

TOP_NEIGHBORS = f"""{CORRELATIONS},
top_neighbors AS (
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY round(pearson, 9) DESC, neighbor_id)::INT AS place,
           neighbor_id, n, pearson
    FROM correlations WHERE item_id != neighbor_id AND n >= 5 AND round(pearson, 9) > 0
    QUALIFY place <= 20)"""
