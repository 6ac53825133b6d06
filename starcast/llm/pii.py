"""PII detection and redaction, using only built-in Spark functions.

Generators produce candidate spans, boosted trees score each on its format and context, and a calibrated threshold
per PII kind selects the spans to redact. The fitted trees are compiled to SQL, so a corpus is processed in a single
pass with no shuffle and no Python workers.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.boosting import Tree, fit_trees, platt_scaling, sigmoid
from starcast.llm.pii_candidates import FEATURES, KINDS, candidates_sql
from starcast.llm.sql_arrays import let, prefix_scan
from starcast.session import default_num_partitions

# Seeking to a code point is linear in its offset, so text is split into fixed-size pages before redaction.
_PAGE_SIZE = 1024


@dataclass(frozen=True)
class PiiSettings:
    """Training settings for the PII model.

    ``max_candidates`` caps the number of distinct labelled feature rows held in memory, sampled by hash. A quarter of
    the texts is held out for calibration. ``miss_cost`` is the cost of a false negative relative to a false positive.
    """

    max_candidates: int = 50_000
    n_trees: int = 40
    depth: int = 5
    learning_rate: float = 0.4
    miss_cost: float = 2.0


@dataclass(frozen=True)
class PiiModel:
    """A fitted PII classifier. A span's calibrated log odds are ``slope * sum(tree outputs) + intercept``."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``pii`` column with the spans detected in each full ``text``.

        Each span has ``start``, ``end``, ``kind``, ``certain`` and ``probability``. Offsets are in code points, end
        exclusive. Spans that pass format validation are ``certain`` and always kept. Other spans are kept if they meet
        the threshold for their kind and are not contained in another span. A null or empty text has no spans. Rows
        are processed independently, and an existing ``pii`` column is overwritten.
        """
        return docs.withColumn("pii", F.expr(self._spans("string(text)")))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace the spans detected by ``find`` with placeholders such as ``[EMAIL]``. Overlapping spans share one.

        All rows and other columns are preserved. Texts without spans, including nulls, are unchanged.
        """

        def substring_sql(start: str, end: str) -> str:
            page_text = f"array_join(transform(sequence({start} DIV {_PAGE_SIZE}, {end} DIV {_PAGE_SIZE}), p -> get(pages, p)), '')"
            return (
                f"substring({page_text}, {start} % {_PAGE_SIZE} + 1, {end} - {start})"
            )

        segment = f"if(span.start < done, '', concat({substring_sql('done', 'span.start')}, '[', upper(span.kind), ']'))"
        segments = f"transform(spans, (span, i) -> {let(segment, done='coalesce(get(reach, i - 1), 0)')})"
        redacted = let(
            f"concat(array_join({segments}, ''), {substring_sql('array_max(reach)', 'length(text)')})",
            reach=prefix_scan("spans.end", "greatest({}, {})"),
            pages=f"regexp_extract_all(text, '(?s).{{1,{_PAGE_SIZE}}}+', 0)",
        )
        output_text = let(
            f"if(size(spans) = 0, text, {redacted})", spans=self._spans("string(text)")
        )
        return docs.withColumn("text", F.expr(output_text))

    def _spans(self, text: str) -> str:
        margin = " + ".join(tree.sql("features") for tree in self.trees)
        probability = let(
            f"1 / (1 + exp(-({self.slope}D * ({margin}) + {self.intercept}D)))",
            features="c.features",
        )
        span = (
            f"struct(c.start, c.end, c.kind, c.certain, {probability} AS probability)"
        )
        scored = f"transform({candidates_sql(text)}, c -> {span})"
        threshold_cases = " ".join(
            f"WHEN '{kind}' THEN {value}D" for kind, value in self.thresholds.items()
        )
        accepted = f"filter({scored}, s -> s.certain OR s.probability >= CASE s.kind {threshold_cases} END)"
        with_sort_keys = f"transform({accepted}, s -> struct(s.start, -s.end, NOT s.certain, -s.probability, s AS span))"
        return let(
            "filter(ordered, (s, i) -> s.certain OR s.end > coalesce(get(reached, i - 1), 0))",
            ordered=f"coalesce(sort_array({with_sort_keys}).span, array())",
            reached=prefix_scan("ordered.end", "greatest({}, {})"),
        )


def fit_pii_model(
    annotated_df: DataFrame, settings: PiiSettings = PiiSettings()
) -> PiiModel:
    """Fit a model on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``); null means no spans.

    A candidate is labelled positive if its intersection over union (IoU) with a ground-truth span of the same kind
    is at least 0.8.
    """
    iou = "(least(s.end, c.end) - greatest(s.start, c.start)) / (greatest(s.end, c.end) - least(s.start, c.start))"
    repartitioned = annotated_df.select("text", "spans").repartition(
        default_num_partitions(annotated_df.sparkSession), "text"
    )
    labelled = repartitioned.selectExpr(
        "*", f"explode({candidates_sql('text')}) AS c"
    ).selectExpr(
        "c.features",
        f"int(exists(spans, s -> s.kind = c.kind AND {iou} >= 0.8) <=> true) AS label",
        "int(pmod(xxhash64(text), 4) = 0) AS held_out",
        f"array_position(array{KINDS}, c.kind) - 1 AS kind",
    )
    row_counts = labelled.groupBy(labelled.columns).count()
    rows = (
        row_counts.orderBy(F.xxhash64(*labelled.columns))
        .limit(settings.max_candidates)
        .collect()
    )
    features = np.array([row.features for row in rows], np.int64).reshape(
        -1, len(FEATURES)
    )
    labels, held_out, kinds, weights = (
        np.array([row[1:] for row in rows], np.int64).reshape(-1, 4).T
    )

    is_train = held_out == 0
    is_holdout = held_out == 1
    trees = fit_trees(
        features[is_train],
        labels[is_train],
        weights[is_train],
        settings.n_trees,
        settings.depth,
        settings.learning_rate,
    )
    margins = sum(tree.predict(features) for tree in trees)
    slope, intercept = platt_scaling(
        margins[is_holdout], labels[is_holdout], weights[is_holdout]
    )
    probabilities = sigmoid(slope * margins + intercept)
    costs = weights * np.where(labels, settings.miss_cost, 1.0)
    thresholds = {
        kind: _select_min_cost_threshold(
            probabilities,
            labels,
            costs * (is_holdout & (kinds == kind_id)),
            settings.miss_cost,
        )
        for kind_id, kind in enumerate(KINDS)
    }
    return PiiModel(trees, slope, intercept, thresholds)


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, costs: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest error cost, breaking ties towards the optimum under perfect calibration.

    With no positive examples there is no evidence for redacting, so an unreachable threshold is returned.
    """
    if not costs[labels == 1].any():
        return 2.0
    thresholds = sorted(
        np.arange(1, 100) / 100,
        key=lambda threshold: abs(threshold - 1 / (1 + miss_cost)),
    )
    return float(
        min(
            thresholds,
            key=lambda threshold: costs[(probabilities >= threshold) != labels].sum(),
        )
    )
