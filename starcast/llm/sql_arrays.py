"""Helpers for building Spark SQL expressions over array columns."""


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` so each binding is evaluated once, in order. Spark would otherwise recompute it in every lambda."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine: str) -> str:
    """Build an O(n log n) inclusive scan of non-negative integers from a ``combine`` template such as ``"{} + {}"``."""
    lagged_expr = "coalesce(get(totals, place - shiftleft(1, step)), 0)"
    step_expr = (
        f"transform(totals, (total, place) -> {combine.format('total', lagged_expr)})"
    )
    return let(
        f"aggregate(sequence(0, int(log2(size(terms) + 1))), terms, (totals, step) -> {step_expr})",
        terms=values,
    )
