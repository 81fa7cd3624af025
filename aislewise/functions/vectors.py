"""Expressions over dense vectors held as arrays of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.scores import is_finite

# A written-out sum runs in generated code, but beyond this length the JVM no longer compiles that code.
_MAX_UNROLLED_TERMS = 24


def is_valid_vector(vector: Column, rank: int) -> Column:
    """True for a vector of exactly ``rank`` finite numbers."""
    return (F.size(vector) == rank) & F.forall(vector, is_finite)


def dot(left: str, right: str, rank: int) -> Column:
    """Dot product of two columns of vectors with ``rank`` components."""
    if rank <= _MAX_UNROLLED_TERMS:
        return F.expr(
            " + ".join(
                f"get({left}, {index}) * get({right}, {index})" for index in range(rank)
            )
        )
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def is_nonzero(vector: Column) -> Column:
    """True unless every component is zero."""
    return F.exists(vector, lambda component: component != 0)


def l2_normalise(vector: Column) -> Column:
    """The vector scaled to length 1. It is first scaled by its largest component, so no square overflows."""
    scaled = _divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return _divide(
        scaled, F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x))
    )


def _divide(vector: Column, divisor: Column) -> Column:
    # Inside a lambda the divisor would be evaluated again for every component.
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, d: F.try_divide(x, d)
    )
