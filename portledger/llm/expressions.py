"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once no matter how often it is referenced.

    A named column does not guarantee this: the optimizer may inline its definition into a filter
    or a lambda, where an array would be recomputed for each of its elements.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
