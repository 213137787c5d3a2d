"""Cache large column expressions, since every step of building one requires a JVM call."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder, keyed on its arguments and the active SparkContext."""
    cached_build = lru_cache(lambda spark_context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
