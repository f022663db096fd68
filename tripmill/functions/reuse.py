"""Memoization for large column expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the expressions returned by `build` per SparkContext.

    Building an expression costs one JVM call per node. The parsing and enrichment expressions have
    thousands of nodes, and a backfill or stream would otherwise rebuild them for every month or batch.
    """
    cached_build = lru_cache(lambda context, *args, **kwargs: build(*args, **kwargs))

    @wraps(build)
    def wrapper(*args: Hashable, **kwargs: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
