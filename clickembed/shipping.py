"""Cached serialisation of functions that are sent to executors repeatedly."""

from collections.abc import Callable
from functools import cache

from pyspark import cloudpickle


@cache
def pickled_once(func: Callable) -> Callable:
    """Wrap ``func`` so it is pickled only once. Code is pickled by value, which would slow short iterative steps."""
    pickled_func = cloudpickle.dumps(func)
    return lambda *args, **kwargs: cloudpickle.loads(pickled_func)(*args, **kwargs)
