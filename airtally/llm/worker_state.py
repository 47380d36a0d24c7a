"""State that a Python worker caches across the tasks of one job step.

Spark reuses its workers, so a tokenizer and its word cache are built once rather than per task.
They are released when another step begins, so that they do not add to that step's memory usage.
"""

import gc
from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")


@lru_cache(maxsize=1)
def kept(build: Callable[..., T], *arguments: Hashable) -> T:
    """Return ``build(*arguments)``, caching the most recent result on this worker."""
    return build(*arguments)


@lru_cache(maxsize=1)
def enter_step(step: Hashable) -> None:
    """Release the previous step's memory to the OS. Does nothing if ``step`` is unchanged."""
    kept.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
