"""A memory-bounded cache for reusing results across the batches of a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cartcast.llm.ragged import RaggedArray

# Frequent keys tend to appear early, so a full cache stops adding entries instead of evicting.
_MAX_ENTRIES, _MAX_KEY_BYTES = 80_000, 128


class ArrayCache:
    """A cache that maps byte keys to numeric arrays of a single dtype."""

    def __init__(self, dtype: type):
        self._dtype = dtype
        self._known: dict[bytes, bytes] = {}

    def rows(
        self, keys: pa.Array, compute_fn: Callable[[np.ndarray], RaggedArray]
    ) -> RaggedArray:
        """Look up the distinct ``keys``, calling ``compute_fn`` on the indices of cache misses."""
        keys = keys.to_numpy(zero_copy_only=False)
        values = np.fromiter(map(self._known.get, keys), object, len(keys))
        misses = np.flatnonzero(np.equal(values, None))
        if len(misses):
            values[misses] = (
                compute_fn(misses).to_binary().to_numpy(zero_copy_only=False)
            )
            misses = misses[: _MAX_ENTRIES - len(self._known)]
            entries = zip(keys[misses], values[misses])
            self._known.update(
                entry for entry in entries if len(entry[0]) <= _MAX_KEY_BYTES
            )
        return RaggedArray.of_bytes(pa.array(values, pa.binary()), self._dtype)
