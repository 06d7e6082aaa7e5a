"""The index of stored documents against a plain dictionary."""

from __future__ import annotations

import numpy as np
import pytest

from finmart.llm.token_output import build_index, find_in_index


@pytest.mark.parametrize("count", [0, 1, 2, 31, 32, 33, 1000, 200_000])
def test_every_key_is_found_and_no_other(count):
    rng = np.random.default_rng(count)
    keys = np.unique(np.concatenate([rng.integers(-(2**63), 2**63 - 1, count), np.arange(-5, 5)]))[: count or 0]
    levels, slots, fingerprints = (x.tobytes() for x in build_index(keys))
    others = np.setdiff1d(rng.integers(-(2**63), 2**63 - 1, 1000), keys)
    order = rng.permutation(len(keys))
    assert (find_in_index(levels, slots, fingerprints, keys[order]) == order).all()
    assert (find_in_index(levels, slots, fingerprints, others) == -1).all()
    # No slot is left over or used twice.
    assert (np.sort(np.frombuffer(slots, "<u4")) == np.arange(len(keys))).all()
