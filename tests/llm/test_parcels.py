"""Values and counts round-trip through per-shard packing and unpacking."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapemill.llm import parcels


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 300, 70_000]),
            st.integers(0, 300) | st.integers(0, 2**63 - 1),
        )
    )
)
def test_values_and_counts_round_trip_in_shard_order(pairs):
    shards, values = np.array(pairs, np.int64).reshape(-1, 2).T
    order, used_shards, bounds = parcels.route_to_shards(shards)
    expected = [value for _, value in sorted(pairs, key=lambda pair: pair[0])]
    unpacked, actual_bounds = parcels.unpack_values(
        pa.chunked_array([parcels.pack_values(values[order], bounds)]), np.int64
    )
    assert (unpacked.tolist(), actual_bounds.tolist()) == (expected, bounds.tolist())
    assert (
        parcels.unpack_counts(
            pa.chunked_array([parcels.pack_counts(values[order], bounds)])
        ).tolist()
        == expected
    )
    assert np.repeat(used_shards, np.diff(bounds)).tolist() == sorted(shards)
