"""Test that parcels (packed record batches) route each record to its hash bucket and stay large at any bucket count."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from cohortree.llm import parcels
from cohortree.llm.arrays import mix64

POSTED = pa.schema([*parcels.FIELDS, ("note", pa.string())])


def records_with_buckets(packed):
    """Unpack the parcels into sorted (bucket, *record) tuples."""
    unpacked = (
        parcels.unpack(packed["parcel"][i : i + 1], 2).T.tolist()
        for i in range(len(packed["parcel"]))
    )
    return sorted(
        (bucket, *record)
        for bucket, bucket_records in zip(packed["bucket"].to_pylist(), unpacked)
        for record in bucket_records
    )


@pytest.mark.parametrize(
    "buckets, shuffles", [(1, 1), (8192, 1), (8193, 2), (25 << 20, 2), (2**31 - 1, 3)]
)
def test_route_limits_fan_out_per_shuffle(buckets, shuffles):
    route = parcels.plan_route(buckets)
    assert len(route) == shuffles and route[-1] == buckets
    assert all(
        output_buckets / input_buckets <= 8192
        for input_buckets, output_buckets in pairwise([1, *route])
    )


def test_int64_boundary_values_round_trip():
    values = np.array([-(2**63), 2**63 - 1, 0, -1, -(2**63)])
    packed = parcels.pack(1, values, values[::-1])
    assert parcels.unpack(packed["parcel"], 2).tolist() == [
        values.tolist(),
        values[::-1].tolist(),
    ]


def test_multi_stage_shuffle_matches_direct_partitioning(spark):
    route, values = [3, 17, 200], np.arange(5000)
    hashes = mix64(values % 4000)
    batches = [
        parcels.pad_to_schema(
            parcels.pack(route[0], hashes[part::5], values[part::5]), POSTED
        )
        for part in range(5)
    ]
    batches.append(
        parcels.pad_to_schema(
            {"bucket": pa.array([199], pa.int32()), "note": pa.array(["beside"])},
            POSTED,
        )
    )
    shuffled = parcels.relay(
        spark.createDataFrame(pa.Table.from_batches(batches)), route, 2
    ).toArrow()
    assert records_with_buckets(shuffled) == records_with_buckets(
        parcels.pack(route[-1], hashes, values)
    )
    assert shuffled.select(["bucket", "note"]).drop_null().to_pylist() == [
        {"bucket": 199, "note": "beside"}
    ]
    assert len(shuffled) < 2 * route[-1]
