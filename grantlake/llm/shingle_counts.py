"""Aggregate counts of 64-bit hashes across groups and return the global totals to each group.

One row per hash would shuffle many times the corpus size. Instead, each group packs its distinct
hashes and counts into requests to range-partitioned shards. A shard sums the counts and responds
with the totals in request order. Each hash is sent once per group, however frequent it is.

There are about as many shards as groups, which bounds the shard size. With millions of both,
requests would degrade to one hash each, so a requester contacts at most ``FAN_OUT`` shards. These
partially aggregate the counts and forward them to shards with narrower key ranges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# With 4 MB of text per group, this gives at least about 20 hashes per request. One stage handles
# 128 GB of text, and two handle 4 PB.
FAN_OUT = 1 << 15

REQUEST_SCHEMA = pa.schema(
    {
        "asker": pa.int64(),
        "shard": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"asker": pa.int64(), "shard": pa.int64(), "totals": pa.binary()}
)

# A key is a hash prefix: enough bits to select a shard, plus this many. Shards have a fixed size,
# so the collision rate stays at about one in a million until keys reach the 64-bit limit.
_BITS_IN_SHARD = 40


@dataclass(frozen=True)
class ShuffleStage:
    """One shuffle stage, in which requesters split their ``span`` of keys into ``fan`` partitions.

    Requester and shard IDs are base-``fan`` numbers. Each stage replaces one digit of the requester
    ID with the partition index, so a key's final shard is independent of the requester.
    """

    span: int
    fan: int
    later_hops: int

    @classmethod
    def first(cls, num_groups: int, fan_out: int = FAN_OUT) -> ShuffleStage:
        """Return the first stage of the shortest plan covering group IDs below ``num_groups``."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        num_stages = 1
        while fan_out**num_stages < num_groups:
            num_stages += 1
        stage_fan_out = max(math.ceil(num_groups ** (1 / num_stages)), 2)
        key_bits = min(int(math.log2(stage_fan_out**num_stages)) + _BITS_IN_SHARD, 64)
        return cls(1 << key_bits, stage_fan_out, num_stages - 1)

    def ask(self, group_id: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build a group's ``REQUEST_SCHEMA`` rows. ``hashes`` must be in ascending order."""
        return self._split(
            group_id, hashes // np.uint64((1 << 64) // self.span), counts
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one response per request. Decode one ``asker``'s rows with ``unpack_totals``."""
        requests_by_shard = requests.groupBy("shard")
        schema = from_arrow_schema(_RESPONSE_SCHEMA)
        if not self.later_hops:
            return requests_by_shard.applyInArrow(
                lambda shard_requests: self._reply(shard_requests), schema
            )
        next_stage = ShuffleStage(self._part, self.fan, self.later_hops - 1)

        def forward_requests(shard_requests: pa.Table) -> pa.Table:
            keys, counts, _ = self._add_up(shard_requests)
            return next_stage._split(shard_requests["shard"][0].as_py(), keys, counts)

        responses = next_stage.answers(
            requests_by_shard.applyInArrow(
                forward_requests, from_arrow_schema(REQUEST_SCHEMA)
            )
        )
        cogrouped = requests_by_shard.cogroup(responses.groupBy("asker"))
        return cogrouped.applyInArrow(
            lambda shard_requests, shard_responses: self._reply(
                shard_requests, unpack_totals(shard_responses)
            ),
            schema,
        )

    @property
    def _part(self) -> int:
        """The size of each shard's key range in this stage."""
        return (self.span - 1) // self.fan + 1

    @property
    def _key_bytes(self) -> int:
        return math.ceil((self._part - 1).bit_length() / 8)

    def _split(
        self, requester_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build per-shard requests. Like the derived weights, counts are floats to avoid overflow."""
        partitions, keys = np.divmod(keys, np.uint64(self._part))
        starts = np.flatnonzero(np.diff(partitions.view(np.int64), prepend=-1))
        place_value = self.fan**self.later_hops
        shards = (
            requester_id
            + (
                partitions[starts].view(np.int64)
                - requester_id // place_value % self.fan
            )
            * place_value
        )
        encoded_keys = (
            keys.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : self._key_bytes]
            .copy()
        )
        packed = [
            _pack_arrays(encoded_keys, starts),
            _pack_arrays(counts.astype(np.float32), starts),
        ]
        return pa.table(
            [np.full(len(starts), requester_id), shards, *packed], schema=REQUEST_SCHEMA
        )

    def _add_up(
        self, shard_requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct keys, their summed counts, and each requested key's index."""
        encoded_keys = np.concatenate(
            unpack_arrays(shard_requests["keys"], np.uint8)
        ).reshape(-1, self._key_bytes)
        requested_keys = (
            np.pad(encoded_keys, [(0, 0), (0, 8 - self._key_bytes)]).view("<u8").ravel()
        )
        keys, inverse = np.unique(requested_keys, return_inverse=True)
        counts = np.concatenate(unpack_arrays(shard_requests["counts"], np.float32))
        return keys, np.bincount(inverse, counts), inverse

    def _reply(
        self, shard_requests: pa.Table, totals: np.ndarray | None = None
    ) -> pa.Table:
        """Build responses from per-key ``totals``, or from the shard's sums in the final stage."""
        _, sums, inverse = self._add_up(shard_requests)
        totals = sums.astype(np.float32) if totals is None else totals
        sizes = [
            len(counts)
            for counts in unpack_arrays(shard_requests["counts"], np.float32)
        ]
        packed = _pack_arrays(totals[inverse], np.cumsum([0, *sizes[:-1]]))
        return pa.table(
            [shard_requests["asker"], shard_requests["shard"], packed],
            schema=_RESPONSE_SCHEMA,
        )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Unpack one requester's totals, in the order of its hashes."""
    return np.concatenate(
        unpack_arrays(responses.sort_by("shard")["totals"], np.float32)
    )


def unpack_arrays(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """Decode each value of a binary column into a NumPy array."""
    return [np.frombuffer(packed, dtype) for packed in column.to_pylist()]


def _pack_arrays(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, starting a new row at each index in ``starts``."""
    offsets = (np.append(starts, len(values)) * values.strides[0]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)
