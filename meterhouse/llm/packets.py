"""Shuffle large numbers of small records as one compressed table per destination address.

The overhead of a Spark row exceeds the size of a bigram. Packing the bigrams that a task sends to
one group into a single Parquet payload makes the shuffle several times smaller and faster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from meterhouse.llm.arrays import bounded_slices, stable_argsort, run_offsets

PACKET_SCHEMA = "address int, sender int, payload binary"
FAN_OUT = 256

_PACKED_BYTES_PER_BATCH = 1 << 20


def _parquet_leaf_path(field: pa.Field) -> str:
    return f"{field.name}.list.element" if pa.types.is_list(field.type) else field.name


def pack(columns) -> bytes:
    """Serialize a table or dict of numeric or numeric-list columns to Parquet bytes."""
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        column_encoding={
            _parquet_leaf_path(field): "BYTE_STREAM_SPLIT" for field in table.schema
        },
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def unpack(payload: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)


def packet_table(sender: int, addresses, payloads: list[bytes]) -> pa.Table:
    return pa.table(
        {
            "address": pa.array(addresses, pa.int32()),
            "sender": pa.array([sender] * len(payloads), pa.int32()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def send(sender: int, addresses: np.ndarray, columns) -> pa.Table:
    """Build one packet per address, preserving record order within each packet."""
    records = pa.table(columns)
    if np.any(addresses[1:] < addresses[:-1]):
        sort_indices = stable_argsort(addresses)
        records, addresses = records.take(sort_indices), addresses[sort_indices]
    offsets = run_offsets(addresses)
    payloads = [pack(records[start:stop]) for start, stop in pairwise(offsets)]
    return packet_table(sender, addresses[offsets[:-1]], payloads)


def receive(packets: pa.Table) -> pa.Table:
    """Unpack one or more packets into a single table, ordered by an added `sender` column."""
    packets = packets.sort_by("sender")
    tables = [unpack(payload) for payload in packets["payload"]]
    senders = np.repeat(packets["sender"].to_numpy(), [len(table) for table in tables])
    return pa.concat_tables(tables).append_column("sender", pa.array(senders))


def receive_in_batches(packets: pa.Table) -> Iterator[pa.Table]:
    """Call `receive` on small batches of packets to limit the decompressed data in memory."""
    sizes = pc.binary_length(packets["payload"]).to_numpy()
    return (
        receive(packets[batch])
        for batch in bounded_slices(sizes, _PACKED_BYTES_PER_BATCH)
    )


def receive_replies(packets: pa.Table, addresses: np.ndarray) -> pa.Table:
    """Return one reply per record sent to `addresses`, in the original record order."""
    inverse_indices = np.empty(len(addresses), np.int64)
    inverse_indices[stable_argsort(addresses)] = np.arange(len(addresses))
    return receive(packets).take(inverse_indices)


@dataclass(frozen=True)
class Route:
    """A one-way, multi-stage shuffle that keeps packets large for any number of addresses.

    Writing directly to a million addresses would leave one record per packet. Instead, each task
    writes to at most `fan_out` address ranges, and each later shuffle subdivides those ranges.
    """

    addresses: int
    fan_out: int = FAN_OUT

    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * self.fan_out < self.addresses:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    @staticmethod
    def _towards(addresses: np.ndarray, records: pa.Table, span: int) -> pa.Table:
        if span > 1:
            records = records.append_column("bound_for", pa.array(addresses))
        return send(0, addresses // span, records)

    def _forward(
        self, span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = receive(pa.table(batch))
            addresses = records["bound_for"].to_numpy()
            records = records.drop_columns(["bound_for", "sender"])
            yield from self._towards(addresses, records, span).to_batches()

    def post(self, addresses: np.ndarray, columns) -> pa.Table:
        """Pack records for the first shuffle stage. Call this from within a task."""
        return self._towards(addresses, pa.table(columns), self._spans()[0])

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Shuffle and repack the packets from `post` until each is keyed by its final address."""
        for span in self._spans()[1:]:
            shuffled = packets.hint("rebalance", "address").sortWithinPartitions(
                "address"
            )
            packets = shuffled.mapInArrow(partial(self._forward, span), PACKET_SCHEMA)
        return packets


def matrices_to_columns(**matrices: np.ndarray) -> dict[str, np.ndarray]:
    """Convert each matrix row to a numbered column. `columns_to_matrix` is the inverse."""
    return {
        f"{name}:{idx}": row
        for name, matrix in matrices.items()
        for idx, row in enumerate(matrix)
    }


def columns_to_matrix(records: pa.Table, name: str) -> np.ndarray:
    columns = [
        column for column in records.column_names if column.startswith(f"{name}:")
    ]
    return np.stack([records[column].to_numpy() for column in columns])
