"""Serialization of Arrow record batches to compressed binary values, avoiding per-row overhead in Spark."""

import pyarrow as pa

from carelake.runtime import register_pickle_by_value


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a record batch produced by `serialize_batch`."""
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


register_pickle_by_value(__name__)
