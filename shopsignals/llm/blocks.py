"""Partition a corpus into evenly sized blocks and run corpus-wide lookups of each block's fingerprints.

Text yields a fingerprint every few bytes, too many to shuffle as rows. Instead, each block packs its distinct
fingerprints into one *request* message (a single row) per bucket, and each bucket returns its *responses* in the
same order. A fingerprint is therefore sent to its bucket once per block, however many documents contain it.

There are as many buckets as blocks, so in a large corpus each message would be nearly empty. In that case, blocks
and buckets are grouped into *bands* of size sqrt(block count), and messages are repacked in transit by one relay
per pair of bands. A relay handles as many fingerprints as a block, and the responses are unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from shopsignals.llm.arrays import run_start_mask, pack_binary, unpack_binary

BLOCK_BYTES = 4 << 20
# Up to this many blocks, messages are large enough that relaying is not worth its two extra shuffles.
DIRECT_BLOCKS = 1 << 15

# Per-row size overhead, so that rows with empty text also count towards the block size.
_ROW_OVERHEAD_BYTES = 64
_BLOCK_ID_SHIFT = np.uint64(32)

RequestFn = Callable[[pa.Table], tuple[np.ndarray, dict[str, np.ndarray]]]
ResolveFn = Callable[..., np.ndarray]


@dataclass(frozen=True)
class DocumentBlocks:
    """Rows of ``block``, ``doc_id`` and binary ``text``, hash-partitioned into ``count`` blocks.

    Callbacks receive each block as a table sorted by id and text, with an extra ``row`` column holding
    a corpus-wide unique row id. A retried task therefore sees exactly the same input as the first attempt.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        block_bytes: int = BLOCK_BYTES,
    ) -> DocumentBlocks:
        text = coalesce(col(text_column).cast("binary"), lit(b""))
        rows = docs.select(
            col(id_column).cast("long").alias("doc_id"), text.alias("text")
        )
        total_bytes = (
            rows.agg(
                F.sum(octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
            ).first()[0]
            or 0
        )
        num_blocks = total_bytes // block_bytes + 1
        return cls(
            rows.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))),
            num_blocks,
        )

    def apply_with(
        self,
        other: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``other`` on ``block`` and apply ``function`` to each pair of groups."""
        blocks_df = self.rows.toDF(*self.rows.columns)
        cogrouped = blocks_df.groupBy("block").cogroup(
            other.toDF(*other.columns).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, rows: function(_numbered(block), rows), schema
        )

    def look_up(
        self,
        request_fn: RequestFn,
        field_dtypes: dict[str, type],
        resolve_fn: ResolveFn,
    ) -> DataFrame:
        """Return the responses to every block's requests, for use with ``apply_with`` and ``decode_responses``.

        ``request_fn`` returns a block's sorted, distinct fingerprints and an array per field in ``field_dtypes``.
        ``resolve_fn`` receives a bucket's field arrays and each entry's source ``block``, sorted by fingerprint,
        plus each fingerprint's start offset in ``starts``; it returns one response per fingerprint. About one
        fingerprint in several thousand collides with another, so responses are only hints, not proof of equality.
        """
        num_buckets = self.count
        is_relayed = self.count > DIRECT_BLOCKS
        band_size = math.isqrt(num_buckets) if is_relayed else 1
        routing_dtypes = {"places": np.uint16} if is_relayed else {}
        payload_dtypes = {"keys": np.uint32, **field_dtypes, **routing_dtypes}

        def build_requests(block: pa.Table) -> pa.Table:
            fingerprints, values = request_fn(_numbered(block))
            band_ids, band_offsets = np.divmod(
                (
                    (fingerprints >> _BLOCK_ID_SHIFT) * np.uint64(num_buckets)
                    >> _BLOCK_ID_SHIFT
                ).astype(np.int64),
                band_size,
            )
            values = {"keys": fingerprints, "places": band_offsets, **values}
            entries = {
                name: values[name].astype(dtype)
                for name, dtype in payload_dtypes.items()
            }
            return _build_messages(
                ("block", block["block"][0].as_py()), ("bucket", band_ids), entries
            )

        def resolve_requests(requests: pa.Table) -> pa.Table:
            keys, offsets = unpack_binary(requests["keys"], np.uint32)
            indexed_keys = np.sort(
                keys.astype(np.uint64) << _BLOCK_ID_SHIFT
                | np.arange(len(keys), dtype=np.uint64)
            )
            order = indexed_keys.astype(np.uint32)
            is_run_start = run_start_mask(indexed_keys >> _BLOCK_ID_SHIFT)
            values = {
                name: unpack_binary(requests[name], dtype)[0][order]
                for name, dtype in (field_dtypes | routing_dtypes).items()
            }
            sender_ids = np.repeat(
                requests["block"].to_numpy() * band_size, np.diff(offsets)
            )[order] + values.pop("places", 0)
            resolved = resolve_fn(
                starts=np.flatnonzero(is_run_start), block=sender_ids, **values
            )
            responses = np.empty(len(keys), resolved.dtype)
            responses[order] = resolved[np.cumsum(is_run_start) - 1]
            return requests.select(["block", "bucket", *routing_dtypes]).append_column(
                "answers", pack_binary(responses, offsets)
            )

        requests_df = self.rows.groupBy("block").applyInArrow(
            build_requests, _message_schema(*payload_dtypes)
        )
        if is_relayed:
            requests_df = _relay_messages(requests_df, "block", "bucket", band_size)
        responses_df = requests_df.groupBy("bucket").applyInArrow(
            resolve_requests, _message_schema(*routing_dtypes, "answers")
        )
        return (
            _relay_messages(responses_df, "bucket", "block", band_size).drop("places")
            if is_relayed
            else responses_df
        )


def decode_responses(responses: pa.Table, dtype: type) -> np.ndarray:
    """Return a block's responses in the order of the fingerprints it requested."""
    return unpack_binary(responses.sort_by("bucket")["answers"], dtype)[0]


def get_block_id(row: Column) -> Column:
    return shiftright(row, 32)


def get_index_in_block(row_ids: np.ndarray) -> np.ndarray:
    return row_ids & 0xFFFFFFFF


def _message_schema(*payload_columns: str) -> str:
    return ", ".join(
        ["block long, bucket long", *(f"{name} binary" for name in payload_columns)]
    )


def _build_messages(
    sender: tuple[str, int],
    receivers: tuple[str, np.ndarray],
    entries: dict[str, np.ndarray],
) -> pa.Table:
    """Pack entries, presorted by receiver, into one row per receiver. Both addresses are (column name, id(s)) pairs."""
    (sender_column, sender_id), (receiver_column, receiver_ids) = sender, receivers
    starts = np.flatnonzero(run_start_mask(receiver_ids))
    payload = {
        name: pack_binary(values, np.append(starts, len(receiver_ids)))
        for name, values in entries.items()
    }
    return pa.table(
        {
            sender_column: np.full(len(starts), sender_id),
            receiver_column: receiver_ids[starts],
            **payload,
        }
    )


def _relay_messages(
    messages_df: DataFrame, sender_column: str, receiver_column: str, band_size: int
) -> DataFrame:
    """Repack messages from one sender to a band of receivers into messages from a band of senders to one receiver.

    ``places`` holds the offset within the band of each entry's receiver (input) or sender (output).
    Output entries are ordered by sender.
    """
    payload_columns = [
        name
        for name in messages_df.columns
        if name not in (sender_column, receiver_column, "places")
    ]

    def repack(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by(sender_column)
        receiver_offsets, message_offsets = unpack_binary(messages["places"], np.uint16)
        order = np.argsort(receiver_offsets, kind="stable")
        sender_bands, sender_offsets = np.divmod(
            messages[sender_column].to_numpy(), band_size
        )
        entries = {
            "places": np.repeat(
                sender_offsets.astype(np.uint16), np.diff(message_offsets)
            )[order]
        }
        for name in payload_columns:
            packed = unpack_binary(messages[name])[0]
            entries[name] = packed.view(f"u{len(packed) // len(receiver_offsets)}")[
                order
            ]
        receiver_ids = messages[receiver_column][
            0
        ].as_py() * band_size + receiver_offsets[order].astype(np.int64)
        return _build_messages(
            (sender_column, sender_bands[0]), (receiver_column, receiver_ids), entries
        )

    banded_df = messages_df.withColumn("band", floor(col(sender_column) / band_size))
    return banded_df.groupBy("band", receiver_column).applyInArrow(
        repack, messages_df.schema
    )


def _numbered(block: pa.Table) -> pa.Table:
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_block.append_column(
        "row",
        pa.array(sorted_block["block"].to_numpy() << 32 | np.arange(len(sorted_block))),
    )
