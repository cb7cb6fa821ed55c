"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling", 2024. Only documents longer than the context
window are split, into full-window chunks and a remainder. Chunks are then assigned, longest first, to the open
window with the smallest remaining capacity that fits them.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewise.functions.arrays import lengths_to_offsets, concat_ranges
from axlewise.functions.numbers import hash_bucket
from axlewise.llm.blocks import to_list_array, to_struct_array, to_binary_array
from axlewise.llm.frames import (
    BroadcastFunction,
    nest_input_columns,
    apply_in_blocks,
    restore_input_columns,
    store,
    utf8,
)
from axlewise.llm.tokens import Encoder
from axlewise.session import shuffle_partitions

WINDOW = 1024
POOL_PIECES = 8192
ID_TYPE = np.dtype("<u4")


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the tokens into full-window chunks and a remainder.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``token_ids``
    (little-endian uint32) and ``doc_tokens``. Other columns are dropped. A null or empty text yields only
    ``end_id``, and invalid UTF-8 is decoded as replacement characters. Each row is treated as a separate document,
    even if its id is null or duplicated. ``tokenizer_file`` only needs to exist on the machine submitting the job.
    """
    encoder = Encoder(Path(tokenizer_file).read_text("utf-8"))
    encoded = apply_in_blocks(
        BroadcastFunction(
            documents.sparkSession, partial(_encode_and_chunk, encoder, window, end_id)
        ),
        "tokens long, pieces array<binary>",
        utf8(F.make_valid_utf8("text")),
        block_bytes=2 << 20,
    )
    return (
        documents.select("doc_id", encoded.alias("encoded"))
        .select(
            "doc_id",
            "encoded.tokens",
            F.posexplode("encoded.pieces").alias("piece", "token_ids"),
        )
        .select(
            "doc_id",
            (F.col("piece").cast("long") * window).alias("start"),
            (F.length("token_ids") / ID_TYPE.itemsize).cast("long").alias("length"),
            "token_ids",
            F.col("tokens").alias("doc_tokens"),
        )
    )


def pack_pieces(
    chunks: DataFrame, window: int = WINDOW, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each chunk from `chunk_documents` a ``sequence_id`` and an ``offset`` within that sequence.

    Chunks are hashed into pools of about ``pool_pieces`` and each pool is packed independently, so a very large
    document does not cause skew. Spark sorts each pool, and a task holds the open windows of only one pool at a time.
    Ties in length are broken by ``doc_id`` and ``start``. Sequence ids may have gaps. Empty input yields no sequences.
    """
    chunks = store(chunks)
    pools = max(1, ceil(chunks.count() / pool_pieces))
    pool = hash_bucket(pools, F.struct("*")).cast("int")
    sorted_chunks = (
        nest_input_columns(chunks, pool=pool, length=F.col("length"))
        .repartitionById(min(pools, shuffle_partitions(chunks.sparkSession)), "pool")
        .sortWithinPartitions("pool", F.desc("length"), "row.doc_id", "row.start")
    )
    schema = (
        sorted_chunks.select("row")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return restore_input_columns(
        sorted_chunks.mapInArrow(partial(_pack_pools, window, pools), schema),
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    packed: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Build one row per `pack_pieces` sequence, with ``token_ids`` padded to ``window`` and ``pieces`` in order."""
    chunk = F.struct("offset", "length", "doc_id", "start", "token_ids")
    concatenated_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(chunk)).alias("pieces"))
        .select(
            "sequence_id",
            F.call_function(
                "rpad", concatenated_ids, F.lit(window * ID_TYPE.itemsize), padding
            ).alias("token_ids"),
            F.transform("pieces", lambda x: x.dropFields("token_ids")).alias("pieces"),
        )
    )


class OpenWindows:
    """A segment tree of partially filled windows, with one leaf per possible remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so one root-to-leaf traversal finds the best fit.
    """

    def __init__(self, window: int):
        self.opened = 0
        self._window = window
        self._first_leaf = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(window)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting window, opening one if none fits. Return the window id and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"A piece of {length} tokens does not suit a window of {self._window}."
            )
        if self._most_room[1] < length:
            window_id, capacity = self.opened, self._window
            self.opened += 1
        else:
            capacity = self._least_room(length)
            window_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._with_room[capacity - length].append(window_id)
            self._refresh(capacity - length)
        return window_id, self._window - capacity

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._most_room[node] != max_capacity:
            self._most_room[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._most_room[node ^ 1])


def _encode_and_chunk(
    encoder: Encoder, window: int, end_id: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = encoder.encode(texts)
    ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // window)
    lengths = np.minimum(
        np.repeat(token_counts, chunk_counts) - concat_ranges(0, chunk_counts) * window,
        window,
    )
    chunks = to_binary_array(ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize)
    return to_struct_array(
        tokens=token_counts,
        pieces=to_list_array(chunks, lengths_to_offsets(chunk_counts)),
    )


def _pack_pools(
    window: int, pools: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_pool, windows = None, OpenWindows(window)
    for batch in filter(len, batches):
        assignments = []
        for pool, length in zip(batch["pool"].to_pylist(), batch["length"].to_pylist()):
            if pool != current_pool:
                current_pool, windows = pool, OpenWindows(window)
            assignments.append(windows.place(length))
        window_ids, offsets = np.array(assignments).T
        sequence_ids = window_ids * pools + batch["pool"].to_numpy()
        yield pa.record_batch(
            {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
        )
