"""Pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from pitchwork.errors import DataError, require_columns, require_integer
from pitchwork.functions.sql import quoted
from pitchwork.llm.layouts import plan_layouts
from pitchwork.llm.queues import ShuffledQueues
from pitchwork.llm.rows import unique_column_name, slice_batches, encode_utf8
from pitchwork.llm.storage import materialize
from pitchwork.llm.tokens import ID_BYTES, pack_ids, broadcast_encoder
from pitchwork.operators.skew import spread
from pitchwork.sources.tables import create_local_table

CAPACITY = 4096

# Limits the size of the broadcast plan, which grows by a few rows per length for each phase.
MAX_PHASES = 64

PIECE_COLUMNS = ("piece", "start", "length", "token_ids")
SLOTS_SCHEMA = "phase long, length long, first_rank long, end_rank long, times long, first_sequence long, offset long"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of ``capacity`` tokens plus a remainder.

    ``tokenizer_path`` is a ``tokenizers`` file on the machine that submits the job; it is broadcast to the executors.

    Returns the ``keep`` columns plus ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``token_ids`` (little-endian uint32), replacing existing columns with those names. A null or empty
    text yields one piece containing only ``end_id``. Each row is a document, even if its id is null or duplicated.
    """
    require_columns(docs, [*keep, text_col])
    require_integer("capacity", capacity)
    require_integer("end_id", end_id, minimum=0)
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    end_token = pack_ids([end_id])
    piece_bytes = capacity * ID_BYTES

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in slice_batches(batches):
            encoded = (
                encoder.encode(text) + end_token for text in batch["text"].to_pylist()
            )
            pieces = [
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in encoded
            ]
            yield pa.record_batch(
                {
                    "kept": batch["kept"],
                    "pieces": pa.array(pieces, pa.list_(pa.binary())),
                }
            )

    passthrough = struct(*(name for name in keep if name.lower() not in PIECE_COLUMNS))
    texts = spread(
        docs.select(passthrough.alias("kept"), encode_utf8(text_col).alias("text"))
    )
    schema = StructType(
        [texts.schema["kept"], StructField("pieces", ArrayType(BinaryType()))]
    )
    return (
        texts.mapInArrow(tokenize, schema)
        .select("kept", posexplode("pieces").alias("piece", "token_ids"))
        .select(
            "kept.*",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            (octet_length("token_ids") / ID_BYTES).cast("long").alias("length"),
            "token_ids",
        )
    )


def place_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, phase_col: str | None = None
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, contiguous from 0, minimizing the number of sequences.

    Pieces of equal length are interchangeable, so the whole corpus is packed at once from a length histogram
    (see ``plan_layouts``). Pieces are then ranked globally within each length, and each rank maps to one slot.
    Only the histogram and the plan are held on the driver; their size is bounded by ``capacity``.

    Pieces with different values in the integer column ``phase_col`` never share a sequence, and sequence ids
    increase with the phase, so packing preserves curriculum order. A null phase is treated as 0.

    All columns are preserved, except that ``sequence_id`` and ``offset`` are replaced. Duplicate rows get separate
    slots. Raises ``DataError`` if a length is null or outside 1..``capacity``. Empty input yields an empty result.
    """
    require_columns(pieces, ["length", *filter(None, [phase_col])])
    require_integer("capacity", capacity)
    phase_key, hash_col, rank_col, slot_col = (
        unique_column_name(pieces, name) for name in ("phase", "lot", "rank", "slot")
    )
    phase = coalesce(col(phase_col), lit(0)) if phase_col else lit(0)
    hashable_cols = [
        quoted(name) for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    pieces = materialize(
        pieces.withColumns(
            {phase_key: phase.cast("long"), hash_col: xxhash64(*hashable_cols)}
        ),
        compression="zstd",
    )

    queues = ShuffledQueues(pieces, [phase_key, "length"], col(hash_col), lit(1))
    slots = create_local_table(
        pieces.sparkSession,
        _plan_slots(_collect_length_counts(queues.totals(), capacity), capacity),
        SLOTS_SCHEMA,
    )
    ranked = queues.with_weight_ahead(rank_col)
    slot = col(slot_col)
    relative_rank = col(rank_col) - col(slot_col)["first_rank"]
    keys_match = (col(phase_key) == slot["phase"]) & (col("length") == slot["length"])
    in_range = (relative_rank >= 0) & (col(rank_col) < slot["end_rank"])
    placement = {
        "sequence_id": slot["first_sequence"] + floor(relative_rank / slot["times"]),
        "offset": slot["offset"] + relative_rank % slot["times"] * col("length"),
    }
    slot_lookup = broadcast(slots.select(struct(*slots.columns).alias(slot_col)))
    return (
        ranked.join(slot_lookup, keys_match & in_range)
        .withColumns(placement)
        .drop(phase_key, rank_col, slot_col)
    )


def assemble_sequences(placed_pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``n_tokens``, ``doc_ids``, ``lengths`` and ``token_ids``."""
    piece = struct("offset", col(id_col).alias("id"), "length", "token_ids")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("parts"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "token_ids"
        ),
    )


def _collect_length_counts(
    totals: DataFrame, capacity: int
) -> dict[int, dict[int, int]]:
    counts = defaultdict(dict)
    for phase, length, count in totals.limit(MAX_PHASES * capacity + 1).collect():
        if length is None or not 1 <= length <= capacity:
            raise DataError(
                f"a piece of length {length} cannot be placed in sequences of {capacity}"
            )
        counts[phase][length] = count
    if len(counts) > MAX_PHASES:
        raise DataError(f"the pieces have more than {MAX_PHASES} phases")
    return counts


def _plan_slots(
    counts: Mapping[int, Mapping[int, int]], capacity: int
) -> Iterator[dict]:
    """Yield the rank range, first sequence id and starting offset for each layout and piece length."""
    sequence_id = 0
    for phase in sorted(counts):
        next_rank = defaultdict(int)
        for layout in plan_layouts(counts[phase], capacity):
            offset = 0
            for length, pieces_per_sequence in layout.pieces.items():
                first_rank = next_rank[length]
                next_rank[length] += layout.copies * pieces_per_sequence
                yield {
                    "phase": phase,
                    "length": length,
                    "first_rank": first_rank,
                    "end_rank": next_rank[length],
                    "times": pieces_per_sequence,
                    "first_sequence": sequence_id,
                    "offset": offset,
                }
                offset += length * pieces_per_sequence
            sequence_id += layout.copies
