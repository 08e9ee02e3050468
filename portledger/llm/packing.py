"""Pack tokenized documents into as few fixed-size training sequences as possible."""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.llm.packing_plan import SequenceLayout, plan_layouts
from portledger.llm.tokenizing import TOKEN_ID_BYTES
from portledger.operators.ranking import number_rows
from portledger.workspace import materialize

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "last_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_chunks(tokenized_docs: DataFrame, capacity: int) -> DataFrame:
    """Split each document's `token_ids` into chunks of `capacity` tokens; the last may be shorter.

    Each chunk has its `doc_id`, index (`piece`), `start` offset in the document, `length` and
    `token_ids`. A document that fits yields one chunk, and one with no tokens yields none.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    chunk_bytes = capacity * TOKEN_ID_BYTES
    last_index = ((F.octet_length("token_ids") - 1) / chunk_bytes).cast("int")
    chunk_token_ids = F.substring(
        "token_ids", F.col("piece") * chunk_bytes + 1, chunk_bytes
    )
    return (
        tokenized_docs.filter(F.octet_length("token_ids") > 0)
        .select(
            "doc_id",
            "token_ids",
            F.explode(F.sequence(F.lit(0), last_index)).alias("piece"),
        )
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("bigint") * capacity).alias("start"),
            (F.octet_length(chunk_token_ids) / TOKEN_ID_BYTES)
            .cast("bigint")
            .alias("length"),
            chunk_token_ids.alias("token_ids"),
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    Chunks of equal length are interchangeable, so the whole corpus is planned at once from a length
    histogram of at most `capacity` entries. Chunks are then ranked within each length, without
    skewing a frequent length onto one task, and joined to the plan by length and rank.

    Sequences are numbered from 0 and have no gaps. Other columns are preserved, except that an
    existing `sequence_id` or `offset` is replaced. Duplicate rows and rows with a null ID each get
    their own slot, ties are broken by `doc_id` and `piece`, and empty input gives empty output.
    Raises `ValueError` if a length is not between 1 and `capacity`.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    slots = pa.Table.from_pylist(
        [
            dict(zip(_SLOT_FIELDS, slot))
            for slot in _slots(plan_layouts(counts, capacity))
        ],
        pa.schema(dict.fromkeys(_SLOT_FIELDS, pa.int64())),
    )
    keyed_chunks = chunks.select(
        "length", "doc_id", "piece", F.struct("*").alias("row")
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        number_rows(keyed_chunks, ["doc_id", "piece"], "rank", by=["length"])
        .join(F.broadcast(chunks.sparkSession.createDataFrame(slots)), "length")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div copies").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + relative_rank % F.col("copies") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids` and chunk `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _slots(layouts: Iterable[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_FIELDS` tuple for each layout run, giving the chunk ranks assigned to it."""
    assigned_counts, sequence_id = Counter(), 0
    for runs, n_sequences in layouts:
        offset = 0
        for length, copies in runs:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += copies * n_sequences
            yield length, first_rank, assigned_counts[
                length
            ], copies, sequence_id, offset
            offset += copies * length
        sequence_id += n_sequences
