"""SentencePiece encoding and decoding, with large documents distributed using a max-plus parallel scan.

A large document is split into fixed-size chunks, regardless of token boundaries. Each chunk yields a transfer matrix
between the pieces that can span its two boundaries. Only these small matrices are grouped for the scan, where their
associative product determines the piece at each boundary; each chunk is then backtraced independently. A document
that fits in one chunk is not split and needs no shuffle.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_and, expr, octet_length

from broadloom.cluster import stage_as_parquet
from broadloom.llm.identity import per_input_row
from broadloom.llm.pieces import SPACE_MARK, Chunk, PieceModel, find_boundary_states
from broadloom.llm.text import slice_by_text_bytes, select_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

CHUNK_SCHEMA = "doc_id long, chunk long, text string, low long, high long"
ENCODED_SCHEMA = "token_ids array<int>, round_trip boolean"


def load_model(path: str | None = None) -> bytes:
    """Return the serialized model to ship with tasks. The path defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``."""
    proto = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    PieceModel(proto)
    return proto


def _encode_documents(
    proto: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = PieceModel(proto)
    for batch in slice_by_text_bytes(batches, 6 << 20):
        token_ids = model.encode_words(
            pc.replace_substring(batch["text"], SPACE_MARK, " ")
        )
        round_trip = pc.equal(
            model.spell(token_ids), batch["text"].cast(pa.large_binary())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": token_ids,
                "round_trip": round_trip,
            }
        )


def _cut(
    size: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        chunks = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            for chunk_idx, low in enumerate(range(0, len(text), size)):
                start = max(low - overlap, 0)
                high = min(low + size, len(text))
                bounds = {"low": low - start, "high": high - start}
                chunks.append(
                    {
                        "doc_id": doc_id,
                        "chunk": chunk_idx,
                        "text": text[start : high + overlap],
                        **bounds,
                    }
                )
        yield pa.RecordBatch.from_pylist(chunks)


def _row_to_chunk(model: PieceModel, row: dict) -> Chunk:
    return Chunk(model, row["text"].replace(SPACE_MARK, " "), row["low"], row["high"])


def _add_transfer_matrices(
    proto: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = PieceModel(proto)
    for batch in slice_by_text_bytes(batches):
        matrices = (
            _row_to_chunk(model, row).transfer().items() for row in batch.to_pylist()
        )
        entries = [
            [[*before, *after, weight] for (before, after), weight in matrix]
            for matrix in matrices
        ]
        yield batch.append_column(
            "matrix", pa.array(entries, pa.list_(pa.list_(pa.int32())))
        )


def _resolve_chunk_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        boundaries = []
        for doc_id, entries in zip(batch["doc_id"].to_pylist(), batch["matrices"]):
            matrices = [
                {(tuple(e[:2]), tuple(e[2:4])): e[4] for e in matrix}
                for matrix in entries.as_py()
            ]
            for chunk_idx, (before, after) in enumerate(
                pairwise(find_boundary_states(matrices))
            ):
                boundaries.append(
                    {
                        "doc_id": doc_id,
                        "chunk": chunk_idx,
                        "before": before,
                        "after": after,
                    }
                )
        yield pa.RecordBatch.from_pylist(boundaries)


def _backtrace(
    proto: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = PieceModel(proto)
    for batch in slice_by_text_bytes(batches):
        rows = batch.to_pylist()
        backtraces = (
            _row_to_chunk(model, row).backtrace(row["before"], row["after"])
            for row in rows
        )
        token_ids = pa.array(backtraces, pa.list_(pa.int32()))
        expected_texts = [
            row["text"][row["low"] + row["before"][1] : row["high"] + row["after"][1]]
            for row in rows
        ]
        round_trip = pc.equal(
            model.spell(token_ids), pa.array(expected_texts, pa.large_binary())
        )
        keys = batch.select(["doc_id", "chunk"])
        yield keys.append_column("token_ids", token_ids).append_column(
            "round_trip", round_trip
        )


@per_input_row
def encode(documents: DataFrame, proto: bytes, chunk_chars: int = 16_384) -> DataFrame:
    """Tokenize each input row, returning ``doc_id``, ``token_ids``, ``round_trip`` and ``n_tokens``.

    Token ids match the SentencePiece library for any ``chunk_chars``, with ties broken by the leftmost merge. Null
    or empty text yields no tokens. ``round_trip`` is true if decoding reproduces the text, which fails only for text
    containing U+2581, the model's space marker. Duplicate rows, and rows with a null or duplicate ``doc_id``, are
    each encoded from their own text.
    """
    prefixed = select_texts(documents).selectExpr(
        "doc_id", "if(text = '', '', concat(' ', text)) AS text"
    )
    is_large = octet_length("text") > chunk_chars
    small_docs = prefixed.where(~is_large).mapInArrow(
        partial(_encode_documents, proto), f"doc_id long, {ENCODED_SCHEMA}"
    )

    chunks = prefixed.where(is_large).mapInArrow(
        partial(_cut, chunk_chars, PieceModel(proto).longest), CHUNK_SCHEMA
    )
    chunks = chunks.repartition("doc_id", "chunk")
    chunks = stage_as_parquet(
        chunks.mapInArrow(
            partial(_add_transfer_matrices, proto),
            f"{CHUNK_SCHEMA}, matrix array<array<int>>",
        )
    )
    matrices = chunks.groupBy("doc_id").agg(
        expr("sort_array(collect_list(struct(chunk, matrix))).matrix AS matrices")
    )
    states = matrices.mapInArrow(
        _resolve_chunk_boundaries,
        "doc_id long, chunk long, before array<long>, after array<long>",
    )
    chunk_tokens = chunks.drop("matrix").join(states.hint("merge"), ["doc_id", "chunk"])
    chunk_tokens = chunk_tokens.mapInArrow(
        partial(_backtrace, proto), f"doc_id long, chunk long, {ENCODED_SCHEMA}"
    )
    large_docs = chunk_tokens.groupBy("doc_id").agg(
        expr(
            "flatten(sort_array(collect_list(struct(chunk, token_ids))).token_ids) AS token_ids"
        ),
        bool_and("round_trip").alias("round_trip"),
    )
    return small_docs.unionByName(large_docs).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode_token_ids(token_ids: Column | str, proto: bytes) -> Column:
    """Decode a token id column to text. Null becomes empty text, invalid UTF-8 becomes U+FFFD and unknown ids raise."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(proto)
        for ids in batches:
            texts = (
                raw_bytes.as_py().decode(errors="replace").removeprefix(" ")
                for raw_bytes in model.spell(ids)
            )
            yield pa.array(texts, pa.string())

    return arrow_udf(decode, "string")(token_ids)
