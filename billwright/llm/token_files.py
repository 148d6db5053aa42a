"""Read and write token ids as flat binary files that a training job can memory-map.

Each task writes one shard of three files, all little-endian and without a header:

- ``<shard>.bin``: the concatenated token ids of its documents, as unsigned 16-bit or 32-bit integers;
- ``<shard>.idx``: the start of each document and the end of the last one, as unsigned 64-bit token offsets;
- ``<shard>.docs``: each document's id as a signed 64-bit integer, followed by a byte that is 1 for a null id.

The ``manifest`` table lists the shards in order with their base offsets: the total token and document
counts of all preceding shards. Each task attempt writes to a unique file name, and only the attempt that
Spark commits is recorded in the manifest, so task retries and speculative execution are safe.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence
from tokenizers import Tokenizer

from billwright.errors import InputError
from billwright.llm.batches import (
    MEBIBYTE,
    split_batches,
    texts_to_bytes,
    split_bytes,
    lengths_to_offsets,
)
from billwright.llm.byte_pairs import get_token_bytes
from billwright.llm.corpus import select_ids_and_texts, broadcast_model
from billwright.llm.token_ids import (
    TokenIds,
    encode_by_word,
    ids_type,
    read_tokenizer,
    find_word_boundaries,
)
from billwright.sources.storage import Location, materialize

_OFFSET_DTYPE = np.dtype("<u8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_WORDS_PER_CALL = 32
_MAX_BATCH_BYTES = 8 * MEBIBYTE


class _LibraryEncoder:
    """Encoder backed by the ``tokenizers`` library that encodes each distinct word once per batch."""

    def __init__(self, description: dict, match_special_tokens: bool):
        self.tokenizer = Tokenizer.from_str(json.dumps(description))
        self.match_special_tokens = match_special_tokens
        self.token_bytes = np.array(
            [len(token) for token in get_token_bytes(description)], np.int32
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # Encode words in chunks, starting a new chunk wherever concatenation would lose a word boundary.
        data, offsets = texts_to_bytes(words)
        is_chunk_start = ~np.isin(
            offsets, find_word_boundaries(data, offsets[:0]), kind="table"
        )
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = (
            split_bytes(data, offsets[is_chunk_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        self.tokenizer.encode_special_tokens = not self.match_special_tokens
        encoded = (
            self.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return TokenIds(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        ).to_column()

    def encode(self, texts: pa.Array) -> TokenIds:
        return encode_by_word(texts, self._encode_words)


def read_array(uri: str, dtype: np.dtype | str, start: int, count: int) -> np.ndarray:
    """Read ``count`` elements from index ``start``, using a memory map for local files and a range read otherwise."""
    file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
    item_size = np.dtype(dtype).itemsize
    with (
        pa.memory_map(path)
        if file_system.type_name == "local"
        else file_system.open_input_file(path)
    ) as file:
        file.seek(int(start) * item_size)
        return np.frombuffer(file.read_buffer(int(count) * item_size), dtype)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str | None = None,
    in_id_order: bool = True,
    match_special_tokens: bool = True,
) -> DataFrame:
    """Encode every text, append ``end_id``, write the shards into a new ``folder``, and return the manifest.

    Documents are sorted by ascending ``doc_id``, with nulls first and ties broken by text. This is the only
    shuffle; pass ``in_id_order=False`` to skip it. Duplicate rows are kept. A null or empty text is encoded
    as just ``end_id``, and empty input produces an empty manifest. If ``match_special_tokens`` is false,
    special tokens that appear in a text are encoded as ordinary text.
    """
    spark = docs.sparkSession
    target = Location(docs.sparkSession, folder)
    if target.child_names():
        raise InputError(
            f"{target} is not empty; token files are written to a new folder."
        )
    if not 0 <= end_id < 2**32:
        raise InputError("The end id must be an unsigned 32-bit integer.")
    encoder = _LibraryEncoder(read_tokenizer(tokenizer), match_special_tokens)
    id_bytes = 2 if max(len(encoder.token_bytes) - 1, end_id) < 2**16 else 4
    encoder_bc = broadcast_model(spark, encoder)
    uri = target.arrow_uri()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_batches(batches, "text", _MAX_BATCH_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        n_documents = 0
        n_tokens = 0
        shard = f"tokens-{partition_id:07d}-{uuid.uuid4().hex}"
        file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
        file_system.create_dir(path)
        with ExitStack() as stack:
            ids_file, offsets_file, documents_file = (
                stack.enter_context(
                    file_system.open_output_stream(f"{path}/{shard}.{suffix}")
                )
                for suffix in ("bin", "idx", "docs")
            )
            offsets_file.write(np.zeros(1, _OFFSET_DTYPE))
            for batch in chain([first_batch], slices):
                ids, offsets = encoder_bc.value.encode(batch["text"])
                ends = n_tokens + offsets[1:] + np.arange(1, len(offsets))
                documents = [batch["doc_id"].fill_null(0), batch["doc_id"].is_null()]
                ids_file.write(
                    np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
                )
                offsets_file.write(ends.astype(_OFFSET_DTYPE))
                documents_file.write(
                    np.rec.fromarrays(documents, _DOCUMENT_DTYPE).tobytes()
                )
                n_documents, n_tokens = n_documents + len(batch), int(ends[-1])
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard_no": partition_id,
                    "shard": shard,
                    "n_documents": n_documents,
                    "n_tokens": n_tokens,
                }
            ]
        )

    df = select_ids_and_texts(docs)
    if in_id_order:
        df = df.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = materialize(
        df.mapInArrow(
            write_shard, "shard_no long, shard string, n_documents long, n_tokens long"
        )
    )
    # There is at most one row per task, so an unpartitioned window is safe for the prefix sums.
    preceding = Window.orderBy("shard_no").rowsBetween(Window.unboundedPreceding, -1)
    shards.withColumns(
        {
            "document_base": coalesce(F.sum("n_documents").over(preceding), lit(0)),
            "token_base": coalesce(F.sum("n_tokens").over(preceding), lit(0)),
            "id_bytes": lit(id_bytes),
        }
    ).write.parquet((target / "manifest").path)
    return (target / "manifest").read_parquet()


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False, range_documents: int = 4096
) -> DataFrame:
    """Read all documents that `write_token_files` wrote to ``folder``.

    The columns are ``doc_id``, ``doc_no`` and ``start`` (global document index and token offset), and
    ``n_tokens`` and ``token_ids`` (both including the end-of-document token). Shards are read in ranges of
    ``range_documents`` documents, so a large shard is split across tasks. The planner estimates the result's
    size from the small manifest, so add a ``merge`` hint before joining to prevent a broadcast.
    """
    source = Location(spark, folder)
    uri = source.arrow_uri()

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard_uri = f"{uri}/{row['shard']}"
            first_doc = row["first"]
            count = min(range_documents, row["n_documents"] - first_doc)
            offsets = read_array(
                f"{shard_uri}.idx", _OFFSET_DTYPE, first_doc, count + 1
            ).astype(np.int64)
            documents = read_array(
                f"{shard_uri}.docs", _DOCUMENT_DTYPE, first_doc, count
            )
            doc_ids = pa.array(
                documents["doc_id"].copy(), mask=documents["is_null"].copy()
            )
            _, batch_starts = np.unique(
                offsets[:-1] * 4 // _MAX_BATCH_BYTES, return_index=True
            )
            for start, end in pairwise([*batch_starts.tolist(), count]):
                bounds = offsets[start : end + 1]
                ids = read_array(
                    f"{shard_uri}.bin",
                    f"<u{row['id_bytes']}",
                    bounds[0],
                    bounds[-1] - bounds[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "doc_no": row["document_base"]
                        + first_doc
                        + np.arange(start, end),
                        "start": row["token_base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "token_ids": TokenIds(ids, bounds - bounds[0]).to_column(
                            packed
                        ),
                    }
                )

    range_starts = explode(
        sequence(lit(0).cast("long"), col("n_documents") - 1, lit(range_documents))
    )
    ranges = (source / "manifest").read_parquet().withColumn("first", range_starts)
    return repartition_for_reads(ranges).mapInArrow(
        read_ranges,
        f"doc_id long, doc_no long, start long, n_tokens long, token_ids {ids_type(packed)}",
    )


def repartition_for_reads(df: DataFrame) -> DataFrame:
    """Repartition rows that each describe a large read. The rows are tiny, so Spark would otherwise use one task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
