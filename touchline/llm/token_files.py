"""Read and write token ids as flat binary files with Elias-Fano encoded document boundaries.

A dataset is a folder of shards in ascending order of ``doc_id``. Each shard consists of two files:

* ``<shard>.ids``: the concatenated token ids of its documents, as little-endian unsigned 16-bit integers
  (32-bit for a larger vocabulary). A trainer can memory-map it directly.
* ``<shard>.idx``: a header, then the document boundaries and document ids as Elias-Fano sequences. This takes
  about two bytes per document, compared with sixteen for plain offset and id tables.

The Parquet table ``manifest`` lists the shards with their global token offsets. It is written last and
references only files from successful task attempts, so partial output from a lost executor is excluded.
"""

import io
import struct
import uuid
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    rebatch_by_size,
    to_binary_array,
    iter_balanced_slices,
    lengths_to_offsets,
)
from touchline.llm.documents import doc_id, text
from touchline.llm.elias_fano import EliasFano
from touchline.llm.tokenization import BATCH_BYTES, TextEncoder, load_encoder
from touchline.llm.workers import Batches, map_batches
from touchline.operators.ordering import with_running_sums
from touchline.storage.folder import Folder
from touchline.storage.scratch import staged

SHARD_TOKENS = 1 << 26
_READ_BATCH_TOKENS = 1 << 21
_MAGIC = b"TLEF0001"
# Magic number, bytes per token id, number of leading documents with a null doc_id, and minimum doc_id.
_HEADER = struct.Struct("<8sBIq")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every row, append ``end_id`` and write a new dataset to a ``path`` accessible to all executors.

    Null or empty text is encoded as just ``end_id``. Rows with a null id come first, and rows with duplicate ids
    are all written, ordered by text hash. A document never spans shards, so a shard may slightly exceed
    ``shard_tokens``. The texts are range-partitioned in a single shuffle; token ids are never shuffled.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.has("manifest"):
        raise FileExistsError(f"{path} already holds a dataset")
    uri = folder.uri

    def write_shards(batches: Batches) -> Batches:
        remaining = rebatch_by_size(batches, min(BATCH_BYTES, shard_tokens))
        for shard_index, first_batch in enumerate(remaining):
            shard = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}"
            encoder = load_encoder(tokenizer_file)
            n_docs, n_tokens = _write_shard(
                uri,
                shard,
                chain([first_batch], remaining),
                encoder,
                end_id,
                shard_tokens,
            )
            yield pa.record_batch(
                {"shard": [shard], "documents": [n_docs], "tokens": [n_tokens]}
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(doc_id(), text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with staged(
        map_batches(
            sorted_docs, write_shards, "shard string, documents bigint, tokens bigint"
        )
    ) as shards:
        manifest = with_running_sums(shards, [], ["shard"], {"reached": "tokens"})
        manifest.selectExpr(*shards.columns, "reached - tokens AS start").write.parquet(
            f"{path}/manifest"
        )


def _write_shard(
    uri: str,
    shard: str,
    batches: Batches,
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int,
) -> tuple[int, int]:
    """Write batches until the shard is full, and return its document and token counts."""
    fs, folder = _resolve_file_system(uri)
    fs.create_dir(folder)
    id_dtype = np.dtype(
        "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    )
    doc_ids, lengths, n_tokens = [], [], 0
    with fs.open_output_stream(f"{folder}/{shard}.ids") as stream:
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            stream.write(token_ids.astype(id_dtype))
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().astype(np.uint64))
            lengths.append(np.diff(offsets))
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens:
                break

    doc_ids = np.concatenate(doc_ids)
    lengths = np.concatenate(lengths)
    min_doc_id = doc_ids[:1].sum()
    with fs.open_output_stream(f"{folder}/{shard}.idx") as stream:
        stream.write(
            _HEADER.pack(
                _MAGIC,
                id_dtype.itemsize,
                len(lengths) - len(doc_ids),
                min_doc_id.view(np.int64),
            )
        )
        stream.write(EliasFano.encode(lengths_to_offsets(lengths)).to_bytes())
        stream.write(EliasFano.encode(doc_ids - min_doc_id).to_bytes())
    return len(lengths), n_tokens


class TokenShard:
    """Random-access reader for the documents of one shard, by index. Does not require a Spark session."""

    def __init__(self, uri: str, shard: str):
        self._files, folder = _resolve_file_system(uri)
        self._ids_file = f"{folder}/{shard}.ids"
        with self._files.open_input_stream(f"{folder}/{shard}.idx") as stream:
            index = io.BytesIO(stream.read())
        magic, self._id_bytes, self._unnamed, self._smallest = _HEADER.unpack(
            index.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError(f"{folder}/{shard}.idx is not a token index")
        self._boundaries = EliasFano.read(index)
        self._names = EliasFano.read(index)

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the token offset of each document in ``[start, stop)``, followed by the final end offset."""
        return self._boundaries.take(np.arange(start, stop + 1)).view(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ``doc_id`` of each document in ``[start, stop)``."""
        relative_ids = self._names.take(
            np.arange(max(start, self._unnamed), stop) - self._unnamed
        ).view(np.int64)
        return pa.concat_arrays(
            [
                pa.nulls(stop - start - len(relative_ids), pa.int64()),
                pa.array(relative_ids + self._smallest),
            ]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids of the documents in ``[start, stop)`` with one seek. Raises if the file is truncated."""
        token_start, token_end = self._boundaries.take([start, stop]).tolist()
        with self._files.open_input_file(self._ids_file) as stream:
            content = stream.read_at(
                (token_end - token_start) * self._id_bytes, token_start * self._id_bytes
            )
        return np.frombuffer(content, f"<u{self._id_bytes}", token_end - token_start)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset as one row per document, using one task per shard.

    The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (the token ids as little-endian unsigned 32-bit integers).
    """
    uri = Folder(spark, path).uri

    def read_shards(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = TokenShard(uri, entry["shard"])
            boundaries = shard.offsets(0, len(shard))
            for start, stop in iter_balanced_slices(boundaries, _READ_BATCH_TOKENS):
                offsets = boundaries[start : stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(start, stop),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            shard.ids(start, stop).astype("<u4"), offsets - offsets[0]
                        ),
                    }
                )

    manifest = spark.read.parquet(f"{path}/manifest")
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "shard")
    return map_batches(
        shards, read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, mapping the ``s3a`` scheme to ``s3``."""
    arrow_uri = (
        f"file://{uri}" if uri.startswith("/") else uri.replace("s3a://", "s3://", 1)
    )
    return FileSystem.from_uri(quote(arrow_uri, safe=":/@"))
