"""Token counts per document, without a shuffle and without sending token ids back to the JVM."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.arrays import rebatch_by_size
from touchline.llm.documents import doc_id, text
from touchline.llm.tokenization import BATCH_BYTES, load_encoder
from touchline.llm.workers import Batches, map_batches


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row. Both counts are 0 for null or empty text.

    Texts are batched by size (about ``batch_bytes``) rather than by row count, and are split at boundaries
    that no token crosses, so very long texts are encoded in chunks. The counts match what the tokenizer
    library returns for the whole text, excluding BOS and EOS tokens.
    """

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, batch_bytes):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = load_encoder(tokenizer_file).count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return map_batches(
        docs.select(doc_id(), text()),
        count_batch_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
