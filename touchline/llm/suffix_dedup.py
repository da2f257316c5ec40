"""Exact substring deduplication using a distributed sparse suffix array.

A byte is removed if it falls in a *window* of ``min_bytes`` that also occurs elsewhere in the same or another
document. All occurrences are removed, including overlapping ones, and matches never cross documents. Null texts
and texts shorter than a window are unchanged; duplicate rows match each other. The result is exact: hashes only
select which suffixes to sort (:mod:`touchline.llm.suffix_sampling`), and matches are verified byte by byte.

1. Suffixes with a unique leading n-gram cannot start a repeat and are filtered out before any text is shuffled.
2. The remaining suffixes, with the bytes of their windows, are range-partitioned on sampled boundaries. Position
   breaks ties to avoid skew, so a passage shared by a third of the corpus is spread over many buckets.
3. Each bucket sorts its suffixes and reports the repeats within it (:mod:`touchline.llm.suffix_bucket`).
4. Windows at bucket boundaries are compared across buckets in the same way. There are few of them unless
   many suffixes are alike, in which case they differ in the preceding text, so each subsequent round
   reverses the bytes. Iteration ends when the remaining suffixes fit in one bucket.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import union_all
from touchline.llm.arrays import MEGABYTE, rebatch_by_size, get_bytes_and_offsets
from touchline.llm.documents import DOCUMENT_KEY_TYPE, document_key, text, row_struct
from touchline.llm.suffix_bucket import compare_windows
from touchline.llm.suffix_sampling import find_segments, gram_length, split_periodic
from touchline.llm.workers import Batches, make_arrow_udf, map_batches
from touchline.storage.scratch import materialize, staged

MIN_BYTES = 400
BUCKET_SUFFIXES = 50_000


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    suffixes_per_bucket: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

    A span holds ``start`` and ``end`` UTF-8 byte offsets and may split a character. Each task sorts about
    ``suffixes_per_bucket`` suffixes in memory, using roughly ``8 * min_bytes`` bytes per suffix.
    """
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession, _remove_spans_from_bytes, "binary"
    )
    docs_with_spans = docs.select(document_key(), text()).join(
        _find_repeated_spans(docs, min_bytes, suffixes_per_bucket), "document", "left"
    )
    return docs_with_spans.select(
        "document.doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        remove_spans_udf("text", "spans").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    suffixes_per_bucket: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, leaving other columns unchanged.

    A character split by a span is removed entirely. A document that loses all its text is dropped.
    """
    # Mark the UDF nondeterministic so Spark does not evaluate it again for the filter on its result.
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession, _remove_spans_from_text, "string"
    ).asNondeterministic()
    docs_with_spans = docs.select(row_struct(), document_key()).join(
        _find_repeated_spans(docs, min_bytes, suffixes_per_bucket), "document", "left"
    )
    affected_text = F.when(F.col("spans").isNotNull(), F.col("row.text").cast("string"))
    return (
        docs_with_spans.withColumn("rest", remove_spans_udf(affected_text, "spans"))
        .where("rest IS DISTINCT FROM ''")
        .select(
            F.col("row").withField("text", F.coalesce("rest", "row.text")).alias("row")
        )
        .select("row.*")
    )


def _find_repeated_spans(
    docs: DataFrame, window_size: int, suffixes_per_bucket: int
) -> DataFrame:
    """Return the maximal repeated ``spans`` for each ``document`` that has any."""
    texts = docs.select(document_key(), text())
    segments = _find_candidate_segments(texts, window_size)
    repeat_dfs = [segments.where("lead IS NULL")]
    candidates = segments.where("lead IS NOT NULL")
    suffixes = _with_segment_bytes(texts, candidates)

    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(ceil(candidates.count() / suffixes_per_bucket), shuffle_partitions)
    while n_buckets:
        results = materialize(_compare_in_buckets(suffixes, n_buckets, window_size))
        repeat_dfs.append(results.where("lead IS NULL"))
        suffixes = results.where("lead IS NOT NULL")
        n_buckets = min(ceil(suffixes.count() / suffixes_per_bucket), n_buckets - 1)

    # Rounds over reversed bytes produce negated offsets, so convert them back.
    spans = union_all(repeat_dfs).selectExpr(
        "document",
        "least(abs(start), abs(end)) AS start",
        "greatest(abs(start), abs(end)) AS end",
    )
    window_spec_prefix = (
        "PARTITION BY document ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        spans.selectExpr(
            "*",
            f"start > max(end) OVER ({window_spec_prefix} 1 PRECEDING) AS after_gap",
        )
        .selectExpr(
            "*", f"count_if(after_gap) OVER ({window_spec_prefix} CURRENT ROW) AS span"
        )
        .groupBy("document", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(F.expr("sort_array(collect_list(struct(start, end))) AS spans"))
    )


def _find_candidate_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the bounds of segments whose anchor n-gram, at offset ``lead``, repeats. A null lead marks a known repeat."""

    def sample_segments(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, MEGABYTE):
            data, offsets = get_bytes_and_offsets(batch["text"])
            to_sort, periodic = split_periodic(
                data, offsets, find_segments(data, offsets, window_size)
            )
            for subset, is_known_repeat in ((to_sort, False), (periodic, True)):
                yield pa.record_batch(
                    {
                        "document": batch["document"].take(subset.owner),
                        "start": subset.start - offsets[subset.owner],
                        "end": subset.end - offsets[subset.owner],
                        "lead": pa.array(
                            subset.anchor - subset.start,
                            mask=np.full(len(subset.owner), is_known_repeat),
                        ),
                        "gram": subset.gram,
                    }
                )

    schema = f"document {DOCUMENT_KEY_TYPE}, start bigint, end bigint, lead bigint, gram bigint"
    with staged(map_batches(texts, sample_segments, schema)) as segments:
        gram_counts = segments.groupBy("gram").agg(
            F.expr("count(*) + count_if(lead IS NULL) AS occurrences")
        )
        # Materialize both sides so Spark has size statistics and can split the skewed partition of a hot n-gram.
        with staged(
            gram_counts.where("occurrences > 1").select("gram")
        ) as repeated_grams:
            return materialize(
                segments.join(repeated_grams, "gram", "left_semi").drop("gram")
            )


def _with_segment_bytes(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Attach each segment's ``bytes``, fetching each text once regardless of its segment count."""

    def extract_bytes(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, MEGABYTE):
            contents, batch_segments = (
                batch["text"].cast(pa.binary()).to_pylist(),
                batch["wanted"].flatten(),
            )
            text_indices = batch["wanted"].value_parent_indices()
            bounds = zip(
                text_indices.to_pylist(),
                batch_segments.field("start").to_pylist(),
                batch_segments.field("end").to_pylist(),
            )
            yield pa.record_batch(
                {
                    "document": batch["document"].take(text_indices),
                    "start": batch_segments.field("start"),
                    "lead": batch_segments.field("lead"),
                    "bytes": pa.array(
                        [
                            contents[text_index][start:end]
                            for text_index, start, end in bounds
                        ],
                        pa.binary(),
                    ),
                }
            )

    segments_by_doc = segments.groupBy("document").agg(
        F.expr("collect_set(struct(start, end, lead)) AS wanted")
    )
    schema = f"document {DOCUMENT_KEY_TYPE}, start bigint, lead bigint, bytes binary"
    return map_batches(texts.join(segments_by_doc, "document"), extract_bytes, schema)


def _compare_in_buckets(
    suffixes: DataFrame, n_buckets: int, window_size: int
) -> DataFrame:
    """Run one comparison round, returning repeats (with a null ``lead``) and reversed boundary segments."""
    gram_size = gram_length(window_size)

    def compare_bucket(batches: Batches) -> Batches:
        if not (buffered_batches := list(batches)):
            return
        bucket = pa.concat_batches(buffered_batches)
        buffered_batches.clear()
        data, offsets = get_bytes_and_offsets(bucket["bytes"])
        leads = bucket["lead"].to_numpy()
        anchors = bucket["start"].to_numpy() + leads
        repeated, at_boundary = compare_windows(data, offsets, leads, window_size)

        rows = np.flatnonzero(repeated.most >= 0)
        yield pa.record_batch(
            {
                "document": bucket["document"].take(rows),
                "start": (anchors - repeated.most)[rows],
                "end": (anchors - repeated.least + window_size)[rows],
                "lead": pa.nulls(len(rows), pa.int64()),
                "bytes": pa.nulls(len(rows), pa.binary()),
            }
        )

        rows = np.flatnonzero(at_boundary.most >= 0)
        bytes_before = at_boundary.most[rows]
        bytes_after = window_size - at_boundary.least[rows]
        anchor_offsets = offsets[rows] + leads[rows]
        reversed_segments = [
            data[start:end][::-1].tobytes()
            for start, end in zip(
                anchor_offsets - bytes_before, anchor_offsets + bytes_after
            )
        ]
        yield pa.record_batch(
            {
                "document": bucket["document"].take(rows),
                "start": -(anchors[rows] + bytes_after),
                "end": -(anchors[rows] - bytes_before),
                "lead": bytes_after - gram_size,
                "bytes": pa.array(reversed_segments, pa.binary()),
            }
        )

    segments = suffixes.select("document", "start", "lead", "bytes")
    partition_keys = [
        F.expr("substring(bytes, CAST(lead AS INT) + 1)"),
        "document",
        "start",
    ]
    partitioned = (
        segments.repartitionByRange(n_buckets, *partition_keys)
        if n_buckets > 1
        else segments.repartition(1)
    )
    return map_batches(
        partitioned,
        compare_bucket,
        f"document {DOCUMENT_KEY_TYPE}, start bigint, end bigint, lead bigint, bytes binary",
    )


def _slice_outside_spans(content: bytes, spans: list[dict[str, int]]) -> list[bytes]:
    bounds = [
        0,
        *(offset for span in spans for offset in (span["start"], span["end"])),
        len(content),
    ]
    return [content[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _remove_spans_from_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.binary()), spans.to_pylist())
    return pa.array(
        (
            b"".join(_slice_outside_spans(content.as_py(), doc_spans or []))
            for content, doc_spans in rows
        ),
        pa.binary(),
    )


def _remove_spans_from_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def decode_remaining(content: bytes, doc_spans: list[dict[str, int]]) -> str:
        return "".join(
            part.decode(errors="ignore")
            for part in _slice_outside_spans(content, doc_spans)
        )

    rows = zip(texts.cast(pa.binary()), spans.to_pylist())
    return pa.array(
        (
            decode_remaining(content.as_py(), doc_spans) if doc_spans else None
            for content, doc_spans in rows
        ),
        pa.string(),
    )
