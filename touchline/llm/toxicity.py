"""A toxicity classifier that mitigates identity-term bias.

Abuse often names its target, so a naive classifier learns that the identity term itself is toxic. Here every
labelled sentence that mentions a group is paired with the same sentence about other groups, and training penalises
the squared logit difference within each pair (counterfactual logit pairing).

The model is a sparse logistic regression. Its terms are lowercase words and their prefix stems, which generalize
across inflections and are language-agnostic; a term's feature value is ``log2(1 + count)``. The text is the only
input, so identical texts get the same score, and null or empty text scores the same as a text with no terms.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    MEGABYTE,
    rebatch_by_size,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_words,
)
from touchline.llm.documents import doc_id, deduplicate_by_key, text
from touchline.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from touchline.llm.sparse_logistic import SparseRows, fit_paired_logistic, sigmoid
from touchline.llm.workers import Batches, map_batches
from touchline.storage.scratch import staged

STEM_LENGTHS = range(3, 9)
_BATCH_BYTES = 4 * MEGABYTE
_PAIRS_PER_BATCH = 256
_TYPICAL_WORDS = 500
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_WORD_STRIP_CHARS = "¿¡«»“”„‘’…–—"
_VECTOR_SCHEMA = "terms array<int>, values array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Training uses at most ``max_rows`` labelled rows, sampled by id hash, and the ``max_terms`` terms most
    strongly associated with toxicity; both limit the data collected to the driver. ``pairing`` is the weight
    of the counterfactual pairing penalty, and 0 disables it.
    """

    max_rows: int = 30_000
    max_terms: int = 10_000
    l1: float = 0.5
    l2: float = 0.05
    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model whose logit sums ``bias``, the weighted terms and a correction for chance matches in long texts.

    A term that ends in ``*`` is a stem. The fields are plain values, so ``dataclasses.asdict`` can serialize a model.
    """

    bias: float
    length_weight: float
    term_weights: dict[str, float]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        tokenized = _TokenizedBatch(texts)
        weights = np.array(list(self.term_weights.values()))
        rows, term_indices, values = tokenized.features(
            pa.array(list(self.term_weights), pa.string())
        )
        weighted_sums = np.bincount(rows, weights[term_indices] * values, len(texts))
        return sigmoid(
            self.bias + self.length_weight * tokenized.length + weighted_sums
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Labels with a null id or value are ignored. Texts are deduplicated, and conflicting labels for a text or id
    resolve to toxic. The texts stay on the executors. With no training examples, no text is classified as toxic.
    """
    valid_labels = labels.select(
        doc_id(), F.expr("CAST(toxic AS INT) > 0 AS toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_rows
    )
    labelled_docs = (
        docs.select(doc_id(), text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("copy", F.xxhash64("text"))
    )

    with staged(
        deduplicate_by_key(labelled_docs, "copy", F.desc("toxic")).select(
            "copy", "toxic", "text"
        )
    ) as examples:
        vocabulary = _select_discriminative_terms(examples, config.max_terms)
        vectors = _vectorize_examples(examples, vocabulary).toArrow().sort_by("copy")
        deltas = _compute_counterfactual_deltas(
            examples, vocabulary, IdentitySwapper(config.identity_terms)
        ).toArrow()

    # The last two columns are the bias and the length feature. The last row is an empty text, labelled non-toxic.
    rows, term_indices, values = _to_sparse_rows(vectors)
    n_terms = len(vocabulary)
    all_rows = np.arange(len(vectors) + 1)
    features = SparseRows(
        np.concatenate([rows, all_rows, all_rows[:-1]]),
        np.concatenate(
            [
                term_indices,
                np.full(len(all_rows), n_terms),
                np.full(len(vectors), n_terms + 1),
            ]
        ),
        np.concatenate([values, np.ones(len(all_rows)), vectors["length"].to_numpy()]),
    )
    *weights, bias, length_weight = fit_paired_logistic(
        features,
        np.append(vectors["toxic"].to_numpy(), False),
        _to_sparse_rows(deltas),
        config.pairing * deltas["count"].to_numpy(),
        np.append(np.full(n_terms, config.l1), [0, 0]),
        config.l2,
    ).tolist()
    term_weights = {
        term: weight for term, weight in zip(vocabulary.to_pylist(), weights) if weight
    }
    return ToxicityModel(bias, length_weight, term_weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, scoring the full text without a shuffle."""

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    return map_batches(
        docs.select(doc_id(), text()), score_batches, "doc_id bigint, score double"
    )


class _TokenizedBatch:
    """A batch of texts split into words. Normalization and stemming run once per distinct word."""

    def __init__(self, texts: pa.Array):
        data, offsets = get_bytes_and_offsets(texts)
        cleaned_data = np.frombuffer(
            data.tobytes().translate(_PUNCTUATION_TO_SPACES), np.uint8
        )
        words, self.owners = split_words(
            to_binary_array(cleaned_data, offsets).view(pa.string())
        )
        dict_encoded = words.dictionary_encode()
        self.codes = dict_encoded.indices.to_numpy()
        self._distinct = pc.utf8_lower(
            pc.utf8_trim(dict_encoded.dictionary, _WORD_STRIP_CHARS)
        )
        # The length feature saturates below 1, so padding with harmless text cannot mask a toxic passage.
        self.length = 1 - _TYPICAL_WORDS / (
            np.bincount(self.owners, minlength=len(texts)) + _TYPICAL_WORDS
        )

    def terms(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their stems for each stem length (null where the word is too short)."""
        yield self._distinct
        word_lengths = pc.utf8_length(self._distinct)
        for stem_length in STEM_LENGTHS:
            words = pc.if_else(
                pc.greater_equal(word_lengths, stem_length), self._distinct, None
            )
            yield pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
            )

    def features(self, vocabulary: pa.Array) -> SparseRows:
        """Return the sparse document-term matrix of log-scaled counts for ``vocabulary``, ordered by text."""
        term_lookup = np.stack(
            [
                pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
                for terms in self.terms()
            ]
        )
        hit_indices = np.flatnonzero((term_lookup >= 0).any(axis=0)[self.codes])
        terms = term_lookup[:, self.codes[hit_indices]]
        n_terms = max(len(vocabulary), 1)
        flat_indices, counts = np.unique(
            (self.owners[hit_indices] * n_terms + terms)[terms >= 0], return_counts=True
        )
        return SparseRows(*np.divmod(flat_indices, n_terms), np.log2(1 + counts))


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Return terms at least twice as common in toxic examples as in clean ones, most significant first."""

    def count_document_frequencies(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            tokenized = _TokenizedBatch(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for terms in tokenized.terms():
                dict_encoded = terms.dictionary_encode()
                codes = dict_encoded.indices.fill_null(-1).to_numpy()[tokenized.codes]
                n_terms = len(dict_encoded.dictionary)
                flat_indices, _ = np.unique(
                    (tokenized.owners * n_terms + codes)[codes >= 0], return_counts=True
                )
                text_indices, codes = np.divmod(flat_indices, max(n_terms, 1))
                toxic_counts = np.bincount(
                    codes[is_toxic[text_indices]], minlength=n_terms
                )
                total_counts = np.bincount(codes, minlength=n_terms)
                yield pa.record_batch(
                    {
                        "term": dict_encoded.dictionary,
                        "toxic": toxic_counts,
                        "clean": total_counts - toxic_counts,
                    }
                )

    n_toxic, n_clean = (
        count + 1
        for count in examples.selectExpr(
            "count_if(toxic)", "count_if(NOT toxic)"
        ).first()
    )
    # The z-statistic of a term's toxic proportion, up to a constant factor shared by all terms.
    significance = F.expr(
        f"(toxic / {n_toxic} - clean / {n_clean}) / sqrt(toxic + clean)"
    )
    terms = (
        map_batches(
            examples,
            count_document_frequencies,
            "term string, toxic bigint, clean bigint",
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(f"toxic >= 2 AND toxic / {n_toxic} >= 2 * clean / {n_clean}")
        .orderBy(significance.desc(), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in terms.collect()], pa.string())


def _vectorize_examples(examples: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def vectorize(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            tokenized = _TokenizedBatch(batch["text"])
            vectors = _to_list_columns(tokenized.features(vocabulary), len(batch))
            yield pa.record_batch(
                {
                    "copy": batch["copy"],
                    "toxic": batch["toxic"],
                    "length": tokenized.length,
                    **vectors,
                }
            )

    return map_batches(
        examples,
        vectorize,
        f"copy bigint, toxic boolean, length double, {_VECTOR_SCHEMA}",
    )


def _compute_counterfactual_deltas(
    examples: DataFrame, vocabulary: pa.Array, swapper: IdentitySwapper
) -> DataFrame:
    """Return each distinct feature delta caused by swapping an identity term, with its ``count`` of sentence pairs."""
    n_terms = max(len(vocabulary), 1)

    def compute_deltas(batches: Batches) -> Batches:
        pairs = (
            pair
            for batch in batches
            for example in batch["text"]
            for pair in swapper.pairs(example.as_py())
        )
        for pair_batch in batched(pairs, _PAIRS_PER_BATCH):
            original, swapped = (
                _TokenizedBatch(pa.array(sentences)).features(vocabulary)
                for sentences in zip(*pair_batch)
            )
            flat_indices = np.concatenate(
                [
                    matrix.rows * n_terms + matrix.columns
                    for matrix in (original, swapped)
                ]
            )
            unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
            values = np.bincount(
                inverse, np.concatenate([original.values, -swapped.values])
            )
            deltas = SparseRows(
                *np.divmod(unique_indices[values != 0], n_terms), values[values != 0]
            )
            yield pa.record_batch(_to_list_columns(deltas, len(pair_batch)))

    def filter_identity_mentions(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(
                pc.match_substring_regex(
                    batch["text"], swapper.pattern, ignore_case=True
                )
            )

    deltas = map_batches(
        examples.select("text"),
        lambda batches: compute_deltas(filter_identity_mentions(batches)),
        _VECTOR_SCHEMA,
    )
    return (
        deltas.where("size(terms) > 0")
        .groupBy("terms", "values")
        .count()
        .orderBy("terms", "values")
    )


def _to_list_columns(matrix: SparseRows, n_rows: int) -> dict[str, pa.Array]:
    offsets = pa.array(
        lengths_to_offsets(np.bincount(matrix.rows, minlength=n_rows)), pa.int32()
    )
    return {
        "terms": pa.ListArray.from_arrays(offsets, matrix.columns.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, matrix.values.astype(np.float32)),
    }


def _to_sparse_rows(vectors: pa.Table) -> SparseRows:
    terms = vectors["terms"].combine_chunks()
    values = vectors["values"].combine_chunks()
    rows = lengths_to_parent_indices(terms.value_lengths().to_numpy())
    return SparseRows(rows, terms.flatten().to_numpy(), values.flatten().to_numpy())
