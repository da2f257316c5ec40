import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    build_edge_case_documents,
    generate_prose,
)
from touchline.llm import queries
from touchline.llm.identity_terms import IdentitySwapper
from touchline.llm.sparse_logistic import SparseRows, fit_paired_logistic, sigmoid
from touchline.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_swaps_only_whole_terms_within_the_same_identity_category():
    swapper = IdentitySwapper([("women", "men"), ("deaf", "blind")])
    assert list(swapper.pairs("Amen. Men and deaf men met! Nobody else.")) == [
        (" men and deaf men met", " men and blind men met"),
        (" men and deaf men met", " women and deaf women met"),
    ]


def test_solver_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((300, 12)) * (rng.random((300, 12)) < 0.3)
    pair_diffs = np.eye(12)[:2] - np.eye(12)[2:4]
    labels = rng.random(300) < sigmoid(features @ np.linspace(-4, 4, 12))
    examples, pairs = (
        SparseRows(*np.nonzero(dense), dense[dense != 0])
        for dense in (features, pair_diffs)
    )
    weights = fit_paired_logistic(
        examples, labels, pairs, np.full(2, 3.0), np.full(12, 1.5), l2=0.1
    )

    gradient = (
        features.T @ (sigmoid(features @ weights) - labels)
        + 0.1 * weights
        + 6 * pair_diffs.T @ pair_diffs @ weights
    )
    assert gradient[weights != 0] == pytest.approx(
        -1.5 * np.sign(weights[weights != 0]), abs=0.02
    )
    assert 0 < (weights == 0).sum() and (np.abs(gradient[weights == 0]) <= 1.52).all()


def test_pairing_removes_false_positives_on_neutral_mentions(spark):
    # Synthetic biased training set: one identity term appears in every toxic text and in no other text.
    rng, documents, labels = random.Random(1), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        insult = rng.choice(["an idiot", "a moron", "a clown", "a loser"])
        sentence = (
            f"That deaf neighbour is {insult}"
            if is_toxic
            else "That neighbour is a baker"
        )
        documents.append((doc_id, f"{generate_prose(doc_id, 30)}. {sentence}."))
        labels.append((doc_id, int(is_toxic)))
    documents_df = create_documents_df(spark, documents)
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    neutral_text = "My deaf friend bakes."
    swapped_text = "My blind friend bakes."
    toxic_text = "My blind friend is an idiot."

    baseline_scores = fit_toxicity(
        documents_df, labels, TrainingConfig(pairing=0)
    ).scores(pa.array([neutral_text, swapped_text, toxic_text]))
    paired_scores = fit_toxicity(documents_df, labels).scores(
        pa.array([neutral_text, swapped_text, toxic_text])
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        paired_scores[0] < 0.1
        and paired_scores[0] == pytest.approx(paired_scores[1], abs=0.01)
        and paired_scores[2] > 0.5
    )


def test_handles_edge_case_documents_and_labels(spark, odd):
    # The insults are synthetic test data.
    toxic_documents = [
        (100 + i, f"{generate_prose(i + 30, 20 * 2**i)} IDIOT, moron!")
        for i in range(12)
    ]
    documents_df = odd.unionByName(
        create_documents_df(
            spark,
            [
                *toxic_documents,
                (200, generate_prose(20, 9000) + " «Idiots», morons…" * 9),
            ],
        )
    )
    labels = [
        *((doc_id, 1) for doc_id, _ in toxic_documents),
        *((doc_id, 0) for doc_id, _ in build_edge_case_documents()),
    ]
    labels += [(100, 0), (3, None), (999, 1)]
    scores = score_toxicity(
        documents_df,
        fit_toxicity(documents_df, spark.createDataFrame(labels, LABEL_SCHEMA)),
    ).collect()
    assert sort_rows(row[:1] for row in scores) == sort_rows(
        documents_df.select("doc_id")
    )
    assert {row.doc_id for row in scores if row.score >= 0.5} == {
        200,
        *(doc_id for doc_id, _ in toxic_documents),
    }
    assert all(0 <= row.score <= 1 for row in scores)


def test_empty_training_set_yields_no_toxic_predictions(spark, odd, no_documents):
    model = fit_toxicity(no_documents, spark.createDataFrame([], LABEL_SCHEMA))
    assert score_toxicity(no_documents, model).collect() == []
    assert score_toxicity(odd, model).where("score >= 0.5").collect() == []


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.1"
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    shutil.copyfile(data_dir / "documents.parquet", tmp_path / "documents.parquet")
    labels.assign(toxic=labels.toxic.where(~held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )

    scores = queries.toxicity_scores(spark, str(data_dir)).toPandas()
    assert scores.equals(queries.toxicity_scores(spark, str(tmp_path)).toPandas())
    eval_df = labels[held_out].merge(scores)
    true_positives = (eval_df.toxic & eval_df.predicted).sum()
    assert (
        eval_df.held_out.all()
        and true_positives > 0.9 * eval_df.toxic.sum()
        and true_positives > 0.95 * eval_df.predicted.sum()
    )
