import re
from math import log2, sqrt

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    FUNCTION_WORDS,
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    build_edge_case_documents,
    generate_prose,
    read_stored_documents,
)
from touchline.llm import queries
from touchline.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
    score_quality,
)


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [
        (seed, generate_prose(seed, 400, lang), lang)
        for lang in FUNCTION_WORDS
        for seed in range(20)
    ]
    return spark.createDataFrame(
        [*rows, (99, generate_prose(99, 400), "rare")],
        "doc_id bigint, text string, lang string",
    )


@pytest.fixture(scope="module")
def references(two_languages):
    return fit_references(two_languages, common_words=8)


def compute_expected_base_metrics(documents) -> list[tuple]:
    counts = [
        (doc_id, *brute_force.compute_base_quality_counts(text))
        for doc_id, text in documents
    ]
    return sort_rows(
        (*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in counts
    )


def test_jensen_shannon_distance():
    distances = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 9], [5, 0, 0]]), [0.5, 0.5, 0]
    )
    assert distances == pytest.approx([0, 1, sqrt(1.5 - 0.75 * log2(3))])


def test_references_contain_function_words_per_language(two_languages, references):
    assert {ref.lang: set(ref.common_words) for ref in references} == {
        k: set(v) for k, v in FUNCTION_WORDS.items()
    }
    for reference in references:
        assert (
            sum(reference.class_shares)
            == pytest.approx(1)
            == sum(reference.word_shares)
        )
        assert reference.word_shares[-1] == pytest.approx(0.75, abs=0.02)
    assert fit_references(two_languages.repartition(5), common_words=8) == references
    assert [
        reference.lang for reference in fit_references(two_languages.drop("lang"))
    ] == [""]
    with pytest.raises(ValueError, match="more than 1"):
        fit_references(two_languages, max_languages=1)


def test_distance_checks_reject_low_quality_text_that_passes_base_rules(
    spark, references
):
    clean_text = generate_prose(100, 300)
    # Synthetic low-quality texts: all caps, digits and symbols inside words, and a word list without function words.
    low_quality_texts = [
        clean_text.upper(),
        re.sub("[klrm]", "4=2", clean_text),
        " ".join(w for w in clean_text.split() if len(w) > 5),
    ]
    documents = list(
        enumerate([clean_text, generate_prose(7, 60, "de"), *low_quality_texts])
    )
    rows = sorted(
        score_quality(create_documents_df(spark, documents), references).collect()
    )
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True, True, False, False, False]
    assert [row.nearest_lang for row in rows[:2]] == ["en", "de"]
    assert (
        rows[2].word_distance == rows[0].word_distance and rows[4].char_distance < 0.1
    )


def test_short_texts_skip_distance_checks(spark, references):
    rules = QualityRules(min_words=1)
    (row,) = score_quality(
        create_documents_df(spark, [(1, "BUY 4 NOW!!!")]), references, rules
    ).collect()
    assert (row.kept, row.nearest_lang, row.char_distance, row.word_distance) == (
        True,
        None,
        None,
        None,
    )


def test_language_without_reference_skips_distance_checks(spark, references):
    greek_text = generate_prose(3, 300).translate(str.maketrans("aeiou", "αειου"))
    rows = [(1, greek_text, "el"), (2, greek_text, "en"), (3, greek_text, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert [row.doc_id for row in drop_low_quality(docs, references).collect()] == [1]


def test_scores_and_filters_edge_case_rows(odd):
    references = fit_references(odd)
    scores = score_quality(odd, references).collect()
    assert sort_rows(row[:7] for row in scores) == compute_expected_base_metrics(
        build_edge_case_documents()
    )
    assert all(
        row.kept != row.base_failed
        for row in [*scores, *score_quality(odd, []).collect()]
    )

    filtered_df = drop_low_quality(odd, references)
    assert sort_rows(filtered_df.select("doc_id")) == sort_rows(
        row[:1] for row in scores if row.kept
    )
    assert_extra_columns_preserved(filtered_df)


def test_handles_empty_input_and_blank_texts(spark, no_documents, references):
    blank_df = create_documents_df(spark, [(1, None), (2, " ")])
    assert fit_references(no_documents) == fit_references(blank_df) == []
    assert (
        score_quality(no_documents, references).collect()
        == drop_low_quality(blank_df, references).collect()
        == []
    )


def test_query_agrees_with_quality_labels(spark, sample):
    scores = queries.quality_verdicts(spark, sample).collect()
    assert sort_rows(row[:7] for row in scores) == compute_expected_base_metrics(
        read_stored_documents(sample)
    )
    labels = dict(
        spark.read.parquet(f"{sample}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    assert (
        np.mean(
            [
                row.kept
                for row in scores
                if labels.get(row.doc_id) == 1 and not row.base_failed
            ]
        )
        > 0.99
    )
    assert np.mean([row.kept for row in scores if labels.get(row.doc_id) == 0]) < 0.1
