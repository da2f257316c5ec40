from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    build_edge_case_documents,
    generate_prose,
)
from touchline.storage.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark):
    long_text = generate_prose(60, 3000)
    shared_passage = generate_prose(61, 55)
    # Synthetic cases: low-quality text, an exact duplicate, a near duplicate and a shared passage.
    injected_docs = {
        100: generate_prose(62, 200).replace(" ", "### "),
        101: long_text,
        102: long_text,
        103: f"{long_text} Thanks.",
        104: f"{generate_prose(63, 80)}!{shared_passage}",
        105: f"{shared_passage}?{generate_prose(64, 80)}",
    }
    docs = create_documents_df(
        spark, [*build_edge_case_documents(), *injected_docs.items()]
    ).withColumn("n_chars", F.lit(None).cast("long"))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        assert_extra_columns_preserved(docs.drop("n_chars"))
        stage_outputs.append(
            {
                row.doc_id: row.text
                for row in docs.collect()
                if row.doc_id in injected_docs
            }
        )

    assert [sorted(output) for output in stage_outputs[:3]] == [
        [101, 102, 103, 104, 105],
        [102, 103, 104, 105],
        [102, 104, 105],
    ]
    assert stage_outputs[3] == {
        102: long_text,
        104: f"{generate_prose(63, 80)}!",
        105: f"?{generate_prose(64, 80)}",
    }
    final_rows = docs.collect()
    clean_texts = {
        text
        for _, text in build_edge_case_documents()
        if text and len(set(text.split())) >= 40
    }
    assert sorted(
        row.text for row in final_rows if row.doc_id not in injected_docs
    ) == sorted(clean_texts)
    assert all(row.n_chars == len(row.text) for row in final_rows)

    chunks_df = corpus_pipeline.packing(spark, docs, "")
    token_counts = [
        len(ids) + 1
        for ids in brute_force.encode_with_reference_tokenizer(
            "byte_bpe_50k.json", [row.text for row in final_rows]
        )
    ]
    expected = zip((row.doc_id for row in final_rows), token_counts)
    assert sort_rows(
        chunks_df.where("start = 0").select("doc_id", "doc_tokens")
    ) == sort_rows(expected)
    assert chunks_df.selectExpr(
        "sum(length)", "sum(octet_length(ids)) DIV 4"
    ).first() == (sum(token_counts), sum(token_counts))


def test_run_packs_sequences_efficiently(spark, data_root):
    chunks_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    totals_df = chunks_df.selectExpr(
        "count_if(start = 0)", "max(sequence_id) + 1", "sum(length)"
    )
    num_documents, num_sequences, num_tokens = totals_df.first()
    assert 120 < num_documents < 189 and num_tokens > 0.97 * 2048 * num_sequences


def test_handles_empty_input(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
