"""End-to-end tests for the corpus pipeline."""

import random

import corpus_pipeline
from landloom.llm.tables import SCHEMAS, load_corpus_tokenizer
from tests.llm.texts import EDGE_CASE_TEXTS, random_prose, with_clashing_columns


def write_input_tables(spark, folder, texts, labels):
    rows = [
        (i, text, None, [None, "web", "books"][i % 3], text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows + rows[:9], SCHEMAS["documents"])
    )
    docs_df.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The toxic word and the email address are synthetic.
    base_texts = [
        " ".join(random.Random(seed).choices(random_prose(0, 200).split(), k=100))
        for seed in range(200)
    ]
    texts = [text + " grobnik" * (i % 10 == 0) for i, text in enumerate(base_texts)]
    texts += [
        base_texts[1],
        base_texts[2] + " more",
        random_prose(1, 60) + " mail me@example.org",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = write_input_tables(
        spark, tmp_path, texts, [(i, 1, int(i % 10 == 0)) for i in range(150)]
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, masked, mixed, encoded = stage_outputs

    non_toxic_ids = {i for i in range(len(texts)) if i % 10 or i >= 200}
    assert {row.doc_id for row in filtered} == non_toxic_ids
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        non_toxic_ids - {200, 201}
    )
    masked_texts = {row.doc_id: row.text for row in masked}
    assert masked_texts == {row.doc_id: row.text for row in deduplicated} | {
        202: random_prose(1, 60) + " mail <EMAIL>"
    }
    assert set(mixed) <= set(masked) and 1.35 < len(mixed) / len(masked) < 1.65
    vocab = load_corpus_tokenizer().tokens.to_pylist()
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    for row in encoded:
        assert b"".join(vocab[token_id] for token_id in row.token_ids).decode() == (
            masked_texts[row.doc_id] or ""
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "token_ids", "n_tokens")
        .collect()
        == []
    )
