"""Test that each pipeline stage takes effect and leaves clean documents unchanged."""

import random

import pytest

import corpus_pipeline
from siloscope.llm.steps import stored
from siloscope.session import create_small_dataframe
from tests.llm.corpora import to_multiset, generate_text, table, split_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, rows, labels=(), items=()):
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_small_dataframe(spark, items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(2)
    clean_texts = {
        n: "\n".join(generate_text(rng, 30) for _ in range(3)) for n in range(60)
    }
    low_quality_texts = {
        n: generate_text(rng, 80).replace(" ", "## ") for n in range(100, 130)
    }
    benchmark_text = generate_text(rng, 15)
    unique_line = generate_text(rng, 60)
    edge_cases = {
        200: None,
        201: "",
        202: clean_texts[0],
        203: clean_texts[1].split("\n")[0] + "\n" + unique_line,
        204: clean_texts[2].replace("\n", " "),
        205: f"{generate_text(rng, 60)} {benchmark_text}",
        206: generate_text(rng, 20_000, 5_000),
        None: generate_text(rng, 70),
    }
    rows = [
        (n, text, None, [None, "a", "b"][(n or 0) % 3], None)
        for n, text in (clean_texts | low_quality_texts | edge_cases).items()
    ]
    labels = [(n, int(n in clean_texts)) for n in (*range(40), *range(100, 120))]
    corpus_dir = write_corpus(
        spark, tmp_path, [*rows, rows[5]], labels, [(1, benchmark_text), (None, None)]
    )

    docs, remaining_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {
        row[0] for row in rows
    }
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES,
        [{200, 201, *low_quality_texts}, {202}, {204}, {205}],
    ):
        result_df = stored(stage(spark, docs, corpus_dir))
        assert result_df.dtypes == docs.dtypes
        docs, remaining_ids = result_df, remaining_ids - dropped_ids
        assert {row.doc_id for row in docs.collect()} == remaining_ids

    expected = clean_texts | edge_cases | {203: unique_line}
    assert to_multiset(docs.select("text", "n_chars").collect()) == to_multiset(
        (expected[n], len(expected[n])) for n in remaining_ids
    )
    blocks = corpus_pipeline.mixing(spark, docs, corpus_dir).collect()
    assert {doc_id for block in blocks for doc_id in block.doc_ids} == remaining_ids
    n_words = sum(len(split_words(expected[n])) for n in remaining_ids)
    assert sum(len(split_words(block.text)) for block in blocks) == pytest.approx(
        1.5 * n_words, abs=2
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
