"""Five-stage pipeline that turns raw documents into a training data mix.

Quality filtering runs first, so that low-quality documents neither add downstream cost nor count as the first
occurrence of a good line. It is followed by line deduplication, near-duplicate removal, benchmark decontamination
and source mixing. Each stage reads the previous stage's materialized output from the shared folder, so losing an
executor only recomputes work from one stage.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus tables. All but the last
preserve their input columns, including extra ones. All accept nulls in any column and empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from siloscope.llm.decontamination import drop_contaminated
from siloscope.llm.jaccard_join import drop_near_duplicates
from siloscope.llm.line_dedup import drop_similar_lines
from siloscope.llm.mixing import SourceMix
from siloscope.llm.quality_rules import QualityRules
from siloscope.llm.queries import MIX_SETTINGS, source_weights
from siloscope.llm.steps import materialize_result
from siloscope.llm.tables import read_documents, read_quality_labels, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned rules, including null and empty texts. Does not deduplicate."""
    return QualityRules().fit(docs, read_quality_labels(spark, sf_dir)).filter(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words, such as duplicate rows.

    Documents that had no words to begin with are kept. ``n_chars`` is recomputed if present.
    """
    deduped_df = drop_similar_lines(docs, similarity=0.8)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate cluster. Documents without words are all kept."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight and pack them into sharded blocks that list their ``doc_ids``. Null counts as a source."""
    return SourceMix(docs, source_weights, MIX_SETTINGS).blocks()


PIPELINE_STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
