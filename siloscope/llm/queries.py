"""Predefined reports, each applying one operator with its production settings to a full corpus table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    try_element_at,
    when,
)

from siloscope.llm.decontamination import find_contamination
from siloscope.llm.jaccard_join import near_duplicate_groups
from siloscope.llm.language_model import score_texts
from siloscope.llm.line_dedup import remove_similar_lines
from siloscope.llm.mixing import SourceMix, MixSettings
from siloscope.llm.quality_classifier import SubwordClassifier
from siloscope.llm.quality_rules import QualityRules
from siloscope.llm.steps import stored, materialize_result
from siloscope.llm.suffix_dedup import remove_repeated_passages
from siloscope.llm.tables import read_documents, read_quality_labels, read_table
from siloscope.llm.url_filter import (
    classify_urls,
    compile_site_rules,
    compile_wildcard_rules,
)
from siloscope.llm.warc import assemble_captures, read_records, write_archives
from siloscope.operators.skew import salted_join
from siloscope.session import create_small_dataframe
from siloscope.sources.scratch import scratch_folder

# Crawl policy rules as (verdict, host, path).
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# URL keywords for advertising, gambling, pharma and adult sites, blocked unless a site rule matches.
SPAM_PATTERNS = (
    "^ads^",
    "^adserver^",
    "^bets^",
    "^casino^",
    "^poker^",
    "^pills^",
    "^viagra^",
    "^porn^",
    "^xxx^",
)

MIX_SETTINGS = MixSettings(budget=1.5, max_repeats=2)
QUALITY_CUTOFF = 0.7


def source_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1 in source order."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on six of seven corpus folds."""
    return score_texts(
        read_documents(spark, data_dir), learn_from=~_is_held_out(folds=7)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 400+ bytes and report per-document removal counts and a hash of the kept bytes."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 1.5x the corpus size, using each at most twice."""
    return SourceMix(
        read_documents(spark, data_dir), source_weights, MIX_SETTINGS
    ).usage()


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has at least 80% Jaccard similarity to an earlier line in the corpus."""
    return remove_similar_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), similarity=0.8
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and report each page's payload metadata and revisit target."""

    def round_trip_pages() -> DataFrame:
        archive_dir = f"{scratch_folder(spark)}/archives"
        write_archives(read_table(spark, data_dir, "pages"), archive_dir)
        records = stored(
            read_records(spark, archive_dir).withColumn(
                "payload", lit(None).cast("binary")
            )
        )
        return assemble_captures(records).select(
            try_element_at(get("metadata", 0)["fields"], lit("page-id"))
            .cast("long")
            .alias("page_id"),
            coalesce("original.payload_bytes", "response.payload_bytes").alias(
                "payload_bytes"
            ),
            coalesce("original.payload_digest", "response.payload_digest").alias(
                "payload_digest"
            ),
            "record_type",
            coalesce("original.capture_id", "capture_id").alias("holder"),
            "capture_id",
            "target_uri",
            col("request.start_line").alias("request_line"),
        )

    pages = materialize_result(spark, round_trip_pages)
    originals = pages.filter("record_type = 'response'").select(
        "holder", col("page_id").alias("holder_id")
    )
    refers_to = when(col("record_type") == "revisit", col("holder_id")).alias(
        "refers_to"
    )
    return salted_join(pages, originals, "holder", "capture_id", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
        "target_uri",
        "request_line",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, including matched word and item counts."""
    matches = find_contamination(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. A site ``rule`` takes precedence over a spam ``pattern``; the default is allow."""
    sites = compile_site_rules(
        create_small_dataframe(
            spark, SITE_RULES, "verdict string, host string, path string"
        )
    )
    spam = create_small_dataframe(
        spark,
        (("block", pattern) for pattern in SPAM_PATTERNS),
        "verdict string, pattern string",
    )
    verdicts = classify_urls(
        read_table(spark, data_dir, "pages"),
        sites.unionByName(compile_wildcard_rules(spam)),
    )
    is_site_rule = col("priority") >= 0
    rule = when(is_site_rule, col("rule"))
    pattern = when(~is_site_rule, col("rule"))
    return verdicts.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 90% Jaccard similarity of three-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, similarity=0.9
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of four folds from training."""
    docs = read_documents(spark, data_dir)
    model = SubwordClassifier.fit(
        docs, read_quality_labels(spark, data_dir).filter(~_is_held_out(folds=4))
    )
    score = col("probabilities")[1]
    predicted = (score >= QUALITY_CUTOFF).cast("int").alias("predicted")
    return model.predict(docs).select(
        "doc_id",
        _is_held_out(folds=4).alias("held_out"),
        score.alias("score"),
        predicted,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs = read_documents(spark, data_dir)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = (
        QualityRules().fit(docs, read_quality_labels(spark, data_dir)).judge(docs)
    )
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def _is_held_out(folds: int) -> Column:
    """Return a predicate selecting one of ``folds`` hash buckets of doc_id. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
