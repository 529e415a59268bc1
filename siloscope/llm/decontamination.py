"""Benchmark decontamination of training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each window. Identical windows select
the same k-gram, so joining on the fingerprint yields a hit for every shared span at least one window long. Each hit is
then extended word by word, which removes false positives and makes the result exact. Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from siloscope.llm.columns import (
    count_matches,
    bind_once,
    lower_ascii,
    map_sliding_windows,
    text_or_empty,
    extract_words,
)
from siloscope.llm.steps import stored
from siloscope.operators.skew import adaptive_join

# Matches digits, ASCII letters and all non-ASCII characters. ASCII punctuation and whitespace are delimiters.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}A-Z]+"

_POSITION_BITS = 31
_JOIN_KEYS = ("doc_id", "text_hash")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram_size: int = 5
) -> DataFrame:
    """Report the overlap between each row of ``docs`` (doc_id, text) and ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match is any ``window``
    consecutive words of an item, or the entire item if it is shorter. ``gram_size`` trades off fingerprint count
    against false positives and never changes the result. Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of
    matched words), ``spans`` (maximal half-open ranges of matched words) and the sorted matching ``item_ids``.

    Null text is treated as empty in both inputs. An item with a null id still matches but is not listed, and duplicate
    items are listed once. Document ids may be null or duplicated: each row is evaluated on its own text. Other columns
    are ignored. An empty benchmark produces no matches, and empty ``docs`` produce an empty result.
    """
    keyed_docs = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    doc_matches = keyed_docs.join(
        _find_fingerprint_hits(docs, benchmark, window, gram_size),
        _document_join_condition(),
        "left",
    ).select(
        "doc_id",
        count_matches(col("text"), _WORD_PATTERN).alias("n_words"),
        explode(array(_extend_hits())).alias("matches"),
    )
    positions = transform(
        "matches", lambda match: sequence(match["start"], match["end"] - 1)
    )
    coverage = doc_matches.withColumn(
        "covered", sort_array(array_distinct(flatten(positions)))
    )
    return coverage.select(
        "doc_id",
        "n_words",
        size("covered").cast("long").alias("n_hit"),
        bind_once(col("covered"), _positions_to_spans).alias("spans"),
        sort_array(array_distinct(array_compact("matches.item_id"))).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram_size: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` finds no match, preserving all columns."""
    keyed_docs = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64(text_or_empty()).alias("text_hash")
    )
    joined = keyed_docs.join(
        _find_fingerprint_hits(docs, benchmark, window, gram_size),
        _document_join_condition(),
        "left",
    )
    return (
        joined.withColumn("text", text_or_empty("row.text"))
        .filter(size(_extend_hits()) == 0)
        .select("row.*")
    )


def fingerprints(words: Column, gram_size: int, grams_per_window: int) -> Column:
    """Return the leftmost minimum k-gram hash of each sliding window as (fingerprint, position) structs."""

    def winnow(hashes: Column) -> Column:
        def pack_hash_and_position(gram_hash: Column, position: Column) -> Column:
            return shiftleft(
                shiftright(gram_hash, _POSITION_BITS), _POSITION_BITS
            ).bitwiseOR(position)

        def to_fingerprint(packed: Column) -> Column:
            position = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
            return struct(
                hashes[position].alias("fingerprint"), position.alias("position")
            )

        grams = transform(hashes, pack_hash_and_position)
        return transform(
            (
                grams
                if grams_per_window == 1
                else array_distinct(map_sliding_windows(grams, grams_per_window, least))
            ),
            to_fingerprint,
        )

    return bind_once(
        map_sliding_windows(
            transform(words, lambda word: xxhash64(word)), gram_size, xxhash64
        ),
        winnow,
    )


def _tokenize_text() -> Column:
    return extract_words(lower_ascii(text_or_empty()), _WORD_PATTERN)


def _document_join_condition() -> list[Column]:
    return [col(name).eqNullSafe(col(f"hit_{name}")) for name in _JOIN_KEYS]


def _find_fingerprint_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, gram_size: int
) -> DataFrame:
    """Return the list of ``hits`` for each document that shares a fingerprint with the benchmark."""
    if not 1 <= gram_size <= window:
        raise ValueError("a gram must have at least one word and fit in the window")
    index = stored(_build_benchmark_index(benchmark, window, gram_size))
    match_lengths = [
        length for (length,) in index.select("needed").distinct().collect()
    ] or [window]
    param_sets = sorted(
        {
            _choose_fingerprint_params(length, window, gram_size)
            for length in match_lengths
        }
    )
    winnowed = bind_once(
        _tokenize_text(),
        lambda words: concat(*(fingerprints(words, *params) for params in param_sets)),
    )
    keyed_docs = docs.select(
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    joined = adaptive_join(
        keyed_docs.select(*_JOIN_KEYS, inline(winnowed)),
        index,
        "fingerprint",
        _JOIN_KEYS,
    )
    hit = struct("position", "item_id", "needed", "before", "context")
    return joined.groupBy(*(col(name).alias(f"hit_{name}") for name in _JOIN_KEYS)).agg(
        collect_set(hit).alias("hits")
    )


def _choose_fingerprint_params(
    item_length: int, window: int, gram_size: int
) -> tuple[int, int]:
    """Return the (gram size, grams per window) that guarantee an item is found. Short items require every k-gram."""
    return min(item_length, gram_size), (
        window - gram_size + 1 if item_length >= window else 1
    )


def _build_benchmark_index(
    benchmark: DataFrame, window: int, gram_size: int
) -> DataFrame:
    """Return the benchmark's fingerprints, each with a ``context`` spanning all windows that contain its k-gram."""
    words = col("words")
    match_length = col("needed")
    items = benchmark.select("item_id", explode(array(_tokenize_text())).alias("words"))
    winnowed = when(
        match_length == window,
        fingerprints(words, *_choose_fingerprint_params(window, window, gram_size)),
    )
    for length in range(gram_size, 0, -1):
        winnowed = winnowed.when(
            match_length >= length,
            fingerprints(words, *_choose_fingerprint_params(length, window, gram_size)),
        )
    entries = items.withColumn("needed", least(size(words), lit(window))).select(
        "*", inline(winnowed)
    )
    n_before = least("position", greatest(match_length - gram_size, lit(0)))
    context = array_join(
        F.slice(words, col("position") - n_before + 1, n_before + match_length), " "
    )
    return entries.select(
        "fingerprint",
        "item_id",
        match_length,
        n_before.alias("before"),
        context.alias("context"),
    ).distinct()


def _extend_hits() -> Column:
    """Extend a row's ``hits`` in its ``text``, returning (item_id, start, end) for matches of at least ``needed`` words."""

    def verify_hits(words: Column) -> Column:
        def extend_hit(hit: Column) -> Column:
            context_start = hit["position"] - hit["before"]

            def build_match(is_equal: Column) -> Column:
                sides = reverse(F.slice(is_equal, 1, hit["before"])), F.slice(
                    is_equal, hit["before"] + 1, hit["needed"]
                )
                left, right = (
                    array_position(array_append(side, False), False) for side in sides
                )
                start = hit["position"] - left + 1
                end = hit["position"] + right - 1
                match = struct(
                    hit["item_id"].alias("item_id"),
                    start.alias("start"),
                    end.alias("end"),
                )
                return when(end - start >= hit["needed"], match)

            context = split(hit["context"], " ")
            return bind_once(
                transform(
                    context,
                    lambda word, i: word.eqNullSafe(get(words, context_start + i)),
                ),
                build_match,
            )

        return array_compact(transform("hits", extend_hit))

    return coalesce(
        when(isnotnull("hits"), bind_once(_tokenize_text(), verify_hits)), array()
    )


def _positions_to_spans(covered: Column) -> Column:
    """Merge sorted positions into maximal half-open ranges."""
    starts = F.filter(
        covered, lambda position, i: ~get(covered, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        covered, lambda position, i: ~get(covered, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
