"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter

from siloscope.llm.blocks import BLOCK_BYTES_SETTING
from siloscope.llm.set_join import TILE_POSTINGS_SETTING
from siloscope.operators.components import EDGES_PER_TASK_SETTING
from siloscope.session import create_small_dataframe

# Force the large-scale code paths on small tables: many blocks, split posting lists and no broadcast joins.
LARGE_SCALE_SETTINGS = {
    BLOCK_BYTES_SETTING: "8000",
    TILE_POSTINGS_SETTING: "8",
    EDGES_PER_TASK_SETTING: "60",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}

# Extra column names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = tuple(
    "size block item words kept score row hits lane token host n_removed a.b".split()
)

_VOCABULARY = [
    a + b
    for a in "ba Ko mé ÜL zi 日本 t- x1".split()
    for b in "n ra SS 🙂 o. ppe".split()
]
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_LOWER_ASCII)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, num_words, num_suffixes=40):
    return " ".join(
        rng.choice(_VOCABULARY) + str(rng.randrange(num_suffixes) or "")
        for _ in range(num_words)
    )


def make_near_duplicate(rng, text, num_edits):
    """Return a near-duplicate of ``text`` with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randrange(2)] = [
            generate_text(rng, 1)
        ] * rng.randrange(2)
    return " ".join(tokens)


def generate_edge_case_documents(seed=0):
    """Generate (doc_id, text, source) rows with nulls in each column, empty and very long texts, ties, and duplicate texts and rows."""
    rng = random.Random(seed)
    passage = generate_text(rng, 70)
    boilerplate = generate_text(rng, 12)
    frequent_text = generate_text(rng, 60)
    texts = [
        None,
        None,
        "",
        " \t\n\r\v\f",
        "\n\n",
        "one",
        "ONE",
        "two words",
        "a\u00a0b\u2028c \x00 \x1f",
    ]
    texts += ["w" * 900, "la " * 400]
    texts += [
        "\n".join(
            generate_text(rng, rng.randrange(1, 40)) for _ in range(rng.randrange(1, 6))
        )
        for _ in range(40)
    ]
    texts += [
        f"{boilerplate}\n{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}\n"
        for _ in range(25)
    ]
    texts += [frequent_text] * 10 + [
        make_near_duplicate(rng, frequent_text, rng.randrange(1, 14)) for _ in range(70)
    ]
    texts += [make_near_duplicate(rng, text, 1) for text in texts[11:40]] + [
        generate_text(rng, rng.randrange(1, 7), 1) for _ in range(30)
    ]
    long_text = generate_text(rng, 30_000, 5_000)
    texts += [long_text, make_near_duplicate(rng, long_text, 20)]
    ids = rng.sample(range(-50, 5_000), len(texts))
    sources = ["web", "web", "web", "Books", "é", "", None]
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in zip(ids, texts)]
    null_id_rows = [(None, generate_text(rng, 60), "web"), (None, frequent_text, None)]
    return [
        *rows,
        rows[45],
        rows[45],
        *null_id_rows,
        (ids[46], generate_text(rng, 55), "é"),
    ]


def table(spark, rows, schema="doc_id long, text string, source string"):
    """Create a multi-partition DataFrame from ``rows``, adding the ``CONFLICTING_COLUMN_NAMES`` columns."""
    extended_schema = ", ".join(
        [schema, *(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)]
    )
    return create_small_dataframe(
        spark, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows], extended_schema
    ).repartition(3)


def to_multiset(rows):
    """Convert rows to a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows))


def meets_jaccard_threshold(left, right, threshold_percent):
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
