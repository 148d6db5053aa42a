"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "size",
    "place",
    "score",
    "words",
    "kept",
    "n_words",
    "token_ids",
    "shard",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x00",
    "\xa0",
    "İ ß 📦 e\N{COMBINING ACUTE ACCENT} 漢字",
    "x" * 20_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, n_words):
    syllables = [
        "ka",
        "lo",
        "mi",
        "ten",
        "ur",
        "bé",
        "sto",
        "wa",
        "rin",
        "op",
        "che",
        "du",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_rows(*texts):
    """Return (doc_id, text) rows for the given texts, numbered from 0, followed by edge cases.

    The edge cases cover unusual texts, a very long text, duplicate rows, and null, duplicate and extreme IDs.
    """
    rng = random.Random(0)
    regular_texts = [generate_text(rng, 40) for _ in range(4)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 30_000)]))
    rows += [(-7, regular_texts[0])] * 2 + [(-7, regular_texts[1])]
    return rows + [
        (None, regular_texts[2]),
        (None, None),
        (2**63 - 1, regular_texts[3]),
    ]


def create_corpus_df(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows and append CONFLICTING_COLUMNS."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=False)) for row in rows], SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
