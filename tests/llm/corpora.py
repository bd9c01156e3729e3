"""Helpers for building small synthetic test corpora."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from shufflescope.llm.tables import CORPUS_SCHEMAS
from shufflescope.operators.batches import arrow_schema
from shufflescope.sources.literals import create_dataframe

_SYLLABLES = [
    "ba",
    "cé",
    "di",
    "fo",
    "gu",
    "ha",
    "ji",
    "kö",
    "lu",
    "ma",
    "ne",
    "pi",
    "ro",
    "sa",
    "tu",
    "vi",
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = """
    bucket cell component content count digest fingerprint first key length levels line_no lines lot original_id other
    part payload piece place position row seed slice tile tokens unnumbered version
""".split()


def generate_words(rng, count):
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(seed, num_words=120):
    """Generate capitalized twelve-word sentences, two per line."""
    words = generate_words(random.Random(seed), num_words)
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 2]) for start in range(0, len(sentences), 2)
    )


def plain_words(text):
    """Tokenize text into lowercase words without punctuation, in pure Python."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def with_conflicting_columns(df):
    """Add columns whose names collide with internal columns, and one whose name needs quoting."""
    extra_columns = [
        name for name in [*_INTERNAL_COLUMN_NAMES, "a.b"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def documents(spark, rows):
    """Create a two-partition DataFrame from ``(doc_id, text)`` rows, with conflicting columns added."""
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id BIGINT, text STRING").coalesce(2)
    )


def write_corpus(data_dir, **tables):
    """Write the corpus tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, spark_schema in CORPUS_SCHEMAS.items():
        schema = arrow_schema(spark_schema)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)
