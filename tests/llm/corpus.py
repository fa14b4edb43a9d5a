"""Small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.types import StructType

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th he in ing wh ly ed ou sh ble",
    "de": "sch ung keit ei ü ä ß pf tz ge",
    "fr": "eau eux é è ç oi ai ment elle ê",
    "es": "ción ñ ll rr ado os as ó í que",
}

# Column names that the operators use internally, plus some that need escaping.
CONFLICTING_COLUMNS = (
    "key content words spans start end hash size rows copies copy weight position slice first label shape ruling "
    "folder above found cuts lot _carried_0 _bucket _salt a.b `quoted`"
).split()


def generate_text(seed, num_words, lang="en"):
    """Generate random pseudo-words from syllables typical of ``lang``."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def table(spark, ddl, rows):
    """Create a DataFrame from tuples, padding missing trailing fields with nulls."""
    schema = StructType.fromDDL(ddl)
    return create_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df):
    """Append ``CONFLICTING_COLUMNS``, each filled with its own name."""
    arrow_table = df.toArrow()
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * arrow_table.num_rows, pa.string())
        )
    renamed_table = arrow_table.rename_columns(
        [f"c{i}" for i in range(arrow_table.num_columns)]
    )
    return df.sparkSession.createDataFrame(renamed_table).toDF(
        *arrow_table.column_names
    )


def assert_conflicting_columns_preserved(result_df):
    rows = result_df.toArrow().to_pylist()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
