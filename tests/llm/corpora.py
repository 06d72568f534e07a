"""Small test corpora. All texts are synthetic."""

import random
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tripcast.llm.tokens import vocabulary_path
from tripcast.schemas import BIGINT, STRING, struct_of
from tripcast.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = struct_of(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    """row_id row_hash _row_id _ROW_HASH finding found _found _salt _text words line
    leaf count start length hashes fingerprint row rest kept n_words group score label votes terms
    ids part piece matches _rejected _dropped_lines a.b c`d""".split()
)


def generate_text(seed, words=80, per_line=20, letters=string.ascii_lowercase):
    """Generate lines of random words; texts from different seeds share no phrases."""
    rng = random.Random(seed)
    tokens = ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(words)]
    return "\n".join(
        " ".join(tokens[start : start + per_line])
        for start in range(0, words, per_line)
    )


# Null, empty, blank, non-ASCII and very long texts; null, duplicate and extreme ids; duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n "),
    (4, "One"),
    (
        5,
        "Ünï ÇÖDÉ 漢字かな 😀😀 no\u00a0break\u2028sep \x00 it's <|endoftext|>  12,5.\x0b x",
    ),
    (6, generate_text("long", 30_000, per_line=9000)),
    (7, "x" * 20_000),
    (8, generate_text("twice")),
    (8, generate_text("twice")),
    (9, generate_text("same id")),
    (9, generate_text("other text")),
    (None, generate_text("no id"), None, None),
    (None, None, None, None),
    (-(2**63), generate_text("lowest"), None),
    (2**63 - 1, generate_text("highest"), "en", None),
]


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    """Add columns with conflicting names, typed as maps so they cannot be hashed or sorted."""
    map_col = create_map(lit("own"), lit(1))
    return df.select(
        "*",
        *[
            map_col.alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def assert_extra_columns_preserved(result_df, input_df):
    assert result_df.columns == input_df.columns
    rows = result_df.collect()
    assert all(
        row[name] == {"own": 1} for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return [row[: len(DOCUMENTS_SCHEMA)] for row in rows]


def read_parquet_rows(data_dir, table_name="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def reference_token_ids(vocabulary, texts, end_id):
    """Encode each text directly with the tokenizers library and append ``end_id``."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def assert_matches_sql(result_df, query, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
