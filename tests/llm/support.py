"""Helpers and small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df
from tillhouse.llm.tokenizer import Vocabulary

# Names the operators use for their own intermediate and output columns.
CLASHING_COLUMN_NAMES = (
    "assessment band count document draw fingerprint first_slot hash ids is_leader item kept label"
    " leader listed quality row score shard slot spans start text_hash word words"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, with about twenty words per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo pe da é un".split()
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 12))
        words = (
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + "." + rng.choice("  \n"))
        num_words -= length
    return "".join(sentences).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\x0b\x0c "),
    (4, "One"),
    (5, "Two WORDS"),
    (
        6,
        "It's ΟΔΟΣ İ e\u0301 \u0301x 日本語。 🙂 no\xa0break\x00\x1c<|endoftext|> \x01 42",
    ),
    (7, generate_text(7, 30_000)),
    (8, "x" * 20_000),
    (9, generate_text(9, 60)),
    (9, generate_text(9, 60)),
    (9, generate_text(10, 60)),
    (-(2**63), generate_text(11, 60)),
    (2**63 - 1, generate_text(11, 60)),
    (None, generate_text(11, 60)),
    (None, generate_text(12, 60)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``doc_id``/``text`` DataFrame with extra columns to expose name collisions."""
    extra_columns = {name: lit(name) for name in CLASHING_COLUMN_NAMES}
    return (
        create_df(spark, "doc_id bigint, text string", rows)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def reference_encode(
    vocabulary: Vocabulary, texts: Iterable[str | None]
) -> list[bytes]:
    """Encode each full text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, vocabulary.end_id], "<u4").tobytes()
        for encoding in encodings
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
