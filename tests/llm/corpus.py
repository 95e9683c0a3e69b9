"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import tracemalloc
from collections.abc import Callable, Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_multiset, collect_dicts, make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that collide with the operators' internal or output columns, or that may need quoting in SQL.
COLLIDING_COLUMNS = (
    "row key count size length start end digest place host page line block script band position target "
    "score kept ids n_words passages kept_bytes _result _result_key _salt _word _bits a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    " padded\ttext \r\n with\x0b\x0cspaces  ",
    "no break or\x1cother\x85spaces",
    "Ünïcödé 明美子の文章。😀👍🏽 \x00 ﬁ①",
    "<|endoftext|> <s> </s> it's they'll 12345",
]


def make_text(num_words: int, seed: int = 0) -> str:
    """Generate words from random syllables. Texts with different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllables = (
        "an ble con de er for ing ish ly ment or pre re ste th tion un ver é".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int = 0) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.choice([0, 1, 1])
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame from texts or partial rows. ``doc_id`` defaults to the row index."""
    partial_rows = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            {"doc_id": n, "lang": "en", "source": "a"} | row
            for n, row in enumerate(partial_rows)
        ],
    )


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``COLLIDING_COLUMNS`` with the sentinel value "mine"."""
    return docs.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("mine")))


def assert_colliding_columns_preserved(rows: list[dict], *output_columns: str) -> None:
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in set(COLLIDING_COLUMNS) - set(output_columns)
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts sorted by ``doc_id``, nulls last."""
    return sorted(
        collect_dicts(df),
        key=lambda row: (row["doc_id"] is None, row["doc_id"], str(row.get("text"))),
    )


def read_texts(data_dir) -> list[str | None]:
    """Read document texts in ``doc_id`` order. IDs are assumed to be sequential from 0."""
    return [
        text
        for (text,) in duckdb.sql(
            f"SELECT text FROM '{data_dir}/documents.parquet' ORDER BY doc_id"
        ).fetchall()
    ]


def assert_matches_sql(df: DataFrame, data_dir, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert collect_multiset(df) == collect_multiset(expected)


def make_long_documents(spark: SparkSession) -> DataFrame:
    """Build 4,000 distinct documents of 1,000 numbers each. Those with odd IDs are labeled ``toxic`` and end in "grub"."""
    numbers_expr = "transform(sequence(1, 1000), n -> string(pmod(hash(id, n), 3000)))"
    text_expr = f"concat_ws(' ', {numbers_expr}, if(id % 2 = 1, 'grub', NULL)) AS text"
    return spark.range(4000).selectExpr(
        "id AS doc_id", text_expr, "'en' AS lang", "'a' AS source", "id % 2 AS toxic"
    )


def measure_peak_memory_mb(func: Callable):
    """Call ``func`` and return its result and its peak traced memory in this process, in MiB."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1024**2
    finally:
        tracemalloc.stop()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
