"""Small test corpora. All texts, chats and personal details are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe, write_parquet

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    count rank row size score label spans node leader component kept copies draw part doc
    start end length offset piece ids target name held_out lang_pred x match pivot floor messages
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "12345 !!! ...",
    "Two Words  and wide 　 spaces \n\n",
    "🌶 नाश्ता Привет мир, 東京. İstanbul ß\x00",
    "it's <|endoftext|> he'll  say,,, \\<|im_end|> e.g. 3.14,15",
]


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate `count` random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=6)) for _ in range(count)
    ]


def make_long_text(num_words: int = 60_000) -> str:
    """Generate a text much longer than any batch or block size used to process it."""
    rng = random.Random(0)
    return "\n".join(" ".join(random_words(rng, 10)) for _ in range(num_words // 10))


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> tuple:
    """Build a row for the documents table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of `make_document(*row)` for each row, with `CONFLICTING_COLUMNS` added."""
    return with_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, [make_document(*row) for row in rows])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` to `df`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def read_table(data_dir: str, table: str) -> list[dict]:
    """Read a table from a dataset directory without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_corpus(output_dir: Path, docs=(), labels=(), vectors=(), turns=()) -> str:
    """Write a corpus dataset to `output_dir`. Omitted tables are written empty."""
    write_parquet(
        output_dir / "documents.parquet",
        DOCUMENT_SCHEMA,
        [make_document(*row) for row in docs],
    )
    write_parquet(output_dir / "labels.parquet", LABEL_SCHEMA, labels)
    write_parquet(output_dir / "conversations.parquet", TURN_SCHEMA, turns)
    embeddings = {
        "vec_id": pa.array([vec_id for vec_id, _ in vectors], pa.int64()),
        "embedding": pa.array(
            [vector for _, vector in vectors], pa.list_(pa.float32())
        ),
    }
    pq.write_table(pa.table(embeddings), output_dir / "embeddings.parquet")
    return str(output_dir)
