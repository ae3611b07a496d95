"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.datasets import make_arrow_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row row_key text_hash words lines spans kept score start count node root stratum quality toxic
    n_words term position word serial masked length ids offset component_id contaminated""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    columns = make_arrow_table(schema, []).column_names
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from (doc_id, text[, lang]) rows, adding null and conflicting columns."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return table(spark, schema, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def read_table(data_dir: str, name: str = "documents") -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_texts(data_dir: str, name: str = "documents") -> list[tuple[int, str]]:
    arrow_table = read_table(data_dir, name)
    return list(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def words(seed: int, count: int) -> list[str]:
    """Generate random words with almost no overlap between different seeds."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(4, 7))) for _ in range(count)]


def generate_text(seed: int, word_count: int = 80) -> str:
    return " ".join(words(seed, word_count))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
