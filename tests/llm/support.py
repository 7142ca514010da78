"""Test corpora and helpers. All texts are synthetic, and some are deliberately malformed."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nightkeep.llm.tokenizing import resolve_tokenizer_path
from nightkeep.sources.scratch import create_local_df

BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")
WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "two  spaces,   three and two at the end  ",
    "line\nbreaks\n\n\r\n\ttabs \n and it's 12345 o'clock'll",
    "no\u00a0break \u00a0 wide\u3000 \u2003space \u0085next \x1cseparator \x00nul",
    "Straße İstanbul ΟΔΟΣ e\u0301 \u0301 한글 \u1112\u1161\u11ab 😀👍🏽 \ufeffmark",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>\n\n<|endoftext|>",
    "a" * 30_000,
    "a very long text with many words. " * 6_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row ids start length pool doc_key digest run claim best uid bucket slot rules spans masked "
    "place kept quality label chances host shard blocks code rank score count"
).split()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts with unique ids, plus a duplicate row, a reused id and null ids."""
    rows = [(3 * index - 5, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (100, "same"),
        (100, "same"),
        (100, "other"),
        (None, "no id"),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    df = create_local_df(spark, list(rows), "doc_id long, text string")
    return with_conflicting_columns(df.repartition(n_partitions))


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def make_random_words(rng: random.Random, n_words: int) -> list[str]:
    return [f"w{rng.randrange(50_000)}" for _ in range(n_words)]


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode_with_reference(path: str, text: str | None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
