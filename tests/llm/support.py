"""Small test corpora and reference implementations for verifying the operators."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic texts covering edge cases in word splitting and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "?!",
    "word",
    "It's they'LL  we've   'd\r\n x ,y. .5 3,14 a.b,c ",
    "  two  spaces  and  　wide\u0085 ones \x1c\x00 end\n",
    "ÉCOLE é ΣΊΣΥΦΟΣ. İstanbul ǅ 日本語のテキスト、です。 😀👍🏽 𝔘𝔫𝔦 ١٢٣",
    "before<|endoftext|>after, <|startoftext|>.",
    "a" * 3001,
    "=" * 257 + " " * 70 + "0" * 99,
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "text_hash document key count start end position seed hub label draw spans window shard "
    "token_ids n_tokens quality toxicity removed categories fingerprint class_id _place"
).split()


def split_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(_LOWER_CASE))


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents_df(
    spark: SparkSession, rows, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    schema = pa.schema({id_col: pa.int64(), text_col: pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a null id, a duplicate row and a duplicate id."""
    extra_rows = [
        (50, random_text(0, 60_000)),
        (None, "no id"),
        (51, "twice"),
        (51, "twice"),
        (51, "other"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows]


def sorted_row_reprs(rows) -> list[str]:
    return sorted(repr(tuple(row)) for row in rows)
