"""Helpers for building small test corpora. All text in these tests is synthetic."""

import os
import random
import re
from functools import cache

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row digest verdict fingerprint first pool start token host n_tokens kind json".split()

_SYLLABLES = "ka lo mi ren tus vé da por sin ul".split()
_STOP_WORDS = "the of and to in".split()


def prose(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.25 else synthetic_word

    return " ".join(generate_word() for _ in range(num_words))


# Nulls, blanks, a duplicate row, a duplicate ID, unusual whitespace, a special token and long text.
EDGE_CASE_DOCUMENTS = [
    (7, prose(1)),
    (7, prose(1)),
    (7, prose(2)),
    (None, prose(3)),
    (None, None),
    (-4, ""),
    (2, None),
    (3, " \t\n\x0b\x0c\r "),
    (5, "One"),
    (6, "It's  two\u00a0 spaces,\n\n\u2003 ÀÉ 漢字 🪐<|endoftext|> x.'s \x00 end "),
    (1 << 40, prose(4, 30_000)),
]


def make_df(spark, rows, schema: str = "doc_id bigint, text string"):
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_cols = (f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).coalesce(2).selectExpr("*", *extra_cols)


def in_order(rows) -> list[tuple]:
    """Sort expected rows with nulls first, matching ``tests.support.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
