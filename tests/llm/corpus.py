"""Small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside import schemas
from quayside.sources.tables import create_local_df

DOCUMENTS = schemas.columns(
    doc_id=schemas.LONG, text=schemas.STRING, lang=schemas.STRING, source=schemas.STRING
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  Two\u00a0words,\u2003no;\x1cthree \x85 ",
    "It's İSTANBUL's ΟΔΟΣ, STRAßE! e\u0301 J\u030c. İ. 12,5% 你好 🙂",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>. \x00",
    "a" * 3000 + " " + "ab" * 1500 + "!" * 200,
]

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "row score features ids decoded keys cut place version words blocks kept size offset group".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, letters: int = 5) -> str:
    rng = random.Random(seed)
    lengths = (rng.randint(letters - 2, letters + 2) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=length)) for length in lengths
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return (
        create_local_df(spark, padded_rows, DOCUMENTS)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("x")))
        .repartition(3)
    )


def tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def get_reference_token_ids(
    texts: Iterable[str | None], tokenizer_file: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
