"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé İSTANBUL ΣΑΣ 😀 漢字 é \xa0   \x00 ￿",
    "it's  a\n\n<|endoftext|> test's,\tend.. 1234 ",
    "x" * 20_000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    bucket bytes content count digest draw facts found group hits ids kept label length level name
    node offset payload piece position rank root row_key rows score serial size value weight width
""".split()


def documents(spark, texts, ids=None, partitions=3):
    """Build a documents DataFrame from `texts`, with ids starting at 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def with_clashing_columns(df):
    extra_columns = {name: F.lit("theirs") for name in CLASHING_COLUMNS}
    return df.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


def prose(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def decode_token_ids(blob):
    return np.frombuffer(blob, "<u4").tolist()
