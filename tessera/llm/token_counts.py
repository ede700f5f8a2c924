"""Token counts of whole texts, for any tokenizer file of the ``tokenizers`` library.

Only lengths leave the Python workers. Texts are encoded in batches of about equal bytes. Where
the tokenizer drops white space, no token can span it, so texts are split there and each distinct
word of a batch is encoded once. That makes long texts as cheap as short ones. For tokenizers with
the common steps below, plain words are also split into their parts here, and only distinct parts
reach the tokenizer's model.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructType

from tessera.llm.words import text_slices
from tessera.sources.tables import read_table

BATCH_BYTES = 16 << 20
ENCODE_ROWS = 10_000
VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
# Steps that put texts in lower case and cut them into runs of letters, digits and runs of the rest.
LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
PARTS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
# The same cut for plain words: printable ASCII without the sign that begins every added token.
PLAIN = r"^[!-;=-~]+$"
PLAIN_PARTS = r"('s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+)"


@functools.lru_cache(maxsize=2)
def load_tokenizer(description: str):
    """The tokenizer, and whether white space and the parts of plain words may be split without changing the count."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    splits = not ids(" \n\t") and ids("one 2\ntwo") == ids("one") + ids("2") + ids("two")
    steps = json.loads(description)
    return tokenizer, splits, (splits and steps["normalizer"] == LOWER_CASE and steps["pre_tokenizer"] == PARTS
                               and all(token["content"].startswith("<") for token in steps["added_tokens"]))


def sums_of_lists(lists: pa.Array, count: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum of ``count`` over each list of strings; each distinct string is counted once."""
    distinct = lists.flatten().dictionary_encode()
    sums = np.concatenate(([0], np.cumsum(count(distinct.dictionary)[distinct.indices.to_numpy()])))
    return np.diff(sums[lists.offsets.to_numpy() - lists.offsets[0].as_py()])


def lengths(texts: pa.Array, description: str) -> np.ndarray:
    """The number of tokens of each text, without begin, end or other added tokens."""
    tokenizer, splits, splits_words = load_tokenizer(description)

    def count(texts: pa.Array) -> np.ndarray:
        found = [len(encoding) for first in range(0, len(texts), ENCODE_ROWS)
                 for encoding in tokenizer.encode_batch_fast(
                     texts.slice(first, ENCODE_ROWS).to_pylist(), add_special_tokens=False)]
        return np.array(found, dtype=np.int64)

    def count_parts(parts: pa.Array) -> np.ndarray:
        tokenize = tokenizer.model.tokenize
        return np.array([len(tokenize(part)) for part in parts.to_pylist()], dtype=np.int64)

    def count_words(words: pa.Array) -> np.ndarray:
        plain = pc.match_substring_regex(words, PLAIN)
        parts = pc.replace_substring_regex(pc.ascii_lower(words.filter(plain)), PLAIN_PARTS, r"\1 ")
        found = np.empty(len(words), dtype=np.int64)
        is_plain = plain.to_numpy(zero_copy_only=False)
        found[is_plain] = sums_of_lists(pc.ascii_split_whitespace(parts), count_parts)
        found[~is_plain] = count(words.filter(pc.invert(plain)))
        return found

    if not splits:
        return count(texts)
    return sums_of_lists(pc.ascii_split_whitespace(texts), count_words if splits_words else count)


def token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` in place of its text, counted over the whole text.

    Null and empty texts have no tokens. Special tokens spelled out in a text count as the
    tokenizer's own default has it. A column ``n_tokens`` of ``docs`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("n_tokens")
    kept = [c for c in docs.columns if c != text]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(text), "")
            parts = [lengths(texts.slice(first, after - first), description.value)
                     for first, after, _, _ in text_slices(texts, BATCH_BYTES)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.concatenate(parts))], names=[*kept, "n_tokens"])

    return docs.mapInArrow(count, StructType([*docs.select(*kept).schema]).add("n_tokens", LongType()))


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return token_counts(docs, vocabulary_path()).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
