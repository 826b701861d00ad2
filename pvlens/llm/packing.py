"""Pack tokenised documents into fixed-length training sequences by concatenate and cut.

The first pass tokenises every text once, stores the ids and adds them up per
partition.  Prefix sums over those totals, one number per task, give each
document its place in one long row of tokens.  The second pass cuts that row
every ``length`` tokens, so only the very last sequence can be short.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlens.llm.bytesops import text_slices
from pvlens.llm.stored import stored

SEQUENCE_TOKENS = 2048
#: Closes every document.
END_ID = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: What the vocabulary reads as one special token wherever a text holds it, and its id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def _id_rows(arrays: list[np.ndarray]) -> pa.Array:
    """A binary column holding each array's bytes."""
    offsets = np.concatenate(([0], np.cumsum([a.nbytes for a in arrays]))).astype(np.int64)
    data = np.concatenate(arrays) if arrays else np.zeros(0, np.uint8)
    whole = pa.Array.from_buffers(pa.large_binary(), len(arrays), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])
    return whole.cast(pa.binary()) if offsets[-1] < 2**31 else whole


def tokenize(docs: DataFrame, ranks_path: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of every text, with each document's place in its partition.

    Returns ``doc_id``, ``part``, ``before`` (tokens ahead of it in the partition),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).  A null or empty text
    has the end id alone.  The text of a special token counts as that token.
    """

    def encode(batches):
        encoding, part, before = _encoding(ranks_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4")
        for rows in text_slices(batches):
            ids = [
                np.array([*encoding.encode(text, allowed_special="all"), end_id], "<u4") if text else end
                for text in rows.column("text").to_pylist()
            ]
            sizes = np.array([len(x) for x in ids], np.int64)
            ahead = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(ahead), pa.array(sizes), _id_rows(ids)],
                names=["doc_id", "part", "before", "n_tokens", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, part int, before long, n_tokens long, ids binary"
    )


def concatenate_and_cut(tokens: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut stored token rows into the pieces that fill sequences of ``length`` tokens.

    ``tokens`` comes from :func:`tokenize` and must be stored, as both passes read
    it.  Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``padded_length``: ``length``, or the sequence's own size where
    that is a power of two.  Every id lies in exactly one piece.
    """
    totals = {r.part: r.total for r in tokens.groupBy("part").agg(F.sum("n_tokens").alias("total")).collect()}
    base, grand_total = {}, 0
    for part in sorted(totals):
        base[part] = grand_total
        grand_total += totals[part]
    rest = grand_total % length
    last_length = rest if rest and rest & (rest - 1) == 0 else length

    def cut(batches):
        for rows in text_slices(batches, "ids", 1 << 22):
            first = np.array([base[p] for p in rows.column("part").to_pylist()], np.int64) + rows.column("before").to_numpy()
            size = rows.column("n_tokens").to_numpy()
            count = (first + size - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(first)), count)
            sequence = first[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            begin = np.maximum(first[row], sequence * length)
            stop = np.minimum((first + size)[row], (sequence + 1) * length)
            ids = [np.frombuffer(x.as_buffer(), "<u4") for x in rows.column("ids")]
            start = begin - first[row]
            pieces = [ids[r][a:b] for r, a, b in zip(row, start, stop - first[row])]
            padded = np.where(sequence == grand_total // length, last_length, length)
            yield pa.record_batch(
                [rows.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(stop - begin), _id_rows(pieces),
                 pa.array(size[row]), pa.array(sequence), pa.array(begin - sequence * length), pa.array(padded)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "padded_length"],
            )

    return tokens.mapInArrow(
        cut,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, padded_length long",
    )


def pack_documents(docs: DataFrame, ranks_path: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them; see :func:`concatenate_and_cut`.

    Other columns are left out.  Rows with a null or repeated id are packed like any
    other; an empty table gives no pieces.  The ids are stored in a scratch table
    under ``spark.checkpoint.dir``, so a lost executor costs no second tokenising.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return concatenate_and_cut(stored(tokenize(docs, ranks_path), "tokens"), length)
