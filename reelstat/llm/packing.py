"""Pack tokenized documents into fixed-length training sequences by best-fit decreasing."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.shipping import ship_package
from reelstat.llm.tables import documents

END_ID = 1
#: The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@cache
def encoder(vocabulary: str):
    """A byte-level BPE encoder from the text of a ``tokenizers`` JSON file.

    Ids equal those of ``tokenizers`` with ``add_special_tokens=False``; the
    encoding runs on tiktoken, which needs about a fifth of the time.
    """
    import tiktoken

    spec = json.loads(vocabulary)
    # Byte-level vocabularies write byte b as a printable character: itself where it has one.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*own}))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(shown[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def _reference(vocabulary: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


def token_ids(vocabulary: str, text: str | None) -> np.ndarray:
    """Ids of a whole text (null: empty) and the end id."""
    try:
        ids = encoder(vocabulary).encode(text or "", allowed_special="all")
    except ValueError:  # its patterns give up on white space of several 100,000 characters
        ids = _reference(vocabulary).encode(text, add_special_tokens=False).ids
    return np.array([*ids, END_ID], "<u4")


def cut_documents(docs: DataFrame, vocabulary: str, window: int, keep_ids: bool = False) -> DataFrame:
    """Tokenize every document and cut it into full windows and a rest: one row per piece."""
    schema = PIECES + (", ids array<int>" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(vocabulary, text.as_py())
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), *([piece.astype("i4")] if keep_ids else [])))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if keep_ids else [])]
            types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * keep_ids
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    ship_package()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, given longest first, each into the open sequence with the least room that still takes it.

    Returns the sequence and the offset of every piece. A segment tree over
    remaining capacities 0 to ``window`` counts the open sequences of each
    capacity, so the tightest fit is found in log(window) steps.
    """
    leaves = 1 << int(window).bit_length()
    tree = [0] * (2 * leaves)
    rooms: list[list[int]] = [[] for _ in range(window + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0

    def count(room: int, by: int) -> None:
        at = room + leaves
        while at:
            tree[at] += by
            at >>= 1

    for i, length in enumerate(lengths.tolist()):
        at = length + leaves
        if not tree[at]:  # climb until a subtree to the right has an open sequence, then go down its left edge
            while at > 1 and (at & 1 or not tree[at + 1]):
                at >>= 1
            if at > 1:
                at += 1
                while at < leaves:
                    at = 2 * at if tree[2 * at] else 2 * at + 1
        if at > 1:
            room = at - leaves
            target = rooms[room].pop()
            count(room, -1)
        else:
            room, target, opened = window, opened, opened + 1
        sequence[i], offset[i] = target, window - room
        if room > length:
            rooms[room - length].append(target)
            count(room - length, 1)
    return sequence, offset


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 2048, group_docs: int = 50_000, keep_ids: bool = False) -> DataFrame:
    """Cut and pack all documents; one row per piece with its sequence and its offset there.

    Documents are dealt by a hash of their id to groups of about
    ``group_docs``; each group is packed on its own, so no task grows with the
    corpus and a rerun gives the same sequences. A null or empty text is a
    document of the end id alone. Repeated rows are packed as often as they
    occur; other columns are ignored. ``keep_ids`` adds each piece's ids.
    """
    groups = max(1, round(docs.count() / group_docs))

    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable", ignore_index=True)
        sequence, offset = best_fit(pieces["length"].to_numpy(), window)
        return pieces.drop(columns="part").assign(sequence_id=(int(key[0]) << 40) + sequence, offset=offset)

    ship_package()
    pieces = cut_documents(docs, vocabulary, window, keep_ids).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    schema = PIECES.replace("doc_id long", "doc_id string") + (", ids array<int>" if keep_ids else "") + ", sequence_id long, offset long"
    # As text, since pandas would round large ids next to a null one.
    packed = pieces.withColumn("doc_id", F.col("doc_id").cast("string")).groupBy("part").applyInPandas(pack, schema)
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))


def padded_sequences(pieces: DataFrame, window: int = 2048, pad_id: int = 0) -> DataFrame:
    """Join pieces packed with ``keep_ids`` into one row per sequence, padded at the end to ``window`` ids."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    joined = pieces.groupBy("sequence_id").agg(F.flatten(parts).alias("ids"))
    padding = F.array_repeat(F.lit(pad_id), F.lit(window) - F.size("ids"))
    return joined.select("sequence_id", F.size("ids").alias("n_tokens"), F.concat("ids", padding).alias("ids"))


def read_vocabulary(folder: str, name: str = "byte_bpe_50k.json") -> str:
    """The text of a vocabulary file, read once by the driver and shipped to the tasks."""
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the vocabulary in ``TOKENIZER_DIR``."""
    import os

    return pack_documents(documents(spark, data_dir), read_vocabulary(os.environ["TOKENIZER_DIR"]))
