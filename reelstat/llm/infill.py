"""Rearrange texts for fill-in-the-middle training, on texts stored as seekable compressed frames."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from reelstat.functions.shipping import ship_package
from reelstat.llm.tables import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Frame(NamedTuple):
    """A stretch of a text, compressed on its own, with the line feeds and code points of the text up to its end."""

    feeds: int
    chars: int
    data: bytes


def pack(text: str) -> bytes:
    """One frame."""
    return ZstdCompressor(level=1).compress(text.encode())


def unpack(data: bytes) -> str:
    """The text of one frame."""
    return ZstdDecompressor().decompress(data).decode()


def frames(text: str, size: int) -> list[Frame]:
    """The text in frames of ``size`` code points; an empty text has none."""
    out, feeds = [], 0
    for at in range(0, len(text), size):
        part = text[at : at + size]
        feeds += part.count("\n")
        out.append(Frame(feeds, at + len(part), pack(part)))
    return out


def line_end(stored: list[Frame], line: int) -> int:
    """Code points up to the end of line number ``line`` (0: none); only the frame that holds its line feed is decompressed."""
    if not line:
        return 0
    k = bisect_left(stored, line, key=lambda frame: frame.feeds)
    if k == len(stored):  # the last line, without a line feed
        return stored[-1].chars
    before = stored[k - 1] if k else Frame(0, 0, b"")
    part = unpack(stored[k].data)
    return before.chars + len(part) - len(part.split("\n", line - before.feeds)[-1])


def section(stored: list[Frame], start: int, end: int) -> list[bytes]:
    """Frames of the code points from ``start`` to ``end``; only frames that are cut are packed anew."""
    out, at = [], 0
    for frame in stored:
        if at < end and frame.chars > start:
            whole = start <= at and frame.chars <= end
            out.append(frame.data if whole else pack(unpack(frame.data)[max(0, start - at) : end - at]))
        at = frame.chars
    return out


def restore(output: bytes, form: str) -> bytes:
    """The text that was rearranged, from the output in UTF-8 and its form."""
    if form == "plain":
        return output
    (first, second), (a, b) = ((PREFIX, SUFFIX), (0, 1)) if form == "psm" else ((SUFFIX, PREFIX), (1, 0))
    head, _, middle = output.removeprefix(first.encode()).partition(MIDDLE.encode())
    parts = head.split(second.encode())
    return parts[a] + middle + parts[b]


def store_texts(docs: DataFrame, frame_chars: int = 1 << 16) -> DataFrame:
    """``doc_id, n, marked, frames``: every text as frames that can be read one by one.

    ``n`` counts lines, the last one even without a line feed; ``marked`` says
    that the text holds one of the three marks. A null text is stored as an
    empty one. Repeated rows stay; other columns go.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py() or ""
                n = text.count("\n") + (text[-1:] not in ("", "\n"))
                stored = [frame._asdict() for frame in frames(text, frame_chars)]
                rows.append({"doc_id": doc_id, "n": n, "marked": any(m in text for m in (PREFIX, SUFFIX, MIDDLE)), "frames": stored})
            yield pa.RecordBatch.from_pylist(rows, STORED)

    ship_package()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, marked boolean, frames array<struct<feeds: long, chars: long, data: binary>>")


STORED = pa.schema({"doc_id": pa.int64(), "n": pa.int64(), "marked": pa.bool_(), "frames": pa.list_(pa.struct({"feeds": pa.int64(), "chars": pa.int64(), "data": pa.binary()}))})
FILLED = pa.schema({"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.list_(pa.binary())})


def infill(stored: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Move a random run of whole lines to the end of each text from :func:`store_texts`.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``. ``rate``
    percent of the texts are rearranged, ``suffix_first`` percent of them in the
    form ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle. The others take the form
    ``psm``, with prefix and suffix the other way round. Texts that are empty or
    hold a mark stay ``plain``, without lengths. ``output`` is a list of frames
    whose texts follow one another.

    Cuts and forms depend on ``seed`` and ``doc_id`` alone, so reruns agree, and
    rows that repeat an id are cut alike if their texts are. A null id counts
    as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = {m: pack(m) for m in (PREFIX, SUFFIX, MIDDLE)}
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                doc_id, n, own = row["doc_id"], row["n"], [Frame(**f) for f in row["frames"]]
                digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                h = [int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4)]
                done = {"doc_id": doc_id, "n": n, "form": "plain", "output": [f.data for f in own]}
                if own and not row["marked"] and h[2] % 100 < rate:
                    a, b = (line_end(own, line) for line in sorted((h[0] % (n + 1), h[1] % (n + 1))))
                    prefix, middle, suffix = section(own, 0, a), section(own, a, b), section(own, b, own[-1].chars)
                    done["form"] = "spm" if h[3] % 100 < suffix_first else "psm"
                    sides = [mark[PREFIX], *prefix], [mark[SUFFIX], *suffix]
                    first, second = sides[::-1] if done["form"] == "spm" else sides
                    done |= {"prefix_chars": a, "middle_chars": b - a, "output": [*first, *second, mark[MIDDLE], *middle]}
                rows.append(done)
            yield pa.RecordBatch.from_pylist(rows, FILLED)

    ship_package()
    return stored.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def output_digests(filled: DataFrame) -> DataFrame:
    """The rows of :func:`infill` with SHA-256 digests of the output and of the text restored from it, in place of the output."""
    names = [c for c in filled.columns if c != "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = ZstdDecompressor()
        for batch in batches:
            digests: tuple[list[str], list[str]] = ([], [])
            for form, output in zip(batch.column("form").to_pylist(), batch.column("output"), strict=True):
                digest, parts = hashlib.sha256(), []
                for frame in output.as_py():
                    parts.append(unpacker.decompress(frame))
                    digest.update(parts[-1])
                digests[0].append(digest.hexdigest())
                digests[1].append(hashlib.sha256(restore(b"".join(parts), form)).hexdigest())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *(pa.array(d, pa.string()) for d in digests)], [*names, "output_sha256", "restored_sha256"])

    ship_package()
    kept = ", ".join(f"{c} {t}" for c, t in filled.dtypes if c != "output")
    return filled.mapInArrow(run, f"{kept}, output_sha256 string, restored_sha256 string")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, with digests of the results."""
    return output_digests(infill(store_texts(documents(spark, data_dir))))
