"""Packing documents into training sequences of a fixed length.

Best fit with conflicts: the open sequences of a block are ordered by the room
they have left. Each document goes to the tightest one it fits into that holds
no document of the same source or of the same group of duplicates; the search
goes on through roomier ones until one is compatible, else a new sequence is
opened. Sources and duplicate groups in a sequence are kept as bitmaps.

Texts longer than a sequence are cut at character boundaries; all their
pieces but the last fill sequences of their own. Every byte of every text is
placed exactly once. Documents are packed in blocks of rows as they lie in the
input, so nothing is shuffled and no task holds more than one block; only the
last few sequences of a block are less full than they could be.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import ship_package
from reelhouse.sources.parquet import read_table

#: Length of a sequence in UTF-8 bytes, the tokens of a byte-level model; one
#: more byte separates the documents of a sequence.
SEQUENCE_BYTES = 4096
#: A block is packed when it holds so many bytes of text, or so many rows.
BLOCK_BYTES = 8 << 20
BLOCK_ROWS = 8192
#: Sequences handed on at once, so that a block's texts are not held twice.
BATCH_SEQUENCES = 256

SEQUENCES = "sequence_id string, doc_ids array<long>, starts array<long>, sizes array<long>, n_bytes long, text string"


def cut_points(text: bytes, limit: int) -> list[int]:
    """Where to cut ``text`` so that no piece exceeds ``limit`` bytes and no
    character is split; begins with 0 and ends with the length."""
    points = [0]
    while len(text) - points[-1] > limit:
        stop = points[-1] + limit
        while text[stop] & 0xC0 == 0x80:
            stop -= 1
        points.append(stop)
    return [*points, len(text)]


def best_fit(sizes: list[int], sources: list[int], groups: list[int], capacity: int) -> list[list[int]]:
    """Pack items, largest first, into bins of ``capacity``; each item costs a
    separator of 1 beside others. ``sources`` and ``groups`` are bitmaps (0:
    no conflict); items that share a bit never share a bin."""
    bins: list[list[int]] = []
    held: list[tuple[int, int]] = []
    room: list[tuple[int, int]] = []  # (room left, bin), ascending
    taken: Counter[int] = Counter()  # open bins that hold a source
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        need = sizes[item] + 1
        full = sources[item] and taken[sources[item]] == len(room)
        at = len(room) if full else bisect_left(room, (need, -1))
        while at < len(room) and (held[room[at][1]][0] & sources[item] or held[room[at][1]][1] & groups[item]):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
            left -= need
            bins[chosen].append(item)
            held[chosen] = held[chosen][0] | sources[item], held[chosen][1] | groups[item]
        else:
            left, chosen = capacity - sizes[item], len(bins)
            bins.append([item])
            held.append((sources[item], groups[item]))
        taken[sources[item]] += 1
        if left > 1:
            insort(room, (left, chosen))
        else:
            taken.subtract(sources[i] for i in bins[chosen])
    return bins


def _bits(values: list, alone: bool) -> list[int]:
    """One bit for each distinct value, 0 for null and, unless ``alone``, for
    values that occur once."""
    seen: dict = {}
    for v in values:
        seen[v] = seen.get(v, 0) + 1
    places = {v: 1 << i for i, v in enumerate(v for v, n in seen.items() if v is not None and (alone or n > 1))}
    return [places.get(v, 0) for v in values]


def _pack_block(rows: list[tuple[int, str | None, int | None, bytes]], capacity: int) -> Iterator[dict]:
    pieces, rest = [], []
    for doc, source, group, text in rows:
        points = cut_points(text, capacity)
        spans = [(doc, a, text[a:b]) for a, b in zip(points, points[1:], strict=False)]
        pieces += [[s] for s in spans[:-1]]
        if spans[-1][2]:
            rest.append((spans[-1], source, group))
    packed = best_fit([len(s[2]) for s, _, _ in rest], _bits([r[1] for r in rest], True),
                      _bits([r[2] for r in rest], False), capacity)
    for spans in [*pieces, *([rest[i][0] for i in b] for b in packed)]:
        text = b"\x00".join(s[2] for s in spans)
        yield {"sequence_id": f"{spans[0][0]}:{spans[0][1]}", "doc_ids": [s[0] for s in spans],
               "starts": [s[1] for s in spans], "sizes": [len(s[2]) for s in spans], "n_bytes": len(text),
               "text": text.decode()}


def pack_documents(documents: DataFrame, capacity: int = SEQUENCE_BYTES, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Training sequences of at most ``capacity`` bytes from ``documents``
    (doc_id, text, source). One row for each sequence: its id (document and
    offset of its first piece), the documents in it, where each piece starts
    in its document and its size (both in bytes), and the text, pieces
    separated by a zero character.

    Duplicates are texts that are equal apart from case and white space. Null
    and empty texts are in no sequence; a null source conflicts with none.
    ``capacity`` must be at least 4, the longest character.
    """
    if capacity < 4:
        raise ValueError("capacity must be at least 4 bytes")
    ship_package(documents.sparkSession)

    def pack(batches):
        schema = pa.schema([("sequence_id", pa.string()), *[(c, pa.list_(pa.int64())) for c in ("doc_ids", "starts", "sizes")],
                            ("n_bytes", pa.int64()), ("text", pa.string())])

        def packed(rows):
            found = _pack_block(rows, capacity)
            while part := list(islice(found, BATCH_SEQUENCES)):
                yield pa.RecordBatch.from_pylist(part, schema)

        rows, held = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "source", "copies")),
                           (x.as_buffer().to_pybytes() for x in batch["text"]), strict=True):
                rows.append(row)
                held += len(row[3])
                if held >= block_bytes or len(rows) >= BLOCK_ROWS:
                    yield from packed(rows)
                    rows, held = [], 0
        yield from packed(rows)

    same = F.xxhash64(F.regexp_replace(F.lower("text"), r"\s+", " "))
    return documents.where("text != ''").select(
        F.col("doc_id").cast("long"), "text", F.col("source").cast("string"), same.alias("copies")).mapInArrow(pack, SEQUENCES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
