"""Packing tokenised documents into fixed-length training sequences.

Lengths are packed, not documents: a histogram with one bin per length is small at any corpus
size, so the packing itself takes no time, and documents find their places by rank.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.tables import materialise, without
from ledgerlake.llm.vocabulary import byte_level_tokenizer, tokenizer_file

#: Ranks are counted within groups of about this many pieces.
GROUP_ROWS = 100_000


def token_pieces(docs: DataFrame, capacity: int = 1024, end_id: int = 0,
                 vocabulary: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None
                 ) -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and cut it at multiples of ``capacity``.

    Returns doc_id, start (tokens of the document before the piece), length, doc_tokens and ids
    (little-endian unsigned 32-bit numbers). A null or empty text is the end token alone.
    """
    end = end_id.to_bytes(4, "little")
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens")),
        T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_level_tokenizer(tokenizer_file(vocabulary, tokenizer_dir))
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                source, starts, lengths, totals, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    data = tokenizer.encode(text or "") + end
                    for at in range(0, len(data), 4 * capacity):
                        piece = data[at:at + 4 * capacity]
                        source.append(row)
                        starts.append(at // 4)
                        lengths.append(len(piece) // 4)
                        totals.append(len(data) // 4)
                        ids.append(piece)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(source, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()),
                     pa.array(ids, pa.binary())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def shortest_pack_first(histogram: dict[int, int], capacity: int
                        ) -> list[tuple[list[tuple[int, int]], int]]:
    """Patterns of lengths, each with the number of sequences that follow it.

    Lengths are placed longest first, each in the shortest open pack with room for it; packs of
    one pattern are handled together. A pattern lists (length, how many of it).
    """
    packs: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            used = min((u for u, open_ in packs.items() if open_ and u + length <= capacity),
                       default=None)
            if used is None:
                fit = capacity // length
                if left >= fit:
                    packs[fit * length].append((((length, fit),), left // fit))
                if left % fit:
                    packs[left % fit * length].append((((length, left % fit),), 1))
                break
            pattern, count = packs[used].pop()
            taken = min(count, left)
            if taken < count:
                packs[used].append((pattern, count - taken))
            *before, (last, times) = pattern
            longer = ((*before, (last, times + 1)) if last == length
                      else (*pattern, (length, 1)))
            packs[used + length].append((longer, taken))
            left -= taken
    return [(list(pattern), count) for open_ in packs.values() for pattern, count in open_]


def _places(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, ranks, times, sequence, offset).

    ``times`` pieces of consecutive ranks share a sequence, side by side from ``offset``.
    """
    places, next_rank, sequence = [], defaultdict(int), 0
    for pattern, count in shortest_pack_first(histogram, capacity):
        offset = 0
        for length, times in pattern:
            places.append((length, next_rank[length], count * times, times, sequence, offset))
            next_rank[length] += count * times
            offset += length * times
        sequence += count
    return places


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a sequence_id and its offset there; other columns are carried along.

    ``pieces`` needs doc_id, start and length (1 to ``capacity``). Sequences are filled without
    gaps from offset 0. Repeated pieces each get a place of their own.
    """
    spark = pieces.sparkSession
    carried = F.struct(*without(pieces, "sequence_id", "offset")).alias("piece")
    dealt = materialise(pieces.select("length", F.xxhash64("doc_id", "start").alias("deal"), carried),
                        "pieces")
    histogram = {r["length"]: r["count"] for r in dealt.groupBy("length").count().collect()}
    groups = max(1, max(histogram.values(), default=0) // GROUP_ROWS) * 16
    dealt = dealt.withColumn("group", F.pmod("deal", F.lit(groups)))
    before = (Window.partitionBy("length").orderBy("group")
              .rowsBetween(Window.unboundedPreceding, -1))
    firsts = dealt.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    in_group = Window.partitionBy("length", "group").orderBy("deal", "piece.doc_id", "piece.start")
    ranked = (dealt.withColumn("nth", F.row_number().over(in_group) - 1)
              .join(firsts, ["length", "group"])
              .select("length", "piece", (F.col("nth") + F.col("before")).alias("rank")))
    # at most a few places for each pair of lengths, whatever the number of pieces
    places = spark.createDataFrame(
        _places(histogram, capacity),
        "place_length long, first long, ranks long, times long, sequence long, at long")
    nth = F.col("rank") - F.col("first")
    return ranked.join(
        F.broadcast(places),
        (F.col("length") == F.col("place_length")) & (nth >= 0) & (nth < F.col("ranks"))
    ).select("piece.*", (F.col("sequence") + F.floor(nth / F.col("times"))).alias("sequence_id"),
             (F.col("at") + nth % F.col("times") * F.col("length")).alias("offset"))
