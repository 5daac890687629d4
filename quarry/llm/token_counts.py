"""Token counts of whole texts, with very long texts spread over many tasks.

A long text is cut into chunks that overlap the next one.  Each chunk is
encoded on its own, with the offsets at which pieces (the units that a byte-
level tokenizer merges separately) begin.  Near its end a chunk cannot be
trusted, since what follows may change the last pieces; near its start it may
have been cut inside one.  But cutting into pieces looks ahead only: where two
neighbouring chunks both begin a piece at the same character, and the earlier
one can see far enough ahead, both agree on everything after it.  The counts
are joined there.  If two chunks never agree, as inside a word longer than the
overlap, the text is encoded again with larger chunks and overlaps.  Offsets
are needed only where chunks overlap: the rest of a chunk, from one blank that
opens a piece to another, is only counted.

Null and empty texts have no tokens.  Repeated rows are counted alike, equal
long texts only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, wordarrays as wa
from quarry.llm.columns import unused
from quarry.llm.components import stored

#: Characters that neighbouring chunks share at first, and the length of a chunk in overlaps.
OVERLAP = 512
CHUNK_OVERLAPS = 32
WIDER = 8
#: How far the pattern that cuts pieces looks ahead: a contraction such as 'll.
_LOOKAHEAD = 3
#: Bytes of words whose counts a task remembers.
_ROOM = 48 << 20

_CHUNK = "text_id string, seam int, is_last boolean, chunk string"
_SIDE = "text_id string, seam int, is_left boolean, tokens long, starts array<int>, passed array<int>"


def _chunks(texts: DataFrame, overlap: int) -> DataFrame:
    """Overlapping chunks of every text; the last one goes to the text's end."""
    step = overlap * CHUNK_OVERLAPS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                name, text = name.as_py(), text.as_py()
                count = max(1, -(-(len(text) - overlap) // step))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * count), pa.array(range(count), pa.int32()),
                     pa.array([k == count - 1 for k in range(count)]),
                     pa.array([text[k * step:(k + 1) * step + overlap] for k in range(count)])],
                    names=["text_id", "seam", "is_last", "chunk"])

    return texts.select("text_id", "text").mapInArrow(cut, _CHUNK).groupBy("text_id", "seam", "is_last").agg(
        F.first("chunk").alias("chunk"))


def _inner(chunk: str, overlap: int, is_first: bool, is_last: bool) -> tuple[int, int]:
    """The part of a chunk that no neighbour shares, between blanks that open a piece; empty if there are none."""
    step = overlap * CHUNK_OVERLAPS
    lo = None if is_first else byte_bpe.CUT.search(chunk, overlap + 1)
    hi = None if is_last else byte_bpe.CUT.search(chunk, step - overlap // 4)
    start, end = lo.start() if lo else 0, hi.start() if hi else len(chunk)
    found = (lo or is_first) and (hi and end <= step or is_last)
    return (start, end) if found and start < end else (0, 0)


def _sides(chunks: DataFrame, tokenizer: str, overlap: int) -> DataFrame:
    """Per chunk, where pieces begin in what it shares with the chunk before (right side) and after it (left side).

    ``passed`` counts the chunk's tokens before each of these places.  The last
    chunk has no left side; its count of all tokens is on its right side.
    """
    step = overlap * CHUNK_OVERLAPS
    stored_text = chunks.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.load(stored_text.value)
        counter = byte_bpe.Encoder(stored_text.value, count=True, room=_ROOM)
        added = encoder.get_added_tokens_decoder().values()
        unseen = max([_LOOKAHEAD, *(len(token.content) for token in added)])
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                chunk = row["chunk"]
                lo, hi = _inner(chunk, overlap, not row["seam"], row["is_last"])
                total, begins = 0, []
                for start, shared, inner in ((0, chunk[:lo], chunk[lo:hi]), (hi, chunk[hi:], "")):
                    found = encoder.encode(shared, add_special_tokens=False)
                    pieces, offsets = found.word_ids, found.offsets
                    begins += [(start + offsets[k][0], total + k) for k in range(len(pieces))
                               if not k or pieces[k] != pieces[k - 1]]
                    total += len(pieces) + (counter([inner])[0] if inner else 0)
                right = [(at, k) for at, k in begins if at <= overlap] if row["seam"] else []
                left = [(at - step, k) for at, k in begins if step <= at <= step + overlap - unseen]
                sides = [(row["seam"], False, total if row["is_last"] else 0, right)]
                sides += [] if row["is_last"] else [(row["seam"] + 1, True, 0, left)]
                yield pa.RecordBatch.from_pylist([
                    {"text_id": row["text_id"], "seam": seam, "is_left": is_left, "tokens": tokens,
                     "starts": [at for at, _ in places], "passed": [k for _, k in places]}
                    for seam, is_left, tokens, places in sides], schema=schema)

    schema = pa.schema([("text_id", pa.string()), ("seam", pa.int32()), ("is_left", pa.bool_()),
                        ("tokens", pa.int64()), ("starts", pa.list_(pa.int32())), ("passed", pa.list_(pa.int32()))])
    return chunks.mapInArrow(encode, _SIDE)


def _spliced(sides: DataFrame) -> DataFrame:
    """Tokens per text, null where two neighbouring chunks never agree.

    A text has the tokens of its last chunk and, at each seam, those that the
    earlier chunk has before the common place less those of the later chunk.
    """
    side = F.struct("starts", "passed")
    seams = sides.groupBy("text_id", "seam").agg(
        F.first(F.when(F.col("is_left"), side), ignorenulls=True).alias("left"),
        F.first(F.when(~F.col("is_left"), side), ignorenulls=True).alias("right"), F.sum("tokens").alias("tokens"))
    at = F.get(F.array_intersect("left.starts", "right.starts"), F.lit(0))
    passed = [F.get(F.col(f"{name}.passed"), (F.array_position(f"{name}.starts", at) - 1).cast("int"))
              for name in ("left", "right")]
    total = F.when(F.col("seam") == 0, F.col("tokens")).otherwise(F.col("tokens") + passed[0] - passed[1])
    return seams.select("text_id", total.alias("tokens")).groupBy("text_id").agg(
        F.when(F.count("tokens") == F.count("*"), F.sum("tokens")).alias("tokens"))


def long_text_counts(texts: DataFrame, tokenizer: str, overlap: int = OVERLAP) -> DataFrame:
    """``text_id`` and ``tokens`` of texts, encoded in chunks; rows with equal ``text_id`` have equal texts."""
    counted = None
    while True:
        found = stored(_spliced(_sides(_chunks(texts, overlap), tokenizer, overlap)), "token-counts")
        done = found.where("tokens IS NOT NULL")
        counted = done if counted is None else counted.unionByName(done)
        failed = found.where("tokens IS NULL").select("text_id")
        if failed.isEmpty():
            return counted
        texts, overlap = texts.join(failed, "text_id", "left_semi"), overlap * WIDER


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "n_tokens",
                 overlap: int = OVERLAP) -> DataFrame:
    """Add the number of tokens of each text, as the tokenizers library gives it by default.

    ``tokenizer`` is the content of a JSON file of that library that holds a
    byte-level BPE vocabulary.  Strings of special tokens inside a text are
    one token each.  A column named ``out`` is replaced.
    """
    stored_text = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = byte_bpe.Encoder(stored_text.value, count=True, room=_ROOM)
        for column in batches:
            sizes = []
            for part in wa.chunks(column, size=wa.CHUNK_BYTES // 2):
                sizes += counter([x or "" for x in column[part.lo:part.hi].to_pylist()])
            yield pa.array(sizes, pa.int64())

    is_long = F.coalesce(F.char_length(text) > overlap * (CHUNK_OVERLAPS + 1), F.lit(False))
    name = unused(docs, "text_id_")
    long_docs = docs.where(is_long).withColumn(name, F.sha2(text, 256))
    counts = long_text_counts(long_docs.select(F.col(name).alias("text_id"), F.col(text).alias("text")),
                              tokenizer, overlap)
    counted = long_docs.join(counts.select(F.col("text_id").alias(name), F.col("tokens").alias(name + "n")), name, "left")
    return docs.where(~is_long).withColumn(out, count(F.col(text))).unionByName(
        counted.withColumn(out, F.col(name + "n")).drop(name, name + "n"))
