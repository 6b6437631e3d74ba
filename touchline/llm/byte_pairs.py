"""Byte-pair encoding of whole corpora that encodes text shared by documents once.

Each text is cut into content-defined chunks: a rolling hash over the last bytes
decides where a chunk ends, so equal passages give equal chunks wherever they
stand. Documents are gathered by the smallest chunk digest they hold, which
brings copies and documents with common passages into the same task. There each
distinct chunk is encoded once and reused.

A chunk may end inside a word, so its outer tokens may differ from those of the
whole text. Joins are repaired from the text: the part between the last place in
the left chunk and the first place in the right chunk where a token boundary is
certain is encoded anew. If a chunk has no such place, the window grows over its
neighbours until both ends agree with the encoding of the whole text.

Null texts count as empty. Empty texts have no tokens.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import OrderedDict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from touchline.llm.text_batches import mixed, text_bytes, text_slices

# The split pattern that byte-level vocabularies of this kind are built with.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Any place inside this matches: a token surely begins at the space.
CERTAIN_CUT = re.compile(rb"[!-~] [!-~]")
#: The split pattern runs out of stack on far longer runs of white space, so these are split here.
LONG_BLANK = 100_000
BLANKS = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_BLANK},}}")
WINDOW = 16
MEAN_CHUNK = 1024
CACHE_BYTES = 64 << 20


@lru_cache(maxsize=1)
def load_encoding(definition: str) -> tiktoken.Encoding:
    """Read a byte-level BPE tokenizer from its JSON definition.

    Added special tokens are recognised in texts, as the definition says. A
    definition with a normaliser, a prefix space or merges that don't follow
    the order of the ids is refused, since ranks could not stand for it. The last
    tokenizer is kept, so that a worker process loads it once for all its tasks.
    """
    spec = json.loads(definition)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if (spec.get("normalizer") or model["type"] != "BPE" or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space") or not split.get("use_regex", True)):
        raise ValueError("only plain byte-level BPE definitions are supported")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if ids != sorted(ids):
        raise ValueError("merges must follow the order of the token ids")
    return tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def chunk_ends(raw: np.ndarray, bounds: np.ndarray, mean_chunk: int = MEAN_CHUNK) -> np.ndarray:
    """Byte positions where chunks end: where the rolling hash says so, and at each text's end.

    ``mean_chunk`` is a power of two.
    """
    rolling = mixed(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)[raw]
    reach = 1
    while reach < WINDOW:
        rolling[reach:] += rolling[:-reach] << np.uint32(reach)
        reach *= 2
    ends = np.flatnonzero(rolling & np.uint32((mean_chunk - 1) << 12) == 0) + 1
    ends = ends[ends < len(raw)]
    ends = ends[(raw[ends] & 0xC0) != 0x80]
    return np.union1d(ends, bounds[1:][np.diff(bounds) > 0])


def _chunked(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """The smallest chunk digest of each text (0 if empty) and its chunk ends as 32-bit integers."""
    raw, bounds = text_bytes(texts)
    anchors, cuts = np.zeros(len(texts), np.int64), [b""] * len(texts)
    ends = chunk_ends(raw, bounds) if len(raw) else np.zeros(0, np.int64)
    place = np.searchsorted(ends, bounds, side="right")
    view, start = memoryview(raw), 0
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        own, digests = ends[place[i]:place[i + 1]], []
        for end in own.tolist():
            digests.append(hashlib.blake2b(view[start:end], digest_size=8).digest())
            start = end
        anchors[i] = int.from_bytes(min(digests), "little", signed=True)
        cuts[i] = (own - bounds[i]).astype(np.int32).tobytes()
    return anchors, cuts


def _safe_cuts(chunk: bytes) -> tuple[int, int]:
    """First and last place in a chunk where a token surely begins, or -1 twice.

    A single space between two characters that aren't white space always
    begins a token: no other rule of the split pattern can reach over it.
    Only ASCII neighbours are considered, so the test is plain on bytes.
    """
    if (found := CERTAIN_CUT.search(chunk)) is None:
        return -1, -1
    first, reach = found.start() + 1, 64
    while not (late := [m.start() for m in CERTAIN_CUT.finditer(chunk, max(first - 1, len(chunk) - reach))]):
        reach *= 4
    return first, late[-1] + 1


class ChunkEncoder:
    """Encodes texts chunk by chunk and keeps the tokens of chunks already seen.

    The kept tokens are bounded by ``cache_bytes``; the longest unused go
    first and are encoded again if they return.
    """

    def __init__(self, encoding: tiktoken.Encoding, cache_bytes: int = CACHE_BYTES):
        self.encoding, self.left = encoding, cache_bytes
        self.known: OrderedDict[bytes, tuple[int, int, np.ndarray]] = OrderedDict()
        self.encoded_chunks = self.reused_chunks = 0

    def tokens(self, part: bytes) -> np.ndarray:
        text = part.decode("utf-8")
        if len(text) < LONG_BLANK:
            return self._split_tokens(text)
        pieces, start = [], 0
        for run in BLANKS.finditer(text):
            # A run is one token's worth of text, but for the last blank if a word follows.
            last = run.end() == len(text) or text.startswith(tuple(self.encoding.special_tokens_set), run.end())
            end = run.end() if last else run.end() - 1
            pieces += [self._split_tokens(text[start:run.start()]),
                       np.array(self.encoding._encode_single_piece(text[run.start():end]), np.uint32)]
            start = end
        return np.concatenate([*pieces, self._split_tokens(text[start:])])

    def _split_tokens(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())

    def chunk(self, part: bytes) -> tuple[int, int, np.ndarray]:
        """Safe places of a chunk and the tokens between them."""
        key = hashlib.blake2b(part, digest_size=16).digest()
        if (found := self.known.get(key)) is not None:
            self.known.move_to_end(key)
            self.reused_chunks += 1
            return found
        first, last = _safe_cuts(part)
        found = (first, last, self.tokens(part[first:last]) if last > first else np.zeros(0, np.uint32))
        self.encoded_chunks += 1
        self.known[key] = found
        self.left -= found[2].nbytes + 200
        while self.left < 0 and len(self.known) > 1:
            self.left += self.known.popitem(last=False)[1][2].nbytes + 200
        return found

    def encode(self, text: bytes, ends: np.ndarray) -> np.ndarray:
        """Tokens of a whole text whose chunks end at ``ends``."""
        pieces, repaired, start = [], 0, 0
        for end in ends.tolist():
            first, last, tokens = self.chunk(text[start:end])
            if first >= 0:
                pieces += [self.tokens(text[repaired:start + first]), tokens]
                repaired = start + last
            start = end
        pieces.append(self.tokens(text[repaired:]))
        return np.concatenate(pieces)


def encode_documents(docs: DataFrame, definition: str, *, keep_tokens: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Encode and decode the ``text`` of every row with the tokenizer of a JSON definition.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers) and ``decoded_sha256`` (of the decoded text
    as UTF-8), and with ``keep_tokens`` also ``ids`` and ``decoded``. ``keep``
    names the columns of ``docs`` to return besides, ``doc_id`` by default.
    Repeated rows stay as often as they are given.
    """
    keep = keep or ["doc_id"]
    spark = docs.sparkSession
    encoding = spark.sparkContext.broadcast(definition)
    fields = [*(StructField(c, docs.schema[c].dataType) for c in keep), StructField("n_tokens", LongType()),
              StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
    if keep_tokens:
        fields += [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                anchors, cuts = _chunked(part.column("text"))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(anchors), pa.array(cuts, pa.binary())],
                                                 names=[*keep, "text", "anchor", "cuts"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkEncoder(load_encoding(encoding.value))
        for batch in batches:
            for part in text_slices(batch):
                raw, bounds = text_bytes(part.column("text"))
                rows: dict[str, list] = {f.name: [] for f in fields[len(keep):]}
                for i, cuts in enumerate(part.column("cuts")):
                    ids = coder.encode(raw[bounds[i]:bounds[i + 1]].tobytes(), np.frombuffer(cuts.as_py(), np.int32))
                    decoded = coder.encoding.decode_bytes(ids.tolist())
                    rows["n_tokens"].append(len(ids))
                    rows["ids_sha256"].append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                    rows["decoded_sha256"].append(hashlib.sha256(decoded).hexdigest())
                    if keep_tokens:
                        rows["ids"].append(ids.astype(np.int32))
                        rows["decoded"].append(decoded.decode("utf-8", errors="replace"))
                kinds = {"ids": pa.list_(pa.int32()), "n_tokens": pa.int64()}
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), *(pa.array(v, kinds.get(k, pa.string())) for k, v in rows.items())],
                    names=[f.name for f in fields])

    texts = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    gathered = texts.mapInArrow(anchored, StructType([
        *texts.schema.fields, StructField("anchor", LongType()), StructField("cuts", BinaryType())]))
    return (gathered.hint("rebalance", F.col("anchor")).drop("anchor")
            .mapInArrow(encoded, StructType(fields)))
