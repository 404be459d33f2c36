"""Token ids of a corpus as flat binary files for memory-mapped training readers.

A dataset is a folder with three files per part and a ``manifest`` table:
``<part>.ids`` holds the ids of its documents one after another as unsigned
16- or 32-bit little-endian integers, ``<part>.ends`` the end of each document
in ids and ``<part>.docs`` its ``doc_id``, both as 64-bit integers. Parts
follow ascending ``doc_id``; the manifest gives each part's first position in
the whole corpus, the prefix sum of the parts before it. Files carry the id of
the task attempt that wrote them, and only attempts that succeeded are in the
manifest, so retried tasks do no harm.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Pieces of text whose ids a worker remembers; when full, it starts afresh.
REMEMBERED = 600_000
#: A stop that may belong to the sign before it; the small form of İ ends in such a sign.
STOP_BEHIND_SIGN = re.compile(r"[.,] (?<=[^\w ]..|[_İ]..)")


class PieceEncoder:
    """Encodes texts with a tokenizer that lower-cases, and treats white space and signs as boundaries.

    Texts are cut at spaces, line breaks and the stops behind words, and each
    distinct piece is encoded once. Plain words are encoded many at a time; the
    tokens that end a word tell them apart again.
    """

    def __init__(self, model: str, width: type):
        self.tokenizer, self.width, self.known = Tokenizer.from_str(model), width, {}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = json.loads(model)["model"].get("end_of_word_suffix")
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocab.items() if suffix and token.endswith(suffix)]] = True

    @staticmethod
    def _pieces(text: str) -> list[str]:
        """Pieces of a text that can be encoded on their own."""
        text = text.replace("\n", " ")
        if "<|" not in text:  # special tokens are told by their case
            try:
                text.encode("latin-1")  # here lower-casing goes letter by letter, as the tokenizer does it
                text = text.lower()
            except UnicodeEncodeError:
                pass
        if not STOP_BEHIND_SIGN.search(text):  # neighbouring signs are one token
            text = text.replace(". ", " . ").replace(", ", " , ")
        return text.split(" ")

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces."""
        words = [p for p in pieces if p.isalpha()]
        lines = [" ".join(words[k:k + 1000]) for k in range(0, len(words), 1000)]
        found = [np.array(f.ids, dtype=self.width) for f in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate([*found, np.zeros(0, self.width)])
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize
        if len(ends) == len(words):  # each word has one end at least, so here each has exactly one
            data, stops = ids.tobytes(), ends.tolist()
            self.known.update(zip(words, map(data.__getitem__, map(slice, [0, *stops], stops))))
            pieces = [p for p in pieces if not p.isalpha()]
        for piece, one in zip(pieces, self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)):
            self.known[piece] = np.array(one.ids, dtype=self.width).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes."""
        cut = [self._pieces(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(list(set(chain.from_iterable(cut)).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


@lru_cache(maxsize=2)
def _encoder(model: str, width: type) -> PieceEncoder:
    """One encoder per worker process and model, which keeps what it learned in earlier tasks."""
    return PieceEncoder(model, width)


def local_path(folder: str) -> str:
    """The path under which every machine has mounted ``folder``."""
    path = folder.removeprefix("file://") if folder.startswith("file://") else folder.removeprefix("file:")
    if "://" in path:
        raise ValueError(f"memory-mapped token files need a mounted folder, not {folder}")
    return path


def write_token_files(docs: DataFrame, folder: str, model: str, end_id: int) -> DataFrame:
    """Encode ``docs (doc_id, text)`` in ascending ``doc_id`` order into a new dataset below ``folder``.

    ``model`` is the content of a ``tokenizer.json``; ``end_id`` closes every
    document, so a null or empty text is that id alone. Null ids come first,
    and equal ids follow the order of their texts. Returns the manifest:
    ``part, ids_file, width, docs, null_ids, tokens, start``.
    """
    path = f"{local_path(folder)}/tokens-{uuid.uuid4().hex}"
    width = np.uint16 if Tokenizer.from_str(model).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else np.uint32
    size = np.dtype(width).itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        task = TaskContext.get()
        name = f"{path}/{task.partitionId():06d}-{task.taskAttemptId()}"
        os.makedirs(path, exist_ok=True)
        encoder, end = _encoder(model, width), np.array([end_id], dtype=width).tobytes()
        count = tokens = null_ids = 0
        with open(f"{name}.ids", "wb") as ids, open(f"{name}.ends", "wb") as ends, open(f"{name}.docs", "wb") as keys:
            for batch in batches:
                for k in range(0, len(batch), 500):
                    part = batch.slice(k, 500)
                    found = encoder.encode(part.column(1).to_pylist())
                    ids.write(b"".join(chain.from_iterable((f, end) for f in found)))
                    stops = tokens + np.cumsum([len(f) // size + 1 for f in found], dtype=np.int64)
                    ends.write(stops.tobytes())
                    null_ids += part.column(0).null_count
                    keys.write(part.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).tobytes())
                    count, tokens = count + len(found), int(stops[-1])
        if count:
            yield pa.RecordBatch.from_pydict({"part": pa.array([task.partitionId()], pa.int32()), "ids_file": [name],
                                              "width": pa.array([size], pa.int32()), "docs": [count],
                                              "null_ids": [null_ids], "tokens": [tokens]})

    schema = "part int, ids_file string, width int, docs long, null_ids long, tokens long"
    parts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
             .mapInArrow(write, schema).collect())  # one row per part, not per document
    parts.sort(key=lambda p: p.part)
    starts = accumulate((p.tokens for p in parts), initial=0)
    rows = [(*p, start) for p, start in zip(parts, starts)]
    manifest = docs.sparkSession.createDataFrame(rows, f"{schema}, start long")
    manifest.coalesce(1).write.parquet(f"file://{path}/manifest")
    return docs.sparkSession.read.parquet(f"file://{path}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents of a dataset from its memory-mapped files.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (its ids as little-endian unsigned 32-bit integers).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(b.to_pylist() for b in batches):
            name = part["ids_file"]
            ids = np.memmap(f"{name}.ids", dtype=f"<u{part['width']}", mode="r")
            ends = np.memmap(f"{name}.ends", dtype="<i8", mode="r")
            keys = np.memmap(f"{name}.docs", dtype="<i8", mode="r")
            first = 0
            while first < len(ends):
                begin = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, begin + (1 << 22), side="right")))
                stops = np.append(begin, ends[first:last])
                data = np.ascontiguousarray(ids[begin: stops[-1]], dtype="<u4")
                offsets = pa.py_buffer(((stops - begin) * 4).astype(np.int32).tobytes())
                binary = pa.Array.from_buffers(pa.binary(), last - first, [None, offsets, pa.py_buffer(data)])
                null = np.arange(first, last) < part["null_ids"]  # they come first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(keys[first:last]), mask=null), pa.array(part["start"] + stops[:-1]), pa.array(np.diff(stops)), binary],
                    names=["doc_id", "start", "n_tokens", "ids"])
                first = last

    files = manifest.repartitionByRange(max(1, manifest.count()), "part")
    return files.select("ids_file", "width", "null_ids", "start").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
