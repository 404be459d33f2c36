"""Language identification by character language models.

Every language has an interpolated Kneser-Ney model of character 4-grams. The
n-grams of an order stand in sorted arrays of 64-bit keys (16 bits for each
character), with the probabilities of all languages beside them. Spark counts
the n-grams and its tasks write the arrays to files that all workers map into
memory, so a model keeps every n-gram and no machine has to hold it. A text
goes to the language with the lowest cross-entropy per character; it is flagged
as rejected where even that is higher than on nearly all texts of the language
that were set aside for calibration.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.shared import shared_file, stored
from fleetscope.session import checkpoint_root

ORDER = 4
_DISCOUNT = 0.75
_BITS = 16
#: Characters scored at once.
_CHUNK = 1 << 18


def _codes(text: str) -> np.ndarray:
    """Small letters as 16-bit codes, anything between words as one space, with a space at both ends."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    raw = np.where(raw < 0x41, 0x20, raw)
    return ((raw & 0xFFFF) ^ (raw >> 16)).astype(np.uint64)


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """Keys of all ``order``-grams."""
    out = codes[: len(codes) - order + 1].copy()
    for j in range(1, order):
        out = (out << np.uint64(_BITS)) | codes[j: len(codes) - order + 1 + j]
    return out.view(np.int64)


def _counted(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 4-grams of the texts and how often each occurs, worked out in runs of bounded size."""
    found, run, size = [], [], 0
    for k, text in enumerate(texts, 1):
        run.append(text)
        size += len(text)
        if size > _CHUNK or k == len(texts):
            found.append(np.unique(_grams(_codes("  ".join(run)), ORDER), return_counts=True))
            run, size = [], 0
    keys, which = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(which, np.concatenate([n for _, n in found])).astype(np.int64)


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang, gram, n``: 4-grams of all texts of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                keys, n = _counted(texts)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()),
                                                  "gram": pa.array(keys), "n": pa.array(n)})
    return docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))


class Part(NamedTuple):
    """Files with the n-grams of one order whose contexts (all characters but the last) follow each other."""

    order: int
    first: int
    path: str


def _mapped(path: str, dtype: type) -> np.ndarray:
    """A file as an array: mapped into memory, or read where the shared folder is no mounted one."""
    store, name = shared_file(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, dtype=dtype, mode="r")
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read(), dtype=dtype)


class LanguageModels:
    """Kneser-Ney models of several languages over common sorted key arrays."""

    def __init__(self, languages: tuple[str, ...], parts: tuple[Part, ...]):
        self.languages = languages
        self.levels = {}
        for order in {p.order for p in parts}:
            own = sorted(p for p in parts if p.order == order)
            self.levels[order] = np.array([p.first for p in own]), [
                (_mapped(f"{p.path}.grams", np.int64), _mapped(f"{p.path}.logs", np.float32).reshape(-1, len(languages)),
                 _mapped(f"{p.path}.contexts", np.int64),
                 _mapped(f"{p.path}.weights", np.float32).reshape(-1, len(languages))) for p in own]

    def logs(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Log probabilities of ascending n-grams in every language, one column for each.

        An n-gram that no language has seen gets the probability of its last
        characters, times what its context leaves to unseen ones. Below single
        characters all codes are equally likely.
        """
        if not order:
            return np.full((len(grams), len(self.languages)), -_BITS * np.log(2), dtype=np.float32)
        out = np.zeros((len(grams), len(self.languages)), dtype=np.float32)
        missed = np.zeros(len(grams), dtype=bool)
        contexts = grams >> _BITS
        firsts, parts = self.levels[order]
        borders = [0, *np.searchsorted(contexts, firsts[1:]), len(grams)]
        for (keys, logs, known, weights), start, end in zip(parts, borders, borders[1:]):
            if start == end:
                continue
            own = grams[start:end]
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            out[start:end] = logs[at]
            gone = np.flatnonzero(keys[at] != own)
            above = contexts[start:end][gone]
            at = np.minimum(np.searchsorted(known, above), len(known) - 1)
            out[start + gone] = np.where((known[at] == above)[:, None], weights[at], 0)
            missed[start + gone] = True
        if missed.any():
            out[missed] += self.endings(grams[missed], order)
        return out

    def endings(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Log probabilities of n-grams without their first character."""
        shorter, which = np.unique(grams & ((1 << _BITS * (order - 1)) - 1), return_inverse=True)
        return self.logs(shorter, order - 1)[which]

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in every language, and the texts' numbers of characters."""
        totals = np.zeros((len(texts), len(self.languages)))
        lengths = np.zeros(len(texts), dtype=np.int64)
        run, owners, size = [], [], 0

        def add() -> None:
            keys, which = np.unique(np.concatenate(run), return_inverse=True)
            starts = np.cumsum([0, *map(len, run[:-1])])
            np.add.at(totals, owners, np.add.reduceat(self.logs(keys, ORDER)[which], starts, axis=0, dtype=np.float64))

        for k, text in enumerate(texts):
            grams = _grams(np.concatenate([np.full(1, 0x20, dtype=np.uint64), _codes(text)]), ORDER)
            lengths[k] = len(grams)
            for i in range(0, len(grams), _CHUNK):
                run.append(grams[i: i + _CHUNK])
                owners.append(k)
                size += len(run[-1])
                if size >= _CHUNK:
                    add()
                    run, owners, size = [], [], 0
        if run:
            add()
        return -totals / np.maximum(lengths, 1)[:, None], lengths


@lru_cache(maxsize=2)
def _opened(languages: tuple[str, ...], parts: tuple[Part, ...]) -> LanguageModels:
    """One set of mapped files per worker process, kept for later tasks."""
    return LanguageModels(languages, parts)


def _write_order(counts: DataFrame, order: int, languages: tuple[str, ...], below: tuple[Part, ...], folder: str) -> list[Part]:
    """Write the arrays of one order from ``counts (lang, gram, n)``; ``below`` are the parts of all lower ones.

    Rows are dealt by context, which has 65,536 n-grams at most, and a task
    holds one batch and one context at a time.
    """
    def smoothed(rows: pa.Table) -> tuple[np.ndarray, ...]:
        keys, which = np.unique(rows.column("gram").to_numpy(), return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        seen[which, pc.index_in(rows.column("lang"), pa.array(languages, pa.string())).to_numpy()] = rows.column("n").to_numpy()
        contexts, starts, of = np.unique(keys >> _BITS, return_index=True, return_inverse=True)
        total = np.add.reduceat(seen, starts, axis=0)
        kinds = np.add.reduceat(seen > 0, starts, axis=0, dtype=np.int64)
        weights = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        share = np.maximum(seen - _DISCOUNT, 0) / np.maximum(total, 1)[of]
        logs = np.log(share + weights[of] * np.exp(_opened(languages, below).endings(keys, order)))
        return keys, logs.astype(np.float32), contexts, np.log(weights).astype(np.float32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, first, rest = TaskContext.get(), None, []
        path = f"{folder}/{order}-{task.partitionId():06d}-{task.taskAttemptId()}"
        store, name = shared_file(path)
        with ExitStack() as files:
            outs = []
            for batch in chain(batches, [None]):
                new = [] if batch is None else [pa.Table.from_batches([batch])]
                rows = pa.concat_tables(rest + new) if rest + new else None
                if rows is None or not len(rows):
                    continue
                contexts = rows.column("gram").to_numpy() >> _BITS
                whole = len(rows) if batch is None else int(np.searchsorted(contexts, contexts[-1]))
                rest = [rows.slice(whole)]
                if not whole:
                    continue
                if first is None:
                    first = int(contexts[0])
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    outs = [files.enter_context(store.open_output_stream(f"{name}.{kind}"))
                            for kind in ("grams", "logs", "contexts", "weights")]
                for out, values in zip(outs, smoothed(rows.slice(0, whole))):
                    out.write(values.tobytes())
        if first is not None:
            yield pa.RecordBatch.from_pydict({"order": pa.array([order], pa.int32()), "first": [first], "path": [path]})

    dealt = (counts.withColumn("context", F.shiftright("gram", _BITS)).repartitionByRange("context")
             .sortWithinPartitions("gram").select("lang", "gram", "n"))
    return [Part(*row) for row in dealt.mapInArrow(write, "order int, first long, path string").collect()]


def train(docs: DataFrame, calibration: float = 0.02) -> Callable[[Column], Column]:
    """Learn from ``docs (doc_id, text, lang)``; rows without text or language are ignored.

    All texts are counted and every n-gram is kept, but for the share
    ``calibration`` of texts, drawn by a hash, on which the limit for rejection
    is set. Returns a column function from a text to a struct
    ``lang, score, rejected``: the language, ``und`` for a text that is null
    or has no letter; the probability of that language among all, from 0 to
    1; and whether the text looks like none of them.
    """
    docs = docs.select("doc_id", "lang", F.col("text").cast("string")).filter("lang is not null and text is not null")
    aside = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(10_000)) < int(10_000 * calibration)
    counts = {ORDER: stored(count_grams(docs.filter(~aside)), "gram-counts")}
    for order in range(ORDER - 1, 0, -1):  # below the highest order, in how many contexts an n-gram is seen
        ending = F.col("gram").bitwiseAND(F.lit((1 << _BITS * order) - 1))
        counts[order] = counts[order + 1].groupBy("lang", ending.alias("gram")).agg(F.count("*").alias("n"))
    languages = tuple(sorted(r.lang for r in counts[ORDER].select("lang").distinct().collect()))
    if not languages:
        return _identifier((), (), {})
    folder = f"{checkpoint_root(docs.sparkSession)}/corpus/language-models-{uuid.uuid4().hex}"
    parts: tuple[Part, ...] = ()
    for order in range(1, ORDER + 1):
        parts += tuple(_write_order(counts[order], order, languages, parts, folder))
    tried = docs.filter(aside).select("lang", _identifier(languages, parts, {})("text").alias("found"))
    limits = {r.lang: r.limit for r in tried.filter("lang = found.lang").groupBy("lang").agg(
        F.percentile_approx("found.entropy", 0.995).alias("limit")).collect()}
    return _identifier(languages, parts, limits)


def _identifier(languages: tuple[str, ...], parts: tuple[Part, ...], limits: dict[str, float]) -> Callable[[Column], Column]:
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("entropy", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("lang string, score double, entropy double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        out = [{"lang": "und", "score": 0.0, "entropy": None, "rejected": True}] * len(texts)
        some = [k for k, text in enumerate(texts) if languages and text and any(map(str.isalpha, text))]
        if not some:
            return pa.array(out, kind)
        for k, entropy, length in zip(some, *_opened(languages, parts).entropies([texts[k] for k in some])):
            best = int(entropy.argmin())
            # neighbouring characters depend on each other, so a text counts for fewer than it has
            chance = 1 / np.exp(np.minimum((entropy[best] - entropy) * length / 4, 0)).sum()
            out[k] = {"lang": languages[best], "score": float(chance), "entropy": float(entropy[best]),
                      "rejected": bool(entropy[best] > limits.get(languages[best], np.inf))}
        return pa.array(out, kind)
    return identify
