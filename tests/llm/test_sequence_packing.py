"""Packed sequences hold every token once and have no gap; all texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetscope.llm.sequence_packing import best_pattern, cutting_plan, pack_sequences

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pattern_is_the_most_valuable_one():
    draw = np.random.default_rng(3)
    for _ in range(20):
        value = draw.random(6) * np.arange(6)
        worth, pattern = best_pattern(value)
        fills = [p for p in product(range(7), repeat=5) if sum(n * (k + 1) for k, n in enumerate(p)) == 6]
        assert worth == pytest.approx(max(sum(n * value[k + 1] for k, n in enumerate(p)) for p in fills))
        assert pattern @ np.arange(6) == 6 and pattern @ value == pytest.approx(worth)


def test_plan_uses_no_document_twice_and_leaves_little():
    demand = np.bincount(np.random.default_rng(1).lognormal(3, 1, 100_000).astype(int) % 255 + 1, minlength=256)
    plan = cutting_plan(demand)
    used = sum(pattern * times for pattern, times in plan)
    assert all(pattern @ np.arange(256) == 256 for pattern, _ in plan)
    assert (used <= demand).all() and (demand - used) @ np.arange(256) < 0.01 * demand @ np.arange(256)
    assert cutting_plan(np.zeros(256, dtype=int)) == []


@pytest.mark.parametrize("length", [256, 4096])
def test_every_token_lies_in_one_piece(spark, length):
    draw = random.Random(6)
    words = "river stone light of the and paper cloud, garden. window".split()
    texts = [" ".join(draw.choices(words, k=int(draw.lognormvariate(4, 1.2)))) for _ in range(2500)]
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(9000, None, "x", 1), (9001, "", "x", 1), (9002, "stone " * 40_000, "x", 1),
                                                          (9003, "stone " * (length - 1), "x", 1)] + [(5, texts[5], "x", 1)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, task string, units int").repartition(5)
    with open(MODEL, encoding="utf-8") as file:
        model = file.read()
    found = pack_sequences(frame, model, 2, length).collect()
    tokenizer, ids = Tokenizer.from_str(model), {}
    for doc_id, text, *_ in rows:
        ids[doc_id] = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
    covered, sequences = defaultdict(list), defaultdict(list)
    for p in found:
        assert p.length > 0 and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start: p.start + p.length].tobytes())
        covered[p.doc_id] += range(p.start, p.start + p.length)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert {d: sorted(c) for d, c in covered.items()} == {
        d: sorted([*range(len(i))] * (3 if d == 5 else 1)) for d, i in ids.items()}
    sizes = []
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        sizes.append(sum(n for _, n in pieces))
    assert all(s == length or s < length and s & (s - 1) == 0 for s in sizes) and sum(s < length for s in sizes) < 13
    assert sorted(sequences) == list(range(len(sizes)))
    assert pack_sequences(frame.limit(0), model, 2, length).count() == 0


@pytest.mark.parametrize("words", [0, 90, 150, 255, 700])
def test_documents_that_fit_no_pattern_are_cut_anywhere(spark, words):
    with open(MODEL, encoding="utf-8") as file:
        model = file.read()
    text = " ".join(("river stone light of the and paper cloud " * words).split()[:words])
    ids = np.array([*Tokenizer.from_str(model).encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
    found = pack_sequences(spark.createDataFrame([(None, text)] * 30, "doc_id long, text string").repartition(3), model, 2, 256).collect()
    assert all(p.doc_id is None and p.ids_crc32 == zlib.crc32(ids[p.start: p.start + p.length].tobytes()) for p in found)
    covered = np.zeros(len(ids), dtype=int)
    for p in found:
        covered[p.start: p.start + p.length] += 1
    assert (covered == 30).all()


def test_ids_stay_where_they_are_but_for_those_near_a_cut(spark, capsys):
    with open(MODEL, encoding="utf-8") as file:
        model = file.read()
    docs = spark.createDataFrame([(k, "river stone " * k) for k in range(300)], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # joins as on large tables
    try:
        pack_sequences(docs, model, 2, 256).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = re.findall(r"\) (?:Broadcast)?Exchange\s*\nInput.*", capsys.readouterr().out)
    assert any("last_ids#" in m for m in moved) and not any(re.search(r"\bids#", m) for m in moved)
