"""Corpus operators on small rows built here; all texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetscope.llm import bpe, language_models, quality_classifier, token_files
from fleetscope.llm.components import connected_components
from fleetscope.llm.curriculum import training_plan
from fleetscope.llm.divergence_rules import quality_rules
from fleetscope.llm.line_templates import recurring_lines, without_recurring_lines
from fleetscope.llm.page_text import main_text, page_blocks
from fleetscope.llm.shingle_join import similar_texts
from fleetscope.llm.vector_links import near_vectors
from fleetscope.session import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string, component string, n_dropped int"
WORDS = "the of and to a in is that it for was with river stone garden window paper light under over bread cloud".split()


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.choice(["", "ly", "er", "ing"])) for _ in range(words)).capitalize() + "."


def docs(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, "x", 1) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and blank texts, a very long word, repeated rows and ids, a null id and source."""
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t", None), (4, "x" * 200_000, "b"), (5, prose(1), "b"), (5, prose(1), "b"),
            (5, prose(2), "c"), (None, prose(3), "c"), (6, "é 漢字 \U0001F600 <|endoftext|>", None), (7, "One", "a")]
    return docs(spark, rows).cache()


def brute_components(links, nodes):
    label = {n: n for n in nodes}
    while True:
        new = {n: min([label[n], *(label[b] for a, b in links if a == n), *(label[a] for a, b in links if b == n)]) for n in nodes}
        if new == label:
            return label
        label = new


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(1000, 1050)] + [(3, 3)]
    random.Random(5).shuffle(links)
    found = connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == brute_components(links, nodes)


@pytest.mark.parametrize("width,similarity", [(3, 0.9), (5, 0.8)])
def test_similar_texts_match_brute_force(spark, width, similarity):
    draw, rows = random.Random(9), []
    for base in range(12):
        text = prose(base, draw.choice([4, 30, 200])).split(" ")
        for copy in range(6):
            for _ in range(copy // 2 * len(text) // 100):
                text[draw.randrange(len(text))] = "changed"
            rows.append((len(rows), " ".join(text), "s"))
    sets = {}
    for i, t, _ in rows:
        words = t.lower().split()
        sets[i] = {tuple(words[k: k + width]) for k in range(max(1, len(words) - width + 1))}
    links = [(a, b) for a in sets for b in sets if a < b
             and len(sets[a] & sets[b]) * 100 >= round(similarity * 100) * len(sets[a] | sets[b])]
    found = similar_texts(docs(spark, rows), width, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), c) for i, c in brute_components(links, sets).items()}


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((40, 16))
    near = np.vstack([base, base[:20] + 0.2 * draw.standard_normal((20, 16)), base[:5], 3 * base[5:8]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(near)] + [(100 + i, v, 1) for i, v in enumerate(odd)]
    unit = near.astype(float) / np.linalg.norm(near.astype(float), axis=1, keepdims=True)
    links = [(a, b) for a in range(len(near)) for b in range(a) if unit[a] @ unit[b] >= 0.95]
    label = brute_components(links, range(len(near)))
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert len(found) == len(rows)
    for r in found:
        degree = sum(r.vec_id in pair for pair in links)
        assert (r.n_links, r.component_id, r.kept) == (degree, label.get(r.vec_id, r.vec_id), label.get(r.vec_id, r.vec_id) == r.vec_id)


def test_vectors_of_extreme_length_link(spark):
    rows = [(1, [3.0, 4.0]), (2, [3e200, 4e200]), (3, [3e-200, 4e-200]), (4, [-3e200, 4e200]), (5, [0.0, 5e-324])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (0, 5)}


def test_byte_pairs_match_the_tokenizer(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, model = Tokenizer.from_file(path), bpe.read_model(path)
    rows = odd.select("text", bpe.round_trip(model)("text").alias("done"), bpe.encoder(model)("text").alias("ids")).collect()
    for r in rows:
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert list(r.done.ids) == list(r.ids) == ids and r.done.text == (r.text or "")
    codec, draw = bpe.Codec(model), random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choice("ab \n\té'st1.<|> 漢") for _ in range(draw.randrange(50)))
        assert codec.encode(text).tolist() == known.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, start = Tokenizer.from_file(path), 0
    manifest = token_files.write_token_files(odd, checkpoint_root(spark), bpe.read_model(path), end_id=2)
    found = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    rows = sorted(odd.select("doc_id", "text").collect(), key=lambda r: (r.doc_id or -1, (r.text or "").encode()))
    for r, want in zip(found, rows, strict=True):
        ids = [*known.encode(want.text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (want.doc_id, start, ids)
        start += len(ids)


def test_token_files_tell_null_ids_from_negative_ones(spark):
    model = bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    table = docs(spark, [(i, "a", "a") for i in (-1, None, -5, 0, None)])
    manifest = token_files.write_token_files(table, checkpoint_root(spark), model, end_id=2)
    found = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, None, -5, -1, 0]


def test_pieces_match_the_tokenizer():
    model = bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(1)
    texts = ["", "İ. ΑΣ. x", "<|ENDOFTEXT|> a", "<|endoftext|>. b", "a_. b", "#. x", "q\u0301. z", "a\x1c. b", "it's, 12. ½. ² ,"]
    texts += ["".join(draw.choices("aBé .,'\n_#1İΣś<|t½\u0301", k=draw.randrange(40))) for _ in range(5000)]
    found = token_files.PieceEncoder(model, np.uint16).encode(texts)
    tokenizer = Tokenizer.from_str(model)
    assert [np.frombuffer(f, np.uint16).tolist() for f in found] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_mix_fills_targets_and_repeats_no_more_than_twice(spark, odd):
    rows = [(i, prose(i, 20 + i % 30), f"s{i % 10 % 4}") for i in range(800)]
    plan = training_plan(docs(spark, rows)).collect()
    total, targets = sum(r.size for r in plan), {r.source: r.target for r in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        taken = sum(r.taken for r in plan if r.source == source)
        assert abs(taken - target) <= 50 and target <= 2 * plan[0].source_size * 10
    assert all(r.taken in (0, r.size, 2 * r.size) and all(0 <= t <= 1 for t in r.times) for r in plan)
    assert sorted(plan) == sorted(training_plan(docs(spark, rows)).collect())
    assert training_plan(odd).count() == odd.count() and training_plan(odd.limit(0)).count() == 0


def test_mix_puts_the_turns_of_all_sources_in_one_order(spark):
    rows = [(i, prose(i, 1 + i % 30), f"s{i % 3}") for i in range(3000)] + [(7, prose(7), "s1")] * 2 + [(None, "", None), (None, None, "s0")]
    plan = training_plan(docs(spark, rows).repartition(5)).collect()
    assert len(plan) == len(rows) and all(len(r.positions) == len(r.times) for r in plan)
    turns = sorted((p, t, r.source, r.size) for r in plan for p, t in zip(r.positions, r.times))
    words = 0
    for position, _, _, size in turns:
        assert position == words
        words += size
    assert words == sum(r.taken for r in plan) and [t for _, t, _, _ in turns] == sorted(t for _, t, _, _ in turns)
    # at both ends of training, sources have the weights that their schedules name there
    targets = {r.source: r.target for r in plan if r.source}
    for end, part in ((0, turns[:len(turns) // 20]), (1, turns[-(len(turns) // 20):])):
        due = {s: targets[s] * (1 + slope * (2 * end - 1)) for s, slope in (("s0", -0.5), ("s1", 0.0), ("s2", 0.5))}
        for source in due:
            share = sum(size for _, _, s, size in part if s == source) / sum(size for _, _, _, size in part)
            assert share == pytest.approx(due[source] / sum(due.values()), abs=0.05)


def test_recurring_lines_stay_in_the_first_document(spark, odd):
    rows = [(i, f"{prose(i)}\nOrder {i} shipped to user{i}@mail.example on day {i}\n", "s") for i in range(12)] + [(50, "Order 9 shipped to a@b on day 1", "s")]
    table = docs(spark, rows)
    found = {r.doc_id: r for r in recurring_lines(table).collect()}
    assert found[0].text == rows[0][1] and found[0].n_dropped == 0
    assert all(found[i].text == prose(i) + "\n" and (found[i].n_lines, found[i].n_dropped) == (3, 1) for i in range(1, 12))
    kept = without_recurring_lines(table)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == set(range(12))
    same = recurring_lines(odd)
    assert same.filter("n_dropped > 0").count() == 0 and same.count() == odd.count() == without_recurring_lines(odd).count()


def test_lines_without_fixed_text_stay_unless_equal(spark):
    # made-up rows, numbers, links and unspaced text that differ from document to document
    lines = ["name{i},{i},blue", "{i}", "https://site.example/{i}", "第{i}段文字只在这里出现", "| {i} | 7 | {i}5 |", "day {i} {i}1 {i}2 of it"]
    rows = [(i, "\n".join(x.format(i=i) for x in lines), "s") for i in range(12)] + [(20 + i, f"77,88\nown {prose(i)}", "s") for i in range(12)]
    found = {r.doc_id: r.text for r in recurring_lines(docs(spark, rows)).collect()}
    assert all(found[i] == rows[i][1] for i in range(12))
    assert found[20] == rows[12][1] and all(found[20 + i] == f"own {prose(i)}" for i in range(1, 12))
    assert without_recurring_lines(docs(spark, rows)).count() == len(rows)


def test_long_lines_go_from_the_second_document_on(spark):
    rows = [(i, f"{prose(i)}\n{prose(99)}\nShort line", "s") for i in range(2)]
    found = {i: (text, dropped) for i, text, _, dropped in recurring_lines(docs(spark, rows)).collect()}
    assert found == {0: (rows[0][1], 0), 1: (f"{prose(1)}\nShort line", 1)}


def test_rule_counts_match_brute_force(spark, odd):
    again = prose(4, 12)
    rows = [(10, f"{again}\n{again}\n\n{again} tail | # $", "s"), (11, "a " * 30, "s"), (12, prose(5, 300), "s"),
            (13, "| ".join(prose(6, 300).upper().split()), "s")] + [(20 + i, prose(i, 300), "s") for i in range(8)]
    table = docs(spark, rows).union(odd.filter("doc_id is not null"))
    texts = [(r.doc_id, r.text or "") for r in table.collect()]
    want = []
    for i, text in texts:
        words, seen = re.findall(r"[^\x20\x09-\x0D]+", text), {}
        for k in range(len(words) - 7):
            seen.setdefault(tuple(words[k: k + 8]), []).append(k)
        covered = {j for ks in seen.values() if len(ks) > 1 for k in ks for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)))
    found = quality_rules(table)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(map(tuple, found.select(*names).collect())) == sorted(want)
    kept = {r.doc_id: r.kept for r in found.collect()}
    assert kept[12] and not kept[13] and not kept[11] and not kept[1]
    assert quality_rules(odd.limit(0)).count() == 0


def test_classifier_separates_held_out_texts(spark, odd):
    bad = lambda i: " ".join(w.upper() + "!!" for w in prose(i).split())
    rows = [(i, bad(i) if i % 4 == 0 else prose(i), "s") for i in range(600)]
    table = docs(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    score = quality_classifier.train(table, labels)
    found = table.filter("doc_id >= 400").select("doc_id", score("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 4 > 0) for r in found]) >= 0.95
    assert odd.filter(score("text").between(0, 1)).count() == odd.count()
    assert table.limit(1).select(quality_classifier.train(table, labels.limit(0))("text")).first()[0] == 0.5


def test_languages_of_held_out_texts(spark, odd):
    other = lambda i: prose(i).translate(str.maketrans("aeiouth", "ôäüéîzk"))
    rows = [(i, other(i) if i % 2 else prose(i), "yy" if i % 2 else "xx") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    identify = language_models.train(table.filter("doc_id < 150"))
    found = table.filter("doc_id >= 150").select("lang", identify("text").alias("f")).collect()
    assert all(r.f.lang == r.lang and 0 <= r.f.score <= 1 for r in found)
    blank = {r.doc_id: r.f.lang for r in odd.select("doc_id", identify("text").alias("f")).collect()}
    assert blank[1] == blank[2] == blank[3] == "und" != blank[7]
    nothing = language_models.train(table.limit(0))
    assert table.limit(1).select(nothing("text")["lang"]).first()[0] == "und"


def test_language_models_match_a_plain_calculation(spark):
    texts = {"x": ["abab ba \ud55c\uae00", "abba \uae00\ud55c ab"], "y": ["bcbc \u00e9a", "cab abc", "cc"]}
    rows = [(k, text, lang) for lang, own in texts.items() for k, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(1)
    identify = language_models.train(docs, calibration=0)

    def plain(counts, gram):
        """Interpolated Kneser-Ney probability of the last character of ``gram``."""
        if not gram:
            return 1 / 65536
        own = {g: n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        lower = plain(counts, gram[1:])
        if not own:
            return lower
        return (max(own.get(gram, 0) - 0.75, 0) + 0.75 * len(own) * lower) / sum(own.values())

    models = {}
    for lang, own in texts.items():
        text = " " + "  ".join(own) + " "
        counts = {4: Counter(text[i:i + 4] for i in range(len(text) - 3))}
        for order in (3, 2, 1):
            counts[order] = Counter(g[1:] for g in counts[order + 1])
        models[lang] = counts
    tried = ["abab", "cab \u00e9", "zz \ud55c", "b" * 50]
    found = spark.createDataFrame([(t,) for t in tried], "text string").select("text", identify("text").alias("f")).collect()
    for text, f in found:
        padded = f"  {text} "
        grams = [padded[i:i + 4] for i in range(len(padded) - 3)]
        entropy = {lang: -sum(math.log(plain(counts, g)) for g in grams) / len(grams) for lang, counts in models.items()}
        assert f.lang == min(entropy, key=entropy.get)
        assert f.entropy == pytest.approx(entropy[f.lang], rel=1e-5)


def test_page_text_drops_marked_and_repeated_parts(spark):
    notice = "All visitors of this site agree to the rules that we post here today"
    page = ("<html><head><title>t</title><script>a('</p>')</script></head><body><nav><a>Home</a></nav><div>{notice}</div>"
            "<article><h1>Title &amp; {i}</h1><p>Shared  text\n<b>that</b> every article quotes in full length here</p><br></article>"
            "<div class='user-comments'>nice</div><footer>&copy; x</footer>")
    rows = [(i, f"http://h.example/{i}", page.format(i=i, notice=notice)) for i in range(3)]
    rows += [(7, "http://other.example/", f"<p>{notice}<p>two"), (8, None, None), (9, "x", "plain < text")]
    found = {r.page_id: r for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(3):
        assert found[i].text == f"Title & {i}\nShared text that every article quotes in full length here"
        assert found[i].n_chars == len(found[i].text)
    assert [found[i].text for i in (7, 8, 9)] == [f"{notice}\ntwo", "", "plain < text"]


def seen(page):
    return " ".join(w for words, kind in page_blocks(page) if kind != "aside" for w in words)


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><p>{}</p></body>", "<div class='content no-sidebar'><p>{}</p></div>",
    "<article class='comments-open'>{}</article>", "<main id=menu>{}</main>",
    "<div class='share-page'><article>{}</article></div><div class='user-comments'>" + "nice " * 200 + "</div>",
    "<div class='banner-layout'><p>{}</p></div><div class='sidebar'>x</div>"])
def test_class_words_do_not_hide_the_article(page):
    assert seen(page.format(prose(1))) == prose(1)


@pytest.mark.parametrize("page", [
    "<svg class='icon'/><p>{}</p><svg><path/></svg>", "<div><button>Go</div><p>{}</p><button>Go</button>",
    "<div><select><option>a</div><p>{}</p>", "<button>Go<p>{}</p>", "<p><span><button>Go</span>{}</p>",
    "<button><div>Go</div></button>{}<script>if (a) '<p>never closed'"])
def test_unclosed_elements_do_not_hide_the_text_after_them(page):
    assert seen(page.format(prose(1))) == prose(1)


def test_repeated_words_of_a_large_host_match_brute_force(spark):
    draw = random.Random(1)
    pages = [[draw.choice("abc") for _ in range(draw.randrange(40))] for _ in range(12)]
    pages[6:6] = [[f"w{n}x{k}" for k in range(12)] for n in range(600)]
    pages[0] += (notice := "this notice stands on the first and the last page".split())
    pages[-1] += notice
    runs = [{tuple(p[k: k + 8]) for k in range(len(p) - 7)} for p in pages]
    has = {}
    for n, own in enumerate(runs):
        for run in own:
            has.setdefault(run, set()).add(n)
    rows = [(n, "http://h.example/", " ".join(p)) for n, p in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_repeated) for r in main_text(table.repartition(7)).collect()}
    for n, page in enumerate(pages):
        covered = {j for k in range(len(page) - 7) if len(has[tuple(page[k: k + 8])]) > 1 for j in range(k, k + 8)}
        assert found[n] == (" ".join(w for j, w in enumerate(page) if j not in covered), len(covered))


def test_operators_take_odd_and_empty_tables(spark, odd):
    found = {r.doc_id: r for r in similar_texts(odd).filter("doc_id < 5 or doc_id > 5").collect()}
    assert all(found[i].component_id == i for i in (1, 2, 3, 4, 6, 7)) and found[1].n_shingles == found[3].n_shingles == 0
    assert similar_texts(odd).count() == odd.count() and similar_texts(odd.limit(0)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert near_vectors(vectors).count() == main_text(pages).count() == recurring_lines(odd.limit(0)).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = token_files.write_token_files(odd.limit(0), checkpoint_root(spark), bpe.read_model(path), end_id=2)
    assert token_files.read_token_files(manifest).count() == 0


def test_pipeline_stages_keep_documents_with_null_and_repeated_ids(spark):
    texts = [(None, 1), (None, 2), (5, 3), (5, 4), (5, 3), (6, 3), (7, 1)]
    table = docs(spark, [(i, prose(k), "s") for i, k in texts])
    kept = corpus_pipeline.keep_one_of_similar(spark, corpus_pipeline.drop_recurring_lines(spark, table.filter("doc_id is null or doc_id = 5"), ""), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, prose(1)), (0, prose(2)), (5, prose(3)), (5, prose(4))])
    kept = corpus_pipeline.keep_one_of_similar(spark, table, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(7, prose(1)), (0, prose(2)), (5, prose(3)), (5, prose(4))])
    mixed = corpus_pipeline.mix_sources(spark, table, "")
    assert mixed.columns == table.columns and {(r.doc_id, r.text) for r in mixed.collect()} == {(i, prose(k)) for i, k in texts}
    assert mixed.count() == sum(len(r.times) for r in training_plan(table).collect())
