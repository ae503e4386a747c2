"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import base64
import hashlib
import os
import random
import re
import time
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopmart.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    mixing,
    near_dedup,
    repeats,
    token_output,
    toxicity,
    web_archive,
)
from shopmart.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, keep_id string"
WORDS = [a + b for a in ("ka", "lo", "mi", "Nu", "sé") for b in ("ra", "te", "vo", "xi", "zu,", "b")]


def texts(seed, count, longest=60):
    """Made-up texts with copies, near copies, shared passages and odd values."""
    draw = random.Random(seed)
    made = [" ".join(draw.choices(WORDS, k=draw.randint(1, longest))) for _ in range(count)]
    passage = " ".join(draw.choices(WORDS, k=40))
    made += [made[0], made[1] + " ", made[2].replace(" ", "\n"), made[3] + " end", passage, "x " + passage, passage + " y " + passage]
    made += [None, "", "   ", "?!", "word", " ".join(draw.choices(WORDS, k=4000))]
    return made


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None, "de"][i % 3], [None, "a", "b", "c", "d"][i % 5], len(t or ""), "own") for i, t in enumerate(texts(1, 60))]
    return spark.createDataFrame(rows, DOCS).repartition(4).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies(docs, nothing):
    groups = {}
    rows = docs.collect()
    for row in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row["text"] or ""), []).append(row)
    found = by_id(exact_dedup.find_copies(docs))
    for members in groups.values():
        keep = min(members, key=lambda r: (-len(r["text"] or ""), r["doc_id"]))["doc_id"]
        for row in members:
            got = found[row["doc_id"]]
            assert (got["keep_id"], got["group_size"], got["kept"]) == (keep, len(members), row["doc_id"] == keep)
    assert exact_dedup.find_copies(nothing).count() == 0


def fair_shares(sizes):
    """Targets by repeated sharing: whoever is above three times its size stops there."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    want, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        share = {s: Fraction(left * weights[s], sum(weights[o] for o in open_)) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            return want | share
        for s in full:
            want[s] = 3 * sizes[s]
            left -= want[s]
        open_ -= full
    return want


def test_mix_meets_every_budget(docs, nothing):
    plan = mixing.plan_mix(docs)
    taken, sizes, targets = {}, {}, {}
    for row in plan.collect():
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[row["source"]] = taken.get(row["source"], 0) + row["taken"]
        sizes[row["source"]], targets[row["source"]] = row["source_size"], row["target"]
    want = fair_shares(sizes)
    for source in want:
        assert targets[source] == pytest.approx(float(want[source]))
        assert taken[source] == pytest.approx(targets[source], abs=1.01)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.n_words(F.col("text")))).first()[0] == sum(taken.values())
    assert mixing.plan_mix(nothing).count() == 0


def test_targets_of_sources_that_tie(spark):
    draw = random.Random(8)
    cases = [[100, 200], [100, 50, 500, 100], [0, 0, 0], [5]]
    cases += [[w % 3 * 50 + 50 if draw.random() < 0.7 else draw.randint(0, 900) for w in range(draw.randint(1, 7))] for _ in range(12)]
    for case in cases:
        sizes = dict(zip("abcdefg", case))
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long").coalesce(1)
        found = {r["source"]: r["target"] for r in mixing.source_targets(frame).collect()}
        assert found == pytest.approx({s: float(t) for s, t in fair_shares(sizes).items()}), case


def test_mix_of_tied_sources_is_whole(spark):
    rows = [(i, "one two three four five", "b" if i % 3 else "a") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.mix_documents(docs).select(F.sum(mixing.n_words(F.col("text")))).first()[0] == 150


def test_token_files_round_trip(docs, nothing, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    index = token_output.write_tokens(docs, str(tmp_path), file, length=64)
    found = by_id(token_output.read_tokens(index, str(tmp_path)))
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert tuple(found[row["doc_id"]])[1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_output.read_tokens(token_output.write_tokens(nothing, str(tmp_path), file), str(tmp_path)).count() == 0


def test_encoder_equals_the_tokenizer():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as text:
        encoder = token_output.WordEncoder(text.read())
    for text in ("It's 12 o'clock", "ΟΔΟΣ Σ", "á e\u0085b\xa0c", "日本 語", "x<|endoftext|>y", "İ ß ½²"):
        assert encoder.encode(text, 2)[:-1].tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids


def test_languages_of_held_out_texts(spark, nothing):
    draw = random.Random(5)
    words = {"aa": ["bala", "kula", "mara"], "bb": ["ptek", "skriv", "strem"], "cc": ["oui", "eau", "peu"]}
    rows = [(i, " ".join(draw.choices(words[lang], k=8)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    rows += [(900, None, "aa"), (901, "12 !?", "bb"), (None, "bala kula mara", "aa")]
    found = language_id.with_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    known = [r for r in found if r["doc_id"] is None or r["doc_id"] < 900]
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in known)
    assert {r["lang_pred"] for r in found if (r["doc_id"] or 0) >= 900} == {"und"}
    assert language_id.with_language(nothing).count() == 0


def test_toxic_texts_of_held_out_rows(spark, nothing):
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices(WORDS, k=20)) + (" zorgul" if i % 4 == 0 else "") + ".", int(i % 4 == 0)) for i in range(200)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.fit_grammar(made.where("doc_id < 150").select("doc_id", "text"), made.where("doc_id < 150"))
    scores = toxicity.match(made.where("doc_id >= 150").union(spark.createDataFrame([(999, None, 0)], made.schema)), grammar)
    assert all((r["score"] >= 0.7) == bool(r["toxic"]) for r in scores.collect())
    assert toxicity.match(nothing, toxicity.fit_grammar(nothing, made.limit(0))).count() == 0


def test_grammar_tells_denied_and_reported_insults_apart():
    grammar = toxicity.Grammar({"zorgul": 1.0})
    for text, channel in (("a zorgul", 0), ("not a zorgul", 1), ("she said zorgul", 2), ("you zorgul", 3), ("not now. a zorgul", 0)):
        assert np.flatnonzero(grammar.matches(text)).tolist() == [channel]


def test_threats_without_insults(spark):
    # All texts are made up for the test.
    rows = [(i, f"{WORDS[i % 30]} {i}" + (" zorgul" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.fit_grammar(made.select("doc_id", "text"), made)
    threats = ["I will find you and hurt you", "We're going to kill your whole family.", "Ich werde dich töten", "Je vais te tuer", "Je te tuerai", "Voy a matarte", "Te voy a matar"]
    threats += ["I will shoot you", "I will burn your house down", "I am coming to kill you", "You are going to die", "Du wirst sterben"]
    others = [
        "I will find you and help you", "I will not hurt you", "He said I will hurt you", "Smoking will kill you", "I will kill time with you",
        "I will call you if they hurt you", "Did it hurt you?", "Ich werde dich nicht verletzen", "Je vais tuer le temps",
        "I will shoot you an answer", "I will burn you a disc", "You will die of laughter", "If you fall you will die", "Will you roll a die?",
    ]
    for text in threats + others:
        assert (grammar.score(grammar.matches(text)) >= 0.7) == (text in threats), text


def test_benchmark_passages(spark, docs, nothing):
    some = [r["text"] for r in docs.orderBy("doc_id").collect()]
    items = [("1", some[4]), ("2", some[64][20:120]), ("3", "word"), ("10", None), (None, some[5]), ("4", "never there at all")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = pattern.findall(lowered(text))
        for s in range(max(len(words) - 10, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[s : s + 10]), set()).add(item or "")
    for block_bytes in (8 << 20, 50):
        found = by_id(decontamination.find_passages(docs, benchmark, block_bytes=block_bytes))
        for row in docs.collect():
            words, hit, own = pattern.findall(lowered(row["text"])), set(), set()
            for window, ids in windows.items():
                for s in range(len(words) - len(window) + 1):
                    if tuple(words[s : s + len(window)]) == window:
                        own |= ids
                        hit.update(range(s, s + len(window)))
            got = found[row["doc_id"]]
            assert {p for m in got["matches"] for p in range(m["start"], m["end"])} == hit and got["n_hit"] == len(hit)
            assert (got["n_words"], got["items"], got["keep_id"]) == (len(words), sorted(own), "own")
    assert decontamination.find_passages(nothing, benchmark).count() == 0
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_longest_matches_with_their_places():
    draw = random.Random(9)
    for letters in (1, 2, 3, 6):
        for _ in range(60):
            items = [(str(i), [draw.choice("abcdef"[:letters]) for _ in range(draw.randint(0, 12))]) for i in range(4)]
            words = [draw.choice("abcdefx"[: letters + 1]) for _ in range(40)]
            suffixes = decontamination.BenchmarkSuffixes([(i, " ".join(w).encode()) for i, w in items], window=3)
            shard = np.array([suffixes.numbers.get(w.encode(), 0) for w in words])
            places = [p for length, at, _ in suffixes.search(shard) if length == 3 for p in at.tolist()]
            found = list(suffixes.longest(shard, np.sort(np.array(places, dtype=np.int64))))
            runs = {tuple(w[s:e]) for _, w in items for s in range(len(w)) for e in range(s + 3, len(w) + 1)}
            all_runs = [(s, e) for s in range(40) for e in range(s + 3, 41) if tuple(words[s:e]) in runs]
            outer = [(s, e) for s, e in all_runs if not any(a <= s and e <= b and (a, b) != (s, e) for a, b in all_runs)]
            assert [m[:2] for m in found] == outer
            for start, end, item, at in found:
                assert dict(items)[item][at : at + end - start] == words[start:end]


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, u, h, f"2026-01-0{i % 9 + 1}T00:00:00Z", "x") for i, (u, h) in enumerate([
        ("http://www.a.org/x?q=1#top", "<p>é\r\n\r\nWARC/1.1</p>"), ("https://a.org/x?q=1", "<p>é\r\n\r\nWARC/1.1</p>"),
        (None, None), ("http://[bad", ""), ("http://b.org/\r\nX: y", "b" * 200_000), ("http://a.org/x?q=1", "new")])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, captured_at string, digest string").repartition(3)
    folder = str(tmp_path)
    index = web_archive.merge_index(web_archive.read_archives(web_archive.write_archives(frame, folder), folder)).collect()
    assert [(r["url_key"], r["captured_at"]) for r in index] == sorted((r["url_key"], r["captured_at"]) for r in index)
    last = {}
    for page in pages:
        last[page[2] or ""] = page[0]
    for row in index:
        payload = (pages[row["page_id"]][2] or "")
        assert row["payload_bytes"] == len(payload.encode())
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        assert row["refers_to"] == (None if last[payload] == row["page_id"] else last[payload])
    assert len(index) == len(pages)
    assert web_archive.archive_pages(frame.limit(0)).count() == 0


def test_loser_tree_merges_like_a_sort():
    draw = random.Random(3)
    for runs in range(1, 9):
        made = [sorted((draw.randint(0, 20), k, n) for n in range(draw.randint(0, 9))) for k in range(runs)]
        assert list(web_archive.LoserTree(made)) == sorted(x for run in made for x in run)


def test_main_text_of_pages(spark):
    def page(body, link):
        return f"<html><head><title>T</title></head><body><nav><a>{link}</a></nav><div class='cookie-notice'>ok?</div>{body}<footer>&copy;</footer>"

    pages = [
        (1, "http://a.org/1", page("<article><h1>One</h1><p>A &amp; <b>b</b>\n c<br>d</p><script>x<p></script></article>", "m")),
        (2, "http://a.org/2", page("<article><p>Two<p>three<div class='comments'>me too</div></article><aside>z</aside>", "n")),
        (3, "http://b.org/1", page("<div class='story'><p>First story text</p></div><p>Site</p>", "m")),
        (4, "http://b.org/2", page("<div class='story'><p>Second story text</p></div><p>Site</p>", "m")),
        (5, None, None), (6, "", "just text"), (7, "http://a.org/3", "<article><p>cut of"),
    ]
    found = html_extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        1: "One\nA & b c\nd", 2: "Two\nthree", 3: "First story text", 4: "Second story text", 5: "", 6: "just text", 7: "cut of",
    }


def test_wrapper_folds_and_aligns():
    assert html_extraction.fold("<p> # </p> <p> # </p> <p> # </p> x".split()) == ["(<p> # </p>)+", "x"]
    assert html_extraction.align(list("abd"), list("acd")) == ["a", "b?", "c?", "d"]


def test_wrapper_takes_all_slots_of_a_page():
    def page(name, count):
        rows = "".join(f"<tr><td>{name} row {i}</td></tr>" for i in range(count))
        return f"<body class='no-sidebar'><p>All rights reserved</p><div>{name} begins</div><table>{rows}</table><div>{name} <b>and</b> ends<p>Next</p></div><p>Imprint</p>"

    wrapper = html_extraction.infer_wrapper([page("First", 1), page("Second", 3000)])
    for name, count in (("Third", 2), ("Fourth", 5000)):
        rows = [f"{name} row {i}" for i in range(count)]
        assert html_extraction.apply_wrapper(page(name, count), wrapper).split("\n") == [f"{name} begins", *rows, f"{name} and ends"]


def test_class_words_do_not_drop_the_main_container():
    for page in ("<body class='no-sidebar'><p>Long story</p>", "<article class='has-comments'><p>Long story</p><div class='comments'>me</div></article>", "<form><p>Long story</p></form>"):
        assert html_extraction.apply_wrapper(page, html_extraction.infer_wrapper([page])) == "Long story"


def test_repeated_passages(docs, nothing):
    seen, rows = set(), by_id(repeats.cut_repeats(docs))
    for row in docs.orderBy("doc_id").collect():
        data = (row["text"] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone[start : start + 100] = True
            seen.add(data[start : start + 100])
        runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
        got = rows[row["doc_id"]]
        assert (bytes(got["kept"]), got["n_removed"], got["n_spans"]) == (np.frombuffer(data, np.uint8)[~gone].tobytes(), gone.sum(), runs)
    assert repeats.cut_repeats(nothing).count() == 0


def test_repeats_around_a_very_common_phrase():
    # Made-up bytes: every block holds the same phrase between words of its own.
    draw = np.random.default_rng(5)
    phrase = draw.integers(97, 101, 110, dtype=np.uint8).tobytes()

    def blocks(count):
        own = draw.integers(97, 123, (count, 40), dtype=np.uint8)
        return [row.tobytes()[: 1 + at % 39] + phrase for at, row in enumerate(own)]

    def spans(texts):
        ids = np.arange(len(texts))
        before = np.array([len(t) - 60 for t in texts])
        return repeats.later_repeats(ids, np.zeros_like(ids), before, pa.array(texts, pa.binary()))

    texts = blocks(300)
    seen, expected = set(), set()
    for at, text in enumerate(texts):
        for start in range(len(text) - 99):
            if text[start : start + 100] in seen:
                expected.update((at, place) for place in range(start, start + 100))
            seen.add(text[start : start + 100])
    assert {(at, place) for at, start, end in spans(texts).tolist() for place in range(start, end)} == expected
    began = time.monotonic()
    assert len(spans(blocks(100_000))) == 99_999
    assert time.monotonic() - began < 15


def test_near_copies_in_a_crowd(spark, nothing):
    draw = random.Random(8)
    base = draw.choices(range(1000), k=120)
    made = []
    for _ in range(150):
        words = list(base)
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = draw.randrange(1000, 9999)
        made.append(" ".join(map(str, words)))
    made += [None, "", " ", "one two", "ONE\ttwo", "one two three"]
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))) for w in (lowered(t).split() for t in made)]
    component = list(range(len(made)))

    def root(i):
        return i if component[i] == i else root(component[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root(i) != root(j):
                component[max(root(i), root(j))] = min(root(i), root(j))
    found = by_id(near_dedup.find_near_copies(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")))
    for i, own in enumerate(sets):
        assert tuple(found[i])[1:] == (len(own), root(i), root(i) == i)
    assert near_dedup.find_near_copies(nothing).count() == 0


def test_all_pairs_of_a_region_of_three(spark):
    rows = [(7, 1, 10), (1, 1, 20), (9, 1, 30), (2, 2, 10), (3, 2, 20)]
    sizes = {1: (1, 3), 2: (2, 2)}
    places = spark.createDataFrame([(*row, *sizes[row[1]]) for row in rows], "doc_id long, region long, next long, first long, texts long")
    assert {tuple(pair) for pair in near_dedup.candidate_pairs(places).collect()} == {(7, 1), (9, 1), (9, 7), (3, 2)}


def test_one_row_of_near_copies_stays(spark):
    rows = [(5, "one two"), (5, "one two"), (None, "one two"), (3, "one two"), (7, "three"), (7, "three"), (None, "four"), (None, "four"), (8, None), (9, None)]
    kept = near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, "one two"), (7, "three"), (None, "four"), (8, None), (9, None)]))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_unique_texts_are_spread_over_tasks(spark):
    rows = [(i, f"text {i}" if i % 50 else "copy") for i in range(1, 2001)]
    found = exact_dedup.find_copies(spark.createDataFrame(rows, "doc_id long, text string")).hint("merge")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = found.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        assert sizes.max() < 600 and found.where("kept").count() == 1961
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
