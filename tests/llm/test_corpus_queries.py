"""The corpus queries over whole tables of made-up rows."""

import hashlib
import random
import re
import zlib

import pytest

from shopmart.llm import decontamination, exact_dedup, language_id, near_dedup, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "se") for b in ("ra", "te", "vo", "xi", "zu")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables, and the texts of its documents."""
    draw = random.Random(4)
    texts = [" ".join(draw.choices(WORDS, k=60)) + (" zorgul" if i % 3 == 0 else "") for i in range(240)]
    words = texts[1].split()
    # One word put in changes 4 shingles into 5: 52 of 61 are shared, or 85.2 percent; with two it is 48 of 66.
    texts += [" ".join([*words[:30], "new", *words[30:]]), " ".join([*words[:20], "new", *words[20:40], "new", *words[40:]])]
    texts += [texts[2].replace(" ", "\n  "), texts[2], None, "", " \t"]
    folder = str(tmp_path_factory.mktemp("tables"))
    documents = [(i, t, "ab"[i % 2] * 2, "s") for i, t in enumerate(texts)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("zorgul" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("9", " ".join(texts[5].split()[3:20])), ("10", " ".join(texts[5].split()[10:25])), ("1", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def rows_of(frame, texts):
    rows = {r["doc_id"]: r for r in frame.collect()}
    assert sorted(rows) == list(range(len(texts)))
    return rows


def test_benchmark_overlap(spark, tables):
    folder, texts = tables
    for doc_id, row in rows_of(decontamination.benchmark_overlap(spark, folder), texts).items():
        items = "10,9" if doc_id == 5 else ""
        assert row["items_sha256"] == hashlib.sha256(items.encode()).hexdigest()
        assert (row["n_hit"], row["n_items"], row["contaminated"]) == ((22, 2, True) if items else (0, 0, False))
        assert row["n_words"] == len((texts[doc_id] or "").split())


def test_exact_copies(spark, tables):
    folder, texts = tables
    rows = rows_of(exact_dedup.exact_copies(spark, folder), texts)
    for doc_id, row in rows.items():
        plain = re.sub(r"\s", "", texts[doc_id] or "")
        assert row["text_sha256"] == hashlib.sha256(plain.encode()).hexdigest()
    assert [(rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"]) for i in (2, 242, 243)] == [(242, 3, False), (242, 3, True), (242, 3, False)]
    assert {rows[i]["keep_id"] for i in (244, 245, 246)} == {246}


def test_near_copies(spark, tables):
    folder, texts = tables
    rows = rows_of(near_dedup.near_copies(spark, folder), texts)
    together = {240: 1, 242: 2, 243: 2}
    for doc_id, row in rows.items():
        assert row["component_id"] == together.get(doc_id, doc_id)
        assert row["kept"] == (doc_id not in together)


def test_held_out_rows(spark, tables):
    folder, texts = tables
    for query, parts, part in ((language_id.predicted_languages, 4, 2), (toxicity.toxicity_scores, 3, 1)):
        for doc_id, row in rows_of(query(spark, folder), texts).items():
            assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % parts == part)
            assert 0 <= row["score"] <= 1
            if "predicted" in row:
                assert row["predicted"] == int("zorgul" in (texts[doc_id] or "")) == int(row["score"] >= 0.7)
            else:
                assert (row["lang_pred"] == "und") == (not (texts[doc_id] or "").strip())
