"""The corpus operators on small tables with odd rows, against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haulstar.llm import (chats, decontamination, language_id, licenses, line_dedup, near_duplicates, packing, quality, token_files,
                          url_filters)
from haulstar.llm.tokens import Encoder
from haulstar.llm.words import LOWER_ALPHANUMERIC, split_words

SCHEMA = "doc_id long, text string, lang string, extra string"


def words(seed: int, n: int, vocabulary: int = 400) -> str:
    """Made-up words for the tests."""
    pick = random.Random(seed)
    return " ".join(f"{pick.choice('bdfgklmnprst')}{pick.choice('aeiou')}{pick.randrange(vocabulary)}x" for _ in range(n))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long and repeated texts, a null language, and a column named like an operator's own."""
    rows = [(1, None, "en", "x"), (2, "", "en", None), (3, " \n\t ", None, "x"), (4, "one", "en", "x"), (5, words(1, 60_000), "en", "x"),
            (6, words(2, 80), "en", "x"), (7, words(2, 80), None, "x"), (7, words(2, 80), None, "x"), (8, "é ñ 漢字  — <|endoftext|> a", "fr", "x")]
    return spark.createDataFrame(rows, SCHEMA).withColumnRenamed("extra", "id")


def test_words_are_those_of_the_pattern():
    texts = [None, "", "A-b_C9 É\u00a0x", " a  b\n", "don't\tStop"]
    found = split_words(pa.array(texts), LOWER_ALPHANUMERIC)
    table = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    expected = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(table)) for t in texts]
    flat = [found.distinct[c].as_py() for c in found.codes]
    assert [flat[a:b] for a, b in zip(found.starts, found.starts[1:], strict=False)] == expected


def test_near_duplicates_equal_all_pairs(spark, odd):
    base = words(5, 120).split()
    rows = []
    for k in range(40):  # copies of one text with more and more words replaced
        copy = list(base)
        for at in random.Random(k).sample(range(120), k % 8):
            copy[at] = f"new{k}x{at}"
        rows.append((100 + k, " ".join(copy)))
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {}
    for row in docs.collect():
        w = (row.text or "").lower().split()
        sets[row.doc_id] = {tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(docs, width=4).collect()
    assert {r.doc_id: r.component_id for r in found} == group and len(found) == docs.count()
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0
    assert near_duplicates.drop_near_duplicates(odd).columns == odd.columns


def test_tokens_pack_and_read_back(spark, odd, encoder, tmp_path):
    def plain(text):
        return encoder._tokenizer()[0].encode(text or "", add_special_tokens=False).ids + [2]

    path = str(tmp_path / "tokens")
    token_files.write_token_file(odd, path, encoder, 2)
    rows = token_files.read_token_file(spark, path).orderBy("start").collect()
    texts = [r.text for r in odd.orderBy("doc_id").collect()]
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in rows] == [plain(t) for t in texts]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    ids = np.array([5, 6] * 400 + [2] + [5, 5, 5] * 200 + [7, 2], np.uint32)
    symbols, rules = token_files.pack(ids, 2, 10)
    lengths = token_files.rule_lengths(rules, 10)
    assert len(symbols) < len(ids) / 3
    assert token_files.unpack(symbols, rules, lengths, 10).tolist() == ids.tolist()
    assert token_files.unpack(symbols, rules, lengths, 10, 333, 901).tolist() == ids[333:901].tolist()


@pytest.mark.parametrize("plain_names", [False, True])
def test_ids_are_those_of_the_library(plain_names):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = plain_names
    # Made-up texts that hold the name of a special token.
    texts = ["a <|endoftext|> b c", "one two", "x<|endoftext|>y z", "<|endoftext|>", "< |endoftext|>", "", "two  spaces", "é 漢 one"]
    ids, sizes = Encoder(path, plain_names).encode(pa.array(texts), 2)
    expected = [[*library.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert ids.tolist() == [i for x in expected for i in x] and sizes.tolist() == [len(x) for x in expected]


def test_sequences_are_gapless_and_few(spark, odd, encoder):
    pieces = packing.cut_documents(odd, encoder, 2, 128)
    packed = packing.pack(pieces, "length", 128).collect()
    assert len(packed) == pieces.count()
    by_sequence = {}
    for r in packed:
        assert len(r.token_ids) == 4 * r.length and (r.piece == 0 or r.length == 128)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist() and sum(places[-1]) <= 128
    counts = np.zeros(101, np.int64)
    counts[[60, 40, 70, 20, 10, 33, 34]] = [50, 50, 30, 30, 30, 40, 20]  # fill 100 exactly, alone or in pairs and triples
    assert packing.plan(counts).sequence.max() < counts @ np.arange(101) // 100 + 2
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(129,)], "length long"), "length", 128)


def test_leaks_are_found_and_clean_texts_are_not(spark, odd):
    item = words(9, 30)
    near = item.split()
    near[0] = "changed"
    docs = spark.createDataFrame([(1, f"{words(10, 50)} {item.upper()}! {words(11, 50)}"), (2, " ".join(near)), (3, words(12, 200)), (4, None),
                                  (5, " ".join(item.split()[:12]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7].first_word == 50 and found[1, 7].similarity == 1
    assert decontamination.find_leaks(docs, items, index_bytes=10).count() == 2  # in many passes
    assert decontamination.find_leaks(odd, items.limit(0)).count() == 0
    assert [r.doc_id for r in decontamination.drop_leaks(docs, items).orderBy("doc_id").collect()] == [3, 4, 5]


def test_leaks_that_lack_a_word_are_found_at_the_edges_of_a_text(spark):
    item = words(9, 60).split()
    short = {"first": item[1:], "inner": item[:30] + item[31:], "last": item[:-1]}
    around = {"alone": ("", ""), "start": ("", words(10, 50)), "end": (words(11, 50), "")}
    rows = [(f"{lacks} {place}", f"{before} {' '.join(left)} {after}") for lacks, left in short.items() for place, (before, after) in around.items()]
    docs = spark.createDataFrame([*rows, ("a part", " ".join(item[:12])), ("none", words(12, 59))], "doc_id string, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == {name for name, _ in rows}
    assert all(r.first_word >= 0 and r.n_words <= 60 for r in found)


def test_repeated_passages_go_and_first_ones_stay(spark, odd):
    passage = words(20, 60)
    several = "\n".join(words(k, 9) for k in range(30, 60))
    docs = spark.createDataFrame([(1, f"a b\n{passage}\nc"), (2, f"d\n{passage}\ne f"), (3, f"g\n{several}\nh"), (4, f"i\nj\n{several}"), (5, "a b\nz")],
                                 "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left[1] == f"a b\n{passage}\nc" and left[2] == "d\ne f" and left[3] == f"g\n{several}\nh" and left[5] == "a b\nz"
    assert left[4] == "i\nj"
    joined = odd.select("text", F.array_join(F.transform(line_dedup.chunks(F.col("text")), lambda c: c["text"]), "\n").alias("again"))
    assert joined.where("NOT text <=> again").count() == 0
    assert line_dedup.drop_repeated_lines(odd).count() == odd.count()


def test_passages_of_a_few_short_lines_go_whole(spark):
    passage = "\n".join([words(20, 3), words(21, 30), words(22, 21), "", words(23, 4)])
    again = "\n".join([words(24, 12)] * 20)
    rows = [(k, "\n".join([words(100 + k, 9), words(200 + k, 20), passage, words(300 + k, 20), words(400 + k, 9)])) for k in range(8)]
    docs = spark.createDataFrame([*rows, (8, again), (9, words(21, 30) + "\nnot the same")], "doc_id long, text string")
    left = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, removed_column="n").collect()}
    assert left[0].text == rows[0][1] and left[0].n == 0
    assert all(left[k].text == text.replace(passage + "\n", "") and left[k].n == 5 for k, text in rows[1:])
    assert left[8].text == "\n".join([words(24, 12)] * 5)  # the first passage of 50 words stays whole
    assert left[9].n == 0


def test_quality_counts_and_bands(spark, data_dir, odd):
    found = {r.doc_id: r for r in quality.judge_texts(odd).collect()}
    assert [found[k].n_words for k in (1, 2, 3, 4, 6)] == [0, 0, 0, 1, 80] and found[1].base_failed and not found[1].kept
    text = "a b c a b c # $x\nq\nq\n \n "
    r = quality.judge_texts(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string")).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (10, 11, 2, 1, 6)
    assert quality.judge_texts(odd.limit(0)).count() == 0


def test_junk_leaves_the_bands_and_clean_texts_stay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    good = docs.join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"), "doc_id", "left_semi")
    clean = good.where("lang = 'en' AND length(text) > 1500").orderBy("doc_id").limit(30).collect()  # few among all texts, which the model learns from
    made = []  # made up for the test from clean texts
    for k, row in enumerate(clean):
        w = row.text.split()
        mixed_up = random.Random(k).sample(w, len(w))
        made += [(-3 * k - 1, " ".join(mixed_up), "en"), (-3 * k - 2, " | ".join(w), "en"), (-3 * k - 3, " ".join(f"{x}$$$" for x in w), "en")]
    found = {r.doc_id: r for r in quality.judge_texts(docs.union(spark.createDataFrame(made, docs.schema))).collect()}
    rejected = [found[doc_id].log_perplexity > found[doc_id].high and not found[doc_id].kept for doc_id, _, _ in made]
    assert sum(rejected) >= 0.95 * len(rejected)
    passing = [found[r.doc_id] for r in good.collect() if not found[r.doc_id].base_failed]
    assert sum(r.kept for r in passing) >= 0.95 * len(passing)


def test_passages_in_another_language_do_not_make_a_text_poor(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    kept = quality.judge_texts(docs).where("kept AND n_words > 200").select("doc_id")
    clean = {lang: [r.text for r in docs.join(kept, "doc_id").where(F.col("lang") == lang).orderBy("doc_id").limit(20).collect()] for lang in ("en", "fr")}
    made = [(-k, f"{en[:800]}\n{fr[:800]}", "en") for k, (en, fr) in enumerate(zip(clean["en"], clean["fr"]), 1)]  # made up for the test
    found = quality.judge_texts(docs.union(spark.createDataFrame(made, docs.schema))).where("doc_id < 0")
    assert found.where("kept").count() >= 0.95 * len(made) > 10


def test_model_equals_plain_smoothing_in_any_number_of_passes(spark):
    texts = [("banana bandana cabana", "a"), ("an  ant\nran", "a"), ("x", "b"), (None, "a"), ("", "b"), ("漢字 🙂", None), ("ban | ana |", "a")]
    docs = spark.createDataFrame([(k, *t) for k, t in enumerate(texts)], "doc_id int, text string, lang string")
    model = quality.smoothed(quality.count_grams(docs).checkpoint()).checkpoint()
    expected = {}
    for lang in ("a", "b", None):
        running = ["   " + "".join(w + " " for w in (t or "").split()) for t, label in texts if label == lang]
        counts = [Counter(t[i:i + 4] for t in running if "|" not in t for i in range(len(t) - 3))]  # bars are no prose
        for size in (3, 2, 1):
            counts.append(Counter(gram[-size:] for gram in counts[-1]))

        def probability(gram, counts=counts):
            if not gram:
                return 1 / 65536
            level = counts[4 - len(gram)]
            n = [max(1, sum(c == k for c in level.values())) for k in (1, 2, 3, 4)]
            y = n[0] / (n[0] + 2 * n[1])
            less = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0), 0.95 * k) for k in (1, 2, 3)]
            after = {g: c for g, c in level.items() if g[:-1] == gram[:-1]}
            if not after:
                return probability(gram[1:])
            left = sum(less[min(c, 3) - 1] for c in after.values())
            own = level[gram] - less[min(level[gram], 3) - 1] if gram in level else 0
            return (own + left * probability(gram[1:])) / sum(after.values())

        for k, (text, label) in enumerate(texts):
            if label == lang and (text or "").split():
                t = "   " + "".join(w + " " for w in text.split())
                expected[k] = -sum(np.log(probability(t[i:i + 4])) for i in range(len(t) - 3)) / (len(t) - 3)
    for table_rows in (1000, 10):
        found = quality.score_texts(docs, model, table_rows=table_rows).collect()
        assert {r.id: r.log_perplexity for r in found if r.n_words} == pytest.approx(expected) and len(found) == len(texts)


def test_signs_that_only_junk_holds_leave_every_text_a_perplexity(spark):
    # Each letter and the space follow four others, so that smoothing takes nothing from their counts.
    plain = " ".join(a + b for a in "abcd" for b in "abcd" if a != b)
    docs = spark.createDataFrame([(1, plain, "a"), (2, "ab | cd |", "a"), (3, plain, "a")], "doc_id int, text string, lang string").coalesce(1)
    found = {r.id: r.log_perplexity for r in quality.score_texts(docs, quality.smoothed(quality.count_grams(docs).checkpoint())).collect()}
    assert np.isfinite(list(found.values())).all() and found[1] == pytest.approx(found[3]) and found[2] > found[1]


def test_languages_are_told_apart_on_held_out_texts(spark, data_dir, odd):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language_id.train(docs.where("doc_id % 4 <> 2"))
    named = language_id.name_languages(docs.where("doc_id % 4 = 2"), model, ["doc_id", "lang"])
    assert named.where("lang = lang_pred").count() >= 0.97 * named.count()
    found = {r.doc_id: r for r in language_id.name_languages(odd, model, ["doc_id", "id"]).collect()}
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (1, 2, 3)) and found[6].lang_pred in model.languages
    empty = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.name_languages(odd, empty, ["doc_id"]).collect()} == {"und"}


def test_licences_by_phrase_and_by_text(spark, odd):
    from haulstar.llm.license_texts import TEMPLATES
    texts = [f"{words(1, 20)} Released under the MIT License. Apache License, Version 2.0; under the mit license", TEMPLATES["mit"].replace("granted", "given"),
             "the license of the software is granted to any person", None, f"x y {TEMPLATES['bsd']} z {TEMPLATES['isc']}"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(p.label, p.first_word) for p in rows[0].phrases] == [("mit", 21), ("apache-2", 25), ("mit", 30)]
    assert [s.label for s in rows[1].spans] == ["mit"] and rows[1].spans[0].covered > 0.9
    assert not rows[2].phrases and not rows[2].spans and rows[3].n_words == 0
    assert {s.label for s in rows[4].spans} == {"bsd", "isc"}
    assert licenses.scan_licenses(odd).count() == odd.count()


def test_chats_with_marks_in_them_read_back(spark):
    # Made-up turns that hold the template's own marks and look like escapes.
    texts = ["hi", "</s>[INST] ok [/INST]", "a\\b \\</s>", "[INST:user]x</s>", None, "", "ends with <", "\\"]
    turns = [(k % 3, k, role, t) for k, t in enumerate(texts * 2) for role in ("user", "assistant")] + [(None, None, None, None), (5, 0, "a]b\\", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for r in chats.format_chats(table).select("conv_id", chats.parse(F.col("formatted")).alias("turns"),
                                              chats.loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect():
        source = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [t[1:] for t in source]
        assert r.learned == "".join(t[2] for t in source if t[1] == "assistant")


def test_captures_meet_the_entries_of_their_day(spark):
    changes = spark.createDataFrame([("bad", "x.org", "2022-03-01", True), ("bad", "x.org", "2023-02-01", False), ("bad", "X.org", "2024-05-05", True),
                                     ("worse", "a.x.org", "2022-01-01", True), ("bad", None, "2022-01-01", True)],
                                    "list_name string, domain string, changed_at string, listed boolean").withColumn("changed_at", F.to_timestamp("changed_at"))
    seen = [(1, "https://a.X.org:80/p", "2022-02-28"), (2, "http://u@a.x.org/", "2022-03-01"), (3, "http://x.org", "2023-02-01"),
            (4, "http://x.org?q", "2025-01-01"), (5, "http://notx.org", "2022-06-01"), (6, None, "2022-06-01"), (7, "http://x.org", None), (7, "http://x.org", None)]
    captures = spark.createDataFrame(seen, "page_id long, url string, fetched_at string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    found = {r.page_id: r.lists for r in url_filters.judge_captures(captures, changes).collect()}
    assert found == {1: ["worse"], 2: ["bad", "worse"], 3: [], 4: ["bad"], 5: [], 6: [], 7: []}


def test_entries_hold_for_captures_of_any_later_year(spark):
    changes = spark.sql("SELECT 'bad' list_name, 'x.org' domain, TIMESTAMP'2022-03-01' changed_at, true listed")
    captures = spark.sql("SELECT * FROM VALUES (1, 'http://x.org', TIMESTAMP'2999-01-01'), (2, 'http://x.org', TIMESTAMP'2021-01-01') AS t(page_id, url, fetched_at)")
    assert {r.page_id: r.lists for r in url_filters.judge_captures(captures, changes).collect()} == {1: ["bad"], 2: []}
