"""Text operators against brute force, exact round trips and small rows with known answers."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adreach.llm import identifiers, imatch, language, mixing, pieces, repetition, simhash, snapshots, toxicity, warc
from adreach.session import save, work_path

# Rows with missing and repeated values, a very long text and columns with names that the operators use themselves.
ODD = [(1, "a b c " * 30, "x"), (1, "a b c " * 30, "x"), (2, None, None), (3, "", "x"), (None, "word " * 30_000, None),
       (4, " \n\t ", "y"), (5, "é日本 𝔘   one two", "y")]
ODD_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, ODD_SCHEMA).select(
        "*", *(F.lit(k).alias(name) for k, name in enumerate(("repetition", "_row", "tokens", "spans", "more", "number", "width", "s", "row", "doc", "n", "order"))))


@pytest.fixture(scope="module")
def prose():
    """Made-up sentences of 400 different words."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioubcdfgklmnprst") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    return lambda n, seed: " ".join(random.Random(seed).choices(words, k=n))


def test_longest_matches_equal_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(40):
        codes, text = rng.integers(0, 3, 40), np.sort(rng.integers(0, 3, 40))
        found = repetition.longest_matches(codes, text)
        for i in range(40):
            common = [0]
            for j in range(40):
                if i != j and text[i] == text[j]:
                    n = 0
                    while max(i, j) + n < 40 and text[max(i, j) + n] == text[i] and codes[i + n] == codes[j + n]:
                        n += 1
                    common.append(n)
            assert found[i] == max(common)


def test_repetition_rules(spark, odd, prose):
    passage = prose(40, 1)
    rows = [(1, prose(200, 2)), (2, " ".join([prose(60, 3), passage, prose(20, 4), passage])), (3, "x " * 100), (4, "short")]
    kept = repetition.drop_repetitive(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [r.doc_id for r in kept.collect()] == [1]
    assert repetition.drop_repetitive(odd).columns == odd.columns
    assert repetition.drop_repetitive(odd).count() == 0
    assert repetition.judge_repetition(odd.limit(0)).count() == 0


def test_fingerprint_links_equal_brute_force(spark):
    rng = random.Random(2)
    codes = {rng.getrandbits(64) for _ in range(150)}
    for code in list(codes)[:40]:
        for _ in range(6):  # close copies of copies, many in one leaf
            code ^= 1 << rng.randrange(64) | 1 << rng.randrange(12)
            codes.add(code)
    codes |= {0, 1, 3, 7, 2**64 - 1}
    table = spark.createDataFrame([(i, c - (c >> 63 << 64)) for i, c in enumerate(sorted(codes))], "doc_id bigint, fingerprint bigint")
    group = {c: {c} for c in codes}
    for a in codes:
        for b in codes:
            if bin(a ^ b).count("1") <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[b]:
                    group[c] = group[a]
    want = {i: min(sorted(codes).index(c) for c in group[code]) for i, code in enumerate(sorted(codes))}
    for leaf_size in (2048, 8):
        found = simhash.near_duplicate_groups(table, leaf_size=leaf_size).collect()
        assert {r.doc_id: r.component_id for r in found} == want


def test_one_of_each_group_of_near_duplicates_stays(spark, odd, prose):
    text = prose(300, 1)
    rows = [(5, text), (3, text), (9, prose(300, 2)), (None, text), (3, text)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [3, 9]
    assert simhash.keep_one_of_each_group(odd).columns == odd.columns
    assert simhash.keep_one_of_each_group(odd.limit(0)).count() == 0


def test_languages_by_compression(spark, odd):
    # Made-up texts of two invented languages with different syllables.
    say = lambda syllables, seed: " ".join("".join(random.Random(seed * 997 + k).choices(syllables, k=3)) for k in range(40))
    one, two = ["ba", "lo", "mi", "ret"], ["zhu", "xe", "qua", "vyn"]
    known = spark.createDataFrame([(say(one, i), "one") for i in range(20)] + [(say(two, i), "two") for i in range(20)] + [(None, "two"), ("x", None)], "text string, lang string")
    learned = language.learn_dictionaries(known)
    asked = spark.createDataFrame([(say(one, 99), "one"), (say(two, 98).upper(), "two"), (None, "und"), ("12 !", "und"), ("", "und")], "text string, want string")
    for r in asked.select("want", language.predict_language(F.col("text"), learned).alias("p")).collect():
        assert r.p.lang_pred == r.want and 0 <= r.p.score <= 1
    assert {r.p.lang_pred for r in odd.select(language.predict_language(F.col("text"), {}).alias("p")).collect()} == {"und"}


def test_pieces_equal_the_model_library_and_decode(spark, odd):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, own = pieces.load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    texts = ["".join(rng.choices("abthe ion.,\né𝔘(1)", k=rng.randrange(40))) for _ in range(500)] + ["<s> x", "  two  ", "a" * 5000, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(odd.select("text"))
    coded = docs.select("text", pieces.encode_pieces(F.col("text"), model).alias("ids"))
    for r in coded.withColumns({"again": pieces.decode_pieces(F.col("ids"), model), "both": pieces.round_trip(F.col("text"), model)}).collect():
        assert r.ids == r.both.pieces == (None if r.text is None else own.encode(r.text))
        assert r.again == r.text and r.both.exact
    changed = spark.createDataFrame([("a\u2581b",)], "text string").select(pieces.round_trip(F.col("text"), model).alias("both")).first().both
    assert changed.exact is False and changed.pieces == own.encode("a b")


def test_unigram_model_takes_the_best_sum():
    scores = {"a": -1.0, "b": -1.0, "ab": -2.5, "ba": -0.5, "▁": -1.0, "aba": -1.2}
    model = pieces.PieceModel(tuple(scores), np.array(list(scores.values())), 100, merges=False)
    assert np.frombuffer(pieces.Encoder(model).encode("abab"), np.int32).tolist() == [4, 5, 1]


def test_words_of_context_are_whole_however_far(spark):
    # Made-up texts: the word before a phone number stands 100 spaces away, or differs only in its first letters.
    gap, long = " " * 100, "x" * 60
    texts = [f"reach{gap}+49 30 12345{i:03d}" for i in range(20)] + [f"reach{gap}555-01{i:02d}-9" for i in range(2)]
    texts += [f"call{long} +49 40 12345{i:03d}" for i in range(20)] + [f"item{long} 777-02{i:02d}-9" for i in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: len(r.spans) for r in identifiers.find_identifiers(docs).select("doc_id", "spans").collect()}
    assert found == {i: int(i < 42) for i in range(44)}


def test_identifiers_and_those_found_by_context(spark, odd):
    # Made-up phone numbers, addresses and card numbers.
    rows = [(i, f"call phone: +1 (555) 01{i:02d}-7713 now") for i in range(9)]
    rows += [(20, "my phone: 0555-123-456 ok"), (21, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1"), (22, "4111 1111 1111 1111, 4111 1111 1111 1112"), (23, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.listed for r in identifiers.find_identifiers(docs).select("doc_id", identifiers.listed(F.col("spans")).alias("listed")).collect()}
    assert found[20] == "phone:10:22"
    assert found[21] == "email:0:5,email:5:11,ip:12:19,ip:20:27"
    assert found[22] == "card:0:19" and found[23] == ""
    masked = {r.doc_id: r.text for r in identifiers.mask_identifiers(docs).collect()}
    assert masked[0] == "call phone: [PHONE] now" and masked[20] == "my phone: [PHONE] ok" and masked[23] is None
    assert identifiers.mask_identifiers(odd).columns == odd.columns
    assert sorted(map(str, identifiers.mask_identifiers(odd).collect())) == sorted(map(str, odd.collect()))
    assert identifiers.mask_identifiers(odd.limit(0)).count() == 0


def test_next_rows_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(imatch, "BUCKET_ROWS", 7)
    docs = spark.createDataFrame([(i * i, str(i)) for i in range(100)], "doc_id bigint, text string")
    got = {r.text: r.next_text for r in imatch.with_next(docs).where("not last").collect()}
    assert got == {str(i): str((i - 1) % 100) for i in range(100)}


def test_a_task_holds_one_bucket_of_texts(spark, monkeypatch):
    monkeypatch.setattr(imatch, "BUCKET_ROWS", 7)
    # Made-up rows: ids come twice or are missing, and so are texts.
    docs = spark.createDataFrame([(i // 2 * 2 if i > 5 else None, (str(i), None, "")[i % 3]) for i in range(100)], "doc_id bigint, text string")
    rows = imatch.with_next(docs).withColumn("task", F.spark_partition_id())
    tasks = rows.groupBy("task").agg(F.count_distinct("bucket").alias("buckets"), F.count_if(~F.col("last")).alias("rows")).collect()
    assert len(tasks) > 10 and {t.buckets for t in tasks} == {1} and sum(t.rows for t in tasks) == 100


def test_fingerprints_follow_the_text(spark, odd, prose):
    rows = [(i, prose(120, i), prose(120, i)[:600] + " changed end") for i in range(60)]
    docs = spark.createDataFrame(rows + [(60, rows[0][1], ""), (61, "", "")], "id bigint, text string, edited string")
    found = imatch.fingerprints(docs, imatch.build_lexicon(docs), ["id"], ["text", "edited"])
    near = {r.id: r.near for r in found.select("id", imatch.likeness(F.col("text"), F.col("edited")).alias("near")).collect()}
    by = {r.id: r.text for r in found.collect()}
    assert by[60] == by[0] and len(near) == 62 and near[61] == 1.0
    assert all(0 <= x <= 1 for x in near.values())


def test_source_targets():
    assert mixing.source_targets([10, 1000, 0], [1, 1, 1]) == [30.0, 980.0, 0.0]
    assert mixing.source_targets([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])


def test_mixture_meets_its_targets(spark, odd):
    rows = [(i, f"s{i % 7 % 3}" if i % 5 else None, i % 90) for i in range(3000)]
    mixed = save(mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")), "mixing")
    assert mixed.where("taken > 3 * size or taken < 0").count() == 0 and mixed.count() == 3000
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.03)
    assert mixing.mixed_documents(odd).columns == odd.columns
    assert mixing.mixed_documents(odd.limit(0)).count() == 0


def learn_toxicity(known, **settings):
    return toxicity.learn_toxicity(known.select("doc_id", "text"), known.select("doc_id", "toxic"), toxicity.NearestSettings(**settings))


def test_long_texts_teach_all_their_language(spark):
    # Made-up texts: the invented language shows only after a long heading that both languages share.
    heading = "0123456789 the same heading " * 120
    say = lambda syllables, seed: " ".join("".join(random.Random(seed * 997 + k).choices(syllables, k=3)) for k in range(800))
    one, two = ["ba", "lo", "mi", "ret"], ["zhu", "xe", "qua", "vyn"]
    known = spark.createDataFrame([(heading + say(s, i), name) for s, name in ((one, "one"), (two, "two")) for i in range(20)], "text string, lang string")
    learned = language.learn_dictionaries(known)
    asked = spark.createDataFrame([(say(one, 99), "one"), (say(two, 98), "two")], "text string, want string")
    for r in asked.select("want", language.predict_language(F.col("text"), learned).alias("p")).collect():
        assert r.p.lang_pred == r.want and not r.p.rejected


def test_toxic_neighbours_are_exact_and_scores_separate(spark, odd, prose):
    rng = np.random.default_rng(0)
    rows = rng.random((300, 30)) * (rng.random((300, 30)) < 0.15)
    rows = (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    index = toxicity.ToxicityIndex({}, np.ones(30), rows, np.arange(300), np.zeros(300), toxicity.NearestSettings(block=16))
    assert np.allclose(index.nearest(rows, 5)[1], -np.sort(-rows @ rows.T, axis=1)[:, :5], atol=1e-5)
    # Made-up labels: texts with two invented bad words are toxic.
    bad = lambda i: prose(30, i) + " grubble snark"
    known = spark.createDataFrame([(i, bad(i) if i % 4 == 0 else prose(30, i), int(i % 4 == 0)) for i in range(200)], "doc_id bigint, text string, toxic int")
    learned = learn_toxicity(known)
    asked = odd.select("text").unionByName(spark.createDataFrame([(bad(900),)], "text string"))
    scores = {r.text: r.s.score for r in asked.select("text", toxicity.score_toxicity(F.col("text"), learned).alias("s")).collect()}
    assert scores.pop(bad(900)) > 0.5 > max(scores.values())
    assert learn_toxicity(known.limit(0)).alone == 0.5


def test_snapshots_collapse_to_maximal_conversations(spark):
    # Made-up chat turns: 1 and 2 begin 3, 4 repeats 3, 5 differs in a role, 6 has a missing text.
    said = ["hello", "hi", "how are you", "fine"]
    turns = [(c, t, "user" if t % 2 == 0 else "bot", said[t]) for c, n in ((1, 1), (2, 2), (3, 4), (4, 4)) for t in range(n)]
    turns += [(5, 0, None, "hello"), (6, 0, "user", None), (6, 0, "user", None)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in snapshots.render_conversations(table).collect()}
    assert {*found} == {3, 5, 6} and found[3].n_copies == 2 and found[6].n_turns == 1
    assert found[3].text == "<|user|>\nhello\n<|bot|>\nhi\n<|user|>\nhow are you\n<|bot|>\nfine\n"
    assert snapshots.render_conversations(table.limit(0)).count() == 0
    clashing = table.select("*", *(F.lit(1).alias(name) for name in ("n_turns", "n_copies", "whole", "said")))
    assert {*snapshots.render_conversations(clashing).collect()} == {*found.values()}


def test_loser_tree_merges_any_runs():
    rng = random.Random(1)
    for n in range(9):
        runs = [sorted((rng.choice("abc"), str(rng.randrange(5)), rng.randrange(9)) for _ in range(rng.randrange(6))) for _ in range(n)]
        assert list(warc.merge_sorted(runs)) == sorted(row for run in runs for row in run)


def test_archives_come_back_whole_and_in_order(spark):
    tricky = "WARC/1.1\r\n\r\n\r\n é" * 100
    rows = [(1, "http://b.example/x", tricky), (2, "http://a.example/y?q=1", tricky), (3, None, None), (4, "https://www.a.example/\nz", "small"), (5, "http://b.example/x", "small")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("captured_at", F.timestamp_seconds("page_id"))
    path = work_path(spark, "warc")
    warc.write_archives(pages, path)
    found = warc.merge_index(save(warc.read_runs(spark, path), "warc")).collect()
    assert [r.page_id for r in found] == [3, 4, 2, 1, 5]
    by = {r.page_id: r for r in found}
    assert (by[1].record_type, by[1].refers_to, by[2].record_type) == ("revisit", 2, "response")
    assert by[1].payload_bytes == by[2].payload_bytes == len(tricky.encode()) and by[1].payload_digest == by[2].payload_digest
    payloads = {r.page_id: r.payload for r in warc.read_payloads(spark, [by[2], by[4], by[1]]).collect()}
    assert payloads == {2: tricky.encode(), 4: b"small", 1: None}  # each read through its index row alone
    assert by[3].payload_bytes == 0 and by[4].record_type == by[5].record_type == "response"


def test_rare_toxic_words_count(spark, prose):
    # Made-up labels: each of 100 invented bad words stands in three toxic texts only.
    word = lambda k: "zz" + "abcdefghij"[k // 10] + "abcdefghij"[k % 10]
    rows = [(i, prose(10, i) + " " + word(i // 3), 1) for i in range(300)] + [(i, prose(11, i), 0) for i in range(300, 1200)]
    learned = learn_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    asked = spark.createDataFrame([(k, f"{prose(10, 5000 + k)} {word(k)}") for k in range(0, 100, 7)], "k int, text string")
    for r in asked.select("k", toxicity.score_toxicity(F.col("text"), learned).alias("s")).collect():
        assert {e.example // 3 for e in r.s.evidence} == {r.k} and r.s.score > 0.5


def test_blocks_of_any_size_give_the_same_neighbours(spark, prose):
    # Made-up labels: texts with one of two invented bad words, or both, are toxic.
    known = spark.createDataFrame([(i, prose(20, i) + " grubble" * (i % 3 == 0) + " snark" * (i % 5 == 0), int(i % 3 == 0 or i % 5 == 0)) for i in range(200)], "doc_id bigint, text string, toxic int")
    texts = [prose(20, 900 + i) + " grubble" * (i % 4) + " snark" * (i % 3) for i in range(30)]
    near = [learn_toxicity(known, block=block).nearest_texts(texts, 5)[1].tolist() for block in (1, 16, 1000)]
    assert near[0] == near[1] == near[2] and any(map(any, near[0]))


def test_copies_are_one_toxicity_example(spark, prose):
    # Made-up labels: one text has 500 copies, a fifth of them labelled toxic.
    rows = [(i + 100, prose(20, 0), int(i % 5 == 0)) for i in range(500)] + [(i, prose(20, i), i % 2) for i in range(1, 40)]
    learned = learn_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"), examples=40)
    assert sorted(learned.ids.tolist()) == [*range(1, 40), 100]
    assert learned.labels[learned.ids == 100].tolist() == [0.2]


def test_words_of_a_much_copied_text_stay_in_the_lexicon(spark, prose):
    rows = [(i, prose(60, 0), prose(60, 0) + " changed") for i in range(100)] + [(i, prose(60, i), "") for i in range(100, 200)]
    docs = spark.createDataFrame(rows, "id bigint, text string, edited string")
    found = imatch.fingerprints(docs.where("id = 0"), imatch.build_lexicon(docs), ["id"], ["text", "edited"])
    assert found.select(imatch.likeness(F.col("text"), F.col("edited")).alias("near")).first().near > 0.5


def test_turns_without_a_conversation_stand_alone(spark):
    # Made-up chat turns: the first begins conversation 1, the next two are equal.
    turns = [(None, 0, "user", "hello"), (None, 0, "user", "bye"), (None, 0, "user", "bye"), (None, 1, "bot", None), (1, 0, "user", "hello"), (1, 1, "bot", "hi")]
    found = snapshots.render_conversations(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.n_turns, r.n_copies, r.text) for r in found) == [
        (0, 1, 1, "<|bot|>\n\n"), (0, 1, 2, "<|user|>\nbye\n"), (1, 2, 1, "<|user|>\nhello\n<|bot|>\nhi\n")]


def test_addresses_with_parts_of_zeros(spark):
    # Made-up addresses.
    docs = spark.createDataFrame([(1, "at 10.000.000.1 now"), (2, "0000.0.00.007"), (3, "1.2.3.0256")], "doc_id bigint, text string")
    found = {r.doc_id: r.listed for r in identifiers.find_identifiers(docs).select("doc_id", identifiers.listed(F.col("base")).alias("listed")).collect()}
    assert found == {1: "ip:3:15", 2: "ip:0:13", 3: ""}
