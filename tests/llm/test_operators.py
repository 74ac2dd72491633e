"""Each operator against a plain version of it on small made-up documents."""

import re
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from clinicflow.llm import chat, decontaminate, exact_dedup, language, packing, pii, quality, repeats, simhash, token_files
from clinicflow.llm.shared import work_folder
from clinicflow.llm.tokens import WordEncoder, encoder, vocabulary_path

SPACE = re.compile(r"[\x20\x09-\x0D]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def rows_of(df):
    return df.select("doc_id", "text").collect()


def test_exact_duplicates_equal_grouping_by_text(documents):
    got = exact_dedup.exact_duplicates(documents, capacity=1000).collect()
    groups = defaultdict(list)
    for r in rows_of(documents):
        groups[SPACE.sub("", r.text or "")].append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    expected = Counter((doc_id, min(g)[2], len(g)) for g in groups.values() for _, _, doc_id in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_directory_splits_full_buckets_only(spark):
    keys = spark.createDataFrame([(i << 56, 10) for i in range(64)], "hash long, n_bytes long")
    found = exact_dedup.bucket_directory(keys, capacity=200).collect()
    sizes = Counter((r.depth, r.bucket) for r in found)
    assert len(found) == 64 and max(sizes.values()) <= 20


def test_near_duplicates_equal_all_pairs(documents):
    got = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    prints = {}
    for r in rows_of(documents):
        words = [w for w in SPACE.split((r.text or "").translate(LOWER)) if w]
        hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids = sorted(i for i in prints if i is not None)
    component = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            component[a] = min(component[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: (got[i].fingerprint, got[i].component_id) for i in ids} == {i: (f"{prints[i]:016x}", component[i]) for i in ids}


def test_null_ids_do_not_link_unrelated_texts(spark):
    one, other = (" ".join(f"{w}{i * i % 97}" for i in range(60)) for w in ("a", "b"))
    rows = spark.createDataFrame([(5, one), (None, one), (None, other), (None, "something else altogether here")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(rows).collect()}
    assert got == {(5, 5), (None, 5), (None, None)}


def test_slices_hold_every_row_once_and_little_text():
    texts = [None, b"", b"a" * 90, b"b" * 9, None, b"c" * 500, *[b"d" * 30] * 9, b""] + [b"e"] * 5000
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.binary())], ["doc_id", "text"])
    parts = [p.column(1).to_pylist() for p in packing.slices(batch, 100)]
    assert [t for p in parts for t in p] == texts
    assert all(len(b"".join(t or b"" for t in p[1:])) <= 100 for p in parts)
    assert max(len(p.column(0)) for p in packing.slices(batch, 1 << 30)) == 2048
    assert not list(packing.slices(batch.slice(0, 0), 100))


def test_spanning_links_join_what_is_close():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**64, 5, dtype=np.uint64)
    prints = np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for c in centres])
    a, b = simhash.spanning_links(prints, 4)
    assert len(a) == len(prints) - 5 and (np.bitwise_count(prints[a] ^ prints[b]) <= 4).all()


@pytest.mark.parametrize("max_bucket", [repeats.MAX_BUCKET, 0])
def test_repeats_equal_a_count_of_all_strings(documents, max_bucket):
    got = Counter((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(documents, max_bucket).collect())
    texts = [(r.doc_id, (r.text or "").encode()) for r in rows_of(documents)]
    starts = Counter(t[i : i + 400] for _, t in texts for i in range(len(t) - 399))
    expected = Counter()
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if starts[t[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        expected[doc_id, len(t), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(t, gone) if not g)] += 1
    assert got == expected


def test_cover_sample_ignores_segments(monkeypatch):
    text = np.random.default_rng(3).integers(97, 100, 5000).astype(np.uint8)
    whole = repeats.cover_sample(text)
    monkeypatch.setattr(repeats, "SEGMENT", 700)
    parts = repeats.cover_sample(text)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def test_benchmark_windows_equal_a_scan(spark, documents):
    passage = documents.where("doc_id = 8").first().text
    items = spark.createDataFrame([(1, passage[30:400]), (2, "Term1 TERM4"), (3, None), (4, "..."), (5, passage[30:400])], "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))  # one window per ten words
    windows = defaultdict(set)
    for r in items.collect():
        w = words(r.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(r.item_id)
    expected = Counter()
    for r in rows_of(documents):
        w, hit, found = words(r.text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items_here
        expected[r.doc_id, len(w), len(hit), len(found)] += 1
    for block_rows in (decontaminate.BLOCK_ROWS, 7):
        got = decontaminate.contaminated_words(documents, items, block_rows=block_rows).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, r.n_items) for r in got) == expected


def test_token_files_round_trip(spark, documents):
    folder = work_folder(spark, "token-files-test")
    token_files.write_token_files(documents, folder, vocabulary_path())
    tokenizer, at = Tokenizer.from_file(vocabulary_path()), 0
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in rows_of(documents)), key=lambda i: -1 if i is None else i)
    texts = {r.doc_id: r.text or "" for r in rows_of(documents)}
    for r in got:
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
def test_blocks_round_trip(n):
    for top in (1, 2, 50_000, 2**32):
        ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64).astype("<u4")
        ids[: n // 40] = 2**32 - 1
        assert (token_files.unpack_blocks(n, *token_files.pack_blocks(ids)) == ids).all()


def test_packing_places_every_piece_once(documents):
    rows = packing.pack_documents(documents, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    tokenizer = Tokenizer.from_file(vocabulary_path())
    text = documents.where("doc_id = 8").first().text
    ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
    own = rows[rows.doc_id == 8].sort_values("piece")
    assert own.start.tolist() == list(range(0, len(ids), 64))
    assert own.ids_crc32.tolist() == [zlib.crc32(ids[i : i + 64].tobytes()) for i in range(0, len(ids), 64)]


def test_packing_plan_is_near_the_lower_bound():
    histogram = np.bincount(np.random.default_rng(1).geometric(0.003, 20_000).clip(1, 1024), minlength=1025)
    plan = packing.packing_plan(histogram)
    held = np.zeros(1025, dtype=int)
    for lengths, count in (g for groups in plan.free for g in groups):
        np.add.at(held, list(lengths), count)
    used = sum(count for groups in plan.free for _, count in groups)
    assert (held == histogram).all() and used <= 1.01 * (histogram @ np.arange(1025)) / 1024 + 1


def test_personal_data_places(documents):
    got = {r.doc_id: r for r in pii.personal_data(documents).collect()}
    text = {r.doc_id: r.text for r in rows_of(documents)}
    found = lambda i, kind: [text[i][s.start : s.end] for s in got[i][kind]]
    assert found(12, "email") == ["joe.doe@example.com"] and found(12, "phone") == ["+44 20 7946 0958"]
    assert found(12, "card") == ["4111 1111 1111 1111"] and found(12, "ip") == ["10.0.0.25"]
    assert found(13, "iban") == ["GB82 WEST 1234 5698 7654 32"]
    assert found(15, "ip") == ["1.2.3.4", "5.6.7.8"] and found(15, "email") == ["a@b.com", "_x@y.org"]
    assert not any(got[0][k] for k in ("email", "ip", "card", "phone", "iban", "ssn"))


def test_running_total_of_long_arrays(spark):
    row = spark.range(1).select(F.sequence(F.lit(1).cast("long"), F.lit(1000).cast("long")).alias("x")).select(pii.running_total(F.col("x")).alias("t")).first()
    assert row.t == np.cumsum(range(1, 1001)).tolist()


@pytest.mark.parametrize("span", [1024, 2])
def test_chats_keep_the_longest_log(spark, span):
    # Made-up chats: 2 repeats the start of 1, 3 equals 1, 4 starts like them and then differs.
    chats = {1: "abcde", 2: "abc", 3: "abcde", 4: "abX", 5: "e"}
    rows = [(c, i, "user", t) for c, turns in chats.items() for i, t in enumerate(turns)] + [(1, 0, "user", "a"), (6, None, None, None)]
    got = chat.chat_texts(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), span, "{role}:", ";").collect()
    texts = defaultdict(str)
    for r in sorted(got, key=lambda r: (r.conv_id, r.part)):
        texts[r.conv_id] += r.text
    say = lambda turns: "".join(f"user:{t};" for t in turns)
    assert texts == {1: say("abcde"), 4: say("abX"), 5: say("e"), 6: "unknown:;"}
    assert {r.conv_id: r.n_copies for r in got}[1] == 2


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(2)
    words = {"xx": ["abra", "kada", "brabra", "dakar"], "yy": ["ziwu", "wizzu", "uwiz", "zuzu"]}
    rows = [(i, " ".join(rng.choice(words[k], 12)), k) for i, k in enumerate(["xx", "yy"] * 40)] + [(90, None, "xx"), (91, "12 !", None), (92, "", None), (93, "😀 🎉🎉", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language.language_prototypes(docs.where("doc_id < 40"))
    got = {r.doc_id: r for r in language.predict_languages(docs, prototypes).collect()}
    assert all(got[i].lang_pred == k and 0 < got[i].score <= 1 for i, t, k in rows[40:80])
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (90, 91, 92, 93))
    assert len(language.trigrams("𐐀𐐁")) == 2 and (language.trigrams("abra 😀 kada") == language.trigrams("abra kada")).all()
    assert language.in_known_languages(docs, prototypes).count() == 80
    assert {r.lang_pred for r in language.predict_languages(docs, {}).collect()} == {"und"}
    assert language.in_known_languages(docs, {}).count() == 80


def test_quality_of_held_out_texts(spark):
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("abcdef"), 5))
    texts = [" ".join(word() + ("!!" if i % 2 else "") for _ in range(20)) for i in range(200)] + ["", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)] + [(5, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(scores) == 202 and all((scores[i] >= 0.7) == (i % 2 == 0) for i in range(100, 200))
    unlabelled = quality.score_quality(docs, quality.fit_quality(docs, labels.where("false")))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_quality_depends_on_the_words(spark):
    # Made-up texts that look alike; only their words tell the good from the bad.
    rng = np.random.default_rng(5)
    words = [["river", "stone", "garden", "letter", "window"], ["casino", "pills", "bonus", "cheap", "winner"]]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words[i % 2], 20))) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 2 == 0) for i in range(100, 200))


def test_empty_tables(spark, documents):
    none = documents.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    for df in (
        exact_dedup.exact_duplicates(none), simhash.near_duplicates(none), repeats.without_repeats(none), pii.personal_data(none),
        decontaminate.contaminated_words(none, items), packing.pack_documents(none), language.predict_languages(none, language.language_prototypes(none)),
    ):
        assert df.count() == 0
    assert decontaminate.contaminated_words(documents, items).where("contaminated").count() == 0
    folder = work_folder(spark, "token-files-test")
    token_files.write_token_files(none, folder, vocabulary_path())
    assert token_files.read_token_files(spark, folder).count() == 0


def test_quality_ignores_clashing_columns_and_empty_tables(spark, documents):
    clashing = documents.withColumn("quality", F.lit("x"))
    labels = spark.createDataFrame([(4, 1), (13, 0), (None, 1), (16, None)], "doc_id long, quality int")
    for docs, known in ((clashing, labels), (clashing.where("false"), labels), (clashing, labels.where("false"))):
        assert quality.score_quality(docs, quality.fit_quality(docs, known)).count() == docs.count()


def test_encoder_that_keeps_few_words_gives_the_same_ids():
    path = vocabulary_path()
    parts = [[f"Word{i} number {i}, again word{i % 7}.".encode() for i in range(at, at + 20)] for at in range(0, 200, 20)]
    many, few = WordEncoder(path), encoder(path, 30)
    assert [few.encode(p) for p in parts] == [many.encode(p) for p in parts]
    assert len(few) + len(few.older) < len(many) / 2


def test_encoder_equals_the_tokenizer_on_odd_words():
    letters = [chr(c) for c in range(0x250)]
    texts = [t for c in letters for t in (c, f"a{c}b", f"Ab{c},.", f"{c}'s é! <|endoftext|>{c}")] + ["", " \t", "İI ǅ, 中文。 3.5km's x y"]
    tokenizer = Tokenizer.from_file(vocabulary_path())
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert WordEncoder(vocabulary_path()).encode([t.encode() for t in texts]) == expected


def test_encoder_handles_words_in_bulk():
    # Made-up words, all of them new: the number of calls must not grow with each word.
    text = " ".join("".join(chr(97 + i // 26**k % 26) for k in range(4)) + "," * (i % 2) for i in range(20_000)).encode()
    words, calls = WordEncoder(vocabulary_path()), 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        words.encode([text])
    finally:
        sys.setprofile(None)
    assert calls < 5_000
