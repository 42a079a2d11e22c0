"""Corpus operators against plain Python on small invented texts."""

import collections
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from buildscope.llm import (chat, chunks, contamination, language, mixing, near_duplicates, quality,
                            sharding, suffixes, urls)

SCHEMA = "doc_id long, text string, lang string, source string, score double, shard string"


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: unique ones, exact and near copies, a shared passage, odd ones."""
    rng = random.Random(5)
    out = [sentence(rng, 80) for _ in range(12)]
    words = out[0].split()
    out += [out[1], out[1], " ".join(words[:40] + ["changed"] + words[41:]), out[0].upper()]
    shared = sentence(rng, 60)
    out += [f"{sentence(rng, 30)} {shared} {sentence(rng, 30)}" for _ in range(3)]
    return out + [None, "", " \n\t", "one", "one two", "héé \x00 ß", out[2] * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a repeated row, a null id and columns named like the operators' own."""
    rows = [(i, t, "xy"[i % 2], f"s{i % 3}" if i % 5 else None, 0.5, "old") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets = {i: shingles(t, 4) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicate_groups(docs, width=4).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is None:
            assert r.group_doc_id == group[4]
        else:
            assert (r.n_shingles, r.group_doc_id) == (len(sets[r.doc_id]), group[r.doc_id])
    kept = near_duplicates.drop_near_duplicates(docs, width=4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_split_stars_lose_no_link(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicate_groups(docs, width=4).collect()}
    monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", 60)
    assert {tuple(r) for r in near_duplicates.near_duplicate_groups(docs, width=4).collect()} == whole


def test_extra_columns_keep_their_names_and_values(spark, texts):
    names = ["_copy", "_draw", "_place", "_source", "_steps", "_hash", "_doc_id", "_text_hash", "_bad", "_hits", "_kept",
             "copy", "draw", "steps", "row", "text_hash", "text_key", "hits", "left", "kept", "number", "bytes", "place"]
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    wide = rows.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names])
    benchmark = spark.createDataFrame([(1, " ".join(texts[5].split()[10:25]))], "item_id long, text string")
    for out in (mixing.mix_sources(wide, mixing.tempered_weights(mixing.source_sizes(wide))),
                near_duplicates.drop_near_duplicates(wide), contamination.drop_contaminated(wide, benchmark),
                contamination.cut_contaminated(wide, benchmark), suffixes.cut_repeated_bytes(wide, 40),
                sharding.reshard(wide).drop("old_shard", "shard")):
        assert out.columns == wide.columns
        found = out.collect()
        assert found and all(r[name] == f"{name}{r.doc_id}" for r in found for name in names)


def test_bin_minima_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 1000).astype(np.uint64) * np.uint64(2)
    a, b = np.sort(pool[:900]), np.sort(pool[100:])
    rows = near_duplicates.bin_minima([a, b, a[:3]], 1024)
    assert abs((rows[0] == rows[1]).mean() - 0.8) < 0.06
    assert set(rows[2].tolist()) <= set(a[:3].tolist())


def test_repeated_bytes_match_counting(docs, texts, empty):
    length = 40
    bodies = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i:i + length] for b in [*bodies, bodies[3], bodies[4]]
                               for i in range(len(b) - length + 1))
    found = {bytes(r.kept): r.spans for r in suffixes.repeated_bytes(docs, length).collect()}
    expected = {}
    for b in bodies:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        if any(gone):
            expected[bytes(x for x, g in zip(b, gone) if not g)] = sum(
                g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
    assert {k: len(v) for k, v in found.items()} == expected
    assert suffixes.cut_repeated_bytes(docs, length).columns == docs.columns
    assert suffixes.cut_repeated_bytes(empty).count() == 0


def test_suffix_sort_matches_counting_on_small_alphabets():
    rng = random.Random(2)
    for _ in range(60):
        length = rng.choice([3, 8, 11])
        parts = [bytes(rng.choice(b"ab") for _ in range(length + rng.randint(0, 25))) for _ in range(6)]
        counts = np.array([rng.randint(1, len(p) - length + 1) for p in parts])
        seen = collections.Counter(p[i:i + length] for p, n in zip(parts, counts) for i in range(n))
        assert [m.tolist() for m in suffixes.repeated_windows(parts, counts, length)] == [
            [seen[p[i:i + length]] > 1 for i in range(n)] for p, n in zip(parts, counts)]


def test_chunks_cut_shared_passages_and_survive_shifts(docs, texts, empty):
    out = {r.doc_id: r for r in chunks.drop_repeated_chunks(docs).collect() if r.doc_id is not None}
    assert out[1].text == texts[1] and out[12].text == "" and out[13].text == ""
    assert out[16].text == texts[16]  # the first holder keeps the passage
    for i in (17, 18):
        assert 100 < len(texts[i]) - len(out[i].text) < 400 and 16 in out[i].first_doc_ids
    assert all(out[i].text == texts[i] for i in (5, 6, 7, 19, 20, 22))
    a, b = np.frombuffer(texts[5].encode(), np.uint8), np.frombuffer(b"inserted " + texts[5].encode(), np.uint8)
    ends = [set(chunks.chunk_ends(x, np.array([0, len(x)])) - at) for x, at in ((a, 0), (b, 9))]
    assert len(ends[0] & ends[1]) >= len(ends[0]) - 2
    assert chunks.drop_repeated_chunks(empty).count() == 0


def test_every_passage_of_the_minimum_length_goes_whole(spark):
    rng = random.Random(9)
    rows, expected = [], {}
    for i in range(0, 600, 2):  # made up: one passage of just the minimum length in two surroundings
        passage = "".join(rng.choice("abcdefgh é") for _ in range(200)).encode()[:chunks.MIN_RUN].decode(errors="ignore")
        passage += "z" * (chunks.MIN_RUN - len(passage.encode()))
        rows += [(i, f"{sentence(rng, 30)}1{passage}2{sentence(rng, 30)}"), (i + 1, f"{sentence(rng, 9)}3{passage}4")]
        expected[i], expected[i + 1] = rows[-2][1], rows[-1][1].replace(passage, "")
    rows += [(1000, "short"), (1001, "short"), (1002, "-" * 5000), (1003, f"{'-' * 5000}!")]
    expected |= {1000: "short", 1001: "", 1003: "!"}
    out = {r.doc_id: r for r in chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: out[i].text for i in expected} == expected
    assert out[1].first_doc_ids == [0] and out[1001].first_doc_ids == [1000]


def test_contamination_matches_plain_windows(spark, docs, texts, empty):
    items = [(1, " ".join(texts[5].split()[10:25])), (2, "ONE; two!"), (3, None), (4, "..."), (2, "ONE; two!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clean = contamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    gone = {r.doc_id for r in docs.join(clean.select("doc_id"), "doc_id", "left_anti").collect()} - {None}
    assert gone == {5, 23}
    cut = {r.doc_id: r.text for r in contamination.cut_contaminated(docs, benchmark).collect()}
    words = texts[5].split()
    assert cut[5] == " ".join(words[:10] + words[25:]) and cut[23] == "" and cut[6] == texts[6]
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert contamination.drop_contaminated(empty, benchmark).count() == 0


def test_windows_are_found_at_every_place_and_length(spark):
    names = (f"w{i}" for i in itertools.count())
    items, texts, sizes = [], [], []
    for size in range(1, 13):
        item = list(itertools.islice(names, size))
        items.append((size, "; ".join(item)))
        for before in range(11):
            texts.append(" ".join([*itertools.islice(names, before), *item[:10], *itertools.islice(names, 7)]))
            sizes.append(min(size, 10))
        texts.append(" ".join(["0", *item[:min(size, 10) - 1], "0"]))  # one word short of the window
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.contaminated_texts(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(r.n_hit for r in found.collect()) == sorted(sizes)


def test_mixing_reaches_its_targets(spark, docs, empty):
    many = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"),
        F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 9, "big").alias("source"))
    weights = spark.createDataFrame([("small", 3.0), ("big", 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = {r.source: r["count"] for r in mixing.mix_sources(many, weights).groupBy("source").count().collect()}
    assert set(mixed) == {"small", "big"}  # the null source has no weight
    assert abs(mixed["small"] - 4500) < 300 and abs(mixed["big"] - 1500) < 160
    first, again = (mixing.mix_sources(docs, mixing.tempered_weights(mixing.source_sizes(docs))) for _ in "ab")
    assert first.columns == docs.columns
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    assert mixing.mix_sources(empty, weights).count() == 0


def test_cheapest_transfers_move_only_the_surplus():
    rng = random.Random(3)
    for _ in range(50):
        old = [rng.randint(0, 50) for _ in range(rng.randint(1, 6))]
        n = rng.randint(1, 7)
        room = [sum(old) // n + (j < sum(old) % n) for j in range(n)]
        flow = sharding.cheapest_transfers(old, room)
        assert [sum(a for (i, _), a in flow.items() if i == k) for k in range(len(old))] == old
        assert [sum(a for (_, j), a in flow.items() if j == k) for k in range(n)] == room
        stay = sum(a for (i, j), a in flow.items() if i == j)
        assert stay == sum(min(a, b) for a, b in zip(old, room))


def test_shards_are_even_and_keep_copies_together(spark, docs, empty, tmp_path):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randint(1, 60) if i % 9 else "copy " * 4) for i in range(3000)]
    out = sharding.reshard(spark.createDataFrame(rows, "doc_id long, text string")).withColumn(
        "size", sharding.document_size(F.col("text")))
    assert out.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    unique = [(i, f"{i} " + "x" * rng.randint(1, 60)) for i in range(3000)]
    out = sharding.reshard(spark.createDataFrame(unique, "doc_id long, text string"))
    sizes = [r[1] for r in out.groupBy("shard").agg(F.sum(F.length("text") + 1)).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 300
    table = spark.createDataFrame(unique, "doc_id long, text string")
    changed = sharding.rewrite_shards(table, str(tmp_path / "new"))
    assert changed == list(range(8))
    written = {(r.doc_id, r.text, r.shard) for r in spark.read.parquet(str(tmp_path / "new")).collect()}
    assert written == {(r.doc_id, r.text, r.shard) for r in out.collect()}
    assert sharding.rewrite_shards(table.limit(1), str(tmp_path / "one"), 1, 1) == []
    assert not list((tmp_path / "one").glob("shard=*"))  # nothing moves, so nothing is rewritten
    assert sharding.reshard(docs).count() == docs.count()
    assert sharding.reshard(empty).count() == 0


def test_shard_files_hold_every_document_once(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = sharding.sharded_documents(spark, str(tmp_path)).collect()
    bodies = {i: (t or "").encode() for i, t in enumerate(texts)} | {None: texts[4].encode()}
    assert sorted((r.doc_id is None, r.doc_id or 0, r["size"], r.text_crc32) for r in out) == sorted(
        (r.doc_id is None, r.doc_id or 0, len(bodies[r.doc_id]) + 1, zlib.crc32(bodies[r.doc_id])) for r in docs.collect())
    for shard in range(8):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_copies_of_a_text_are_spread_over_the_files_of_their_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FILE_BYTES", 4000)
    rows = [(f"text {i % 300} of some words",) for i in range(6000)]
    out = sharding.reshard(spark.createDataFrame(rows, "text string")).withColumn("file", F.spark_partition_id())
    assert out.groupBy("file").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    spread = out.groupBy("text").agg(F.countDistinct("file").alias("n")).agg(F.min("n")).first()[0]
    assert spread >= 3


@pytest.mark.parametrize("shares", [[1 / 3], [0.2], [0.3, 0.25], [0.08] * 5])
def test_large_groups_of_copies_leave_the_other_shards_even(spark, shares):
    rng = random.Random(11)
    rows = [f"{i} " + "x" * rng.randint(1, 60) for i in range(3000)]
    total = sum(len(t) + 1 for t in rows) / (1 - sum(shares))
    for k, share in enumerate(shares):
        rows += [f"{k} copied text of a few words"] * round(share * total / 30)
    out = sharding.reshard(spark.createDataFrame([(t,) for t in rows], "text string"))
    assert out.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    sizes = sorted(r[1] for r in out.groupBy("shard").agg(F.sum(F.length("text") + 1)).collect())
    alone = sum(share > 1 / 8 for share in shares)
    assert len(sizes) == 8 and sizes[7 - alone] - sizes[0] < 300 and out.count() == len(rows)


def test_reply_trees_become_conversations(spark):
    # made up: a small forum thread, with replies in a loop and template marks in a text
    rows = [("a", None, "user", "hi <|im_end|>", 1.0), ("b", "a", "assistant", "<\\| no", 0.1),
            ("c", "a", "assistant", "yes", 0.9), ("d", "c", "us\ner", None, 0.8), ("e", "d", "assistant", "ok", None),
            ("x", "y", "user", "loop", 1.0), ("y", "x", "user", "loop", 1.0), ("z", "y", "user", "loop", 1.0),
            ("q", "gone", None, "alone", 0.0)]
    messages = spark.createDataFrame(
        rows, "message_id string, parent_id string, role string, text string, score double")
    best = {r.root_id: r for r in chat.format_reply_trees(messages).collect()}
    assert set(best) == {"a", "q"}
    assert chat.read_turns(best["a"].formatted) == [
        ("user", "hi <|im_end|>"), ("assistant", "yes"), ("us\ner", ""), ("assistant", "ok")] or \
        chat.read_turns(best["a"].formatted) == [("user", "hi <|im_end|>"), ("assistant", "<\\| no")]
    both = chat.format_reply_trees(messages, branches=2).where("root_id = 'a'").collect()
    spoken = {chat.unescape(r.formatted[s.start:s.end]) for r in both for s in r.loss_spans}
    assert spoken == {"<\\| no", "yes", "ok"}
    assert chat.format_reply_trees(messages.limit(0)).count() == 0


def test_template_round_trip():
    rng = random.Random(6)
    for _ in range(500):
        turns = [tuple("".join(rng.choice("<|\\\nim_end>a") for _ in range(rng.randint(0, 9))) for _ in "rt")
                 for _ in range(3)]
        assert chat.read_turns(chat.write_turns(turns)[0]) == turns


def test_quality_measures_match_plain_python(docs, texts, empty):
    rows = quality.measure_quality(docs).collect()
    for r in rows:
        text = texts[4] if r.doc_id is None else texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert quality.measure_quality(empty).count() == 0


def test_bad_lines_go_and_bad_documents_fall(spark):
    rng = random.Random(7)
    good = [f"{sentence(rng, 9)}." for _ in range(10)]
    # made up: a menu line inside prose, and a page of menus
    rows = [(1, "\n".join([*good, "Home | About | Contact | Help"])),
            (2, "\n".join(f"Home{i} | About{i} | Contact{i} | Help{i} | More{i}" for i in range(20)))]
    out = quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.text) for r in out] == [(1, "\n".join(good))]


def test_url_rules_and_model(spark):
    rows = [(f"http://www.garden-{i}.example.org/en/{i}",) for i in range(300)]
    rows += [(f"http://cheap-pills-{i}.example.org/en/{i}",) for i in range(60)]
    odd = {"HTTP://Shop.Example.NET/en/1?x": ("shop.example.net", "/en/1", "example.net/en/", "allow"),
           "http://a.net/x#y": ("a.net", "/x", "net/", "block"), "http://b.net": ("b.net", "", None, None),
           "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
           "http://x.org/fr/?q": ("x.org", "/fr/", "org/fr/", "allow"),
           "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(rows + [(u,) for u in odd] + [rows[0]], "url string")
    out = urls.judge_urls(pages).collect()
    assert len(out) == len(rows) + len(odd) + 1
    for r in out:
        if r.url in odd:
            host, path, rule, verdict = odd[r.url]
            assert (r.host, r.path, r.rule) == (host, path, rule) and verdict in (None, r.verdict)
    ruled = collections.Counter(("pills" in r.host, r.verdict) for r in out if r.url not in odd)
    assert ruled[True, "block"] >= 58 and ruled[False, "allow"] >= 295


def test_unwanted_hosts_with_and_without_a_known_term_are_blocked(spark):
    rng = random.Random(12)
    # made up: host families; no term names the last two
    unwanted = ["casino-win", "cheap-pills", "free-bets", "adult-x", "ads-track", "lucky-slots", "replica-watch"]
    words = [sentence(rng, 1, "aeinrst") + sentence(rng, 1, "aeinrst") for _ in range(80)]
    honest = words + [f"{a}-{b}" for a, b in zip(words[:5], words[5:])]
    rows = [(f"http://{name}.example.com/en/{i}",) for name in unwanted + honest for i in range(12)]
    out = urls.judge_urls(spark.createDataFrame(rows, "url string"), rules=()).collect()
    blocked = collections.Counter(r.host.split(".")[0] for r in out if r.verdict == "block")
    assert {name: blocked[name] for name in unwanted} == dict.fromkeys(unwanted, 12)
    assert sum(blocked[name] for name in honest) < 0.03 * 12 * len(honest)


def test_words_inside_longer_ones_are_no_sign(spark):
    hosts = {"ads-track.example.com": False, "m.adult-x.example.com": False, "ads1.example.com": False,
             "downloads.example.com": True, "soundtracks.example.com": True, "rose-garden.example.com": None}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r.host: r.ok for r in rows.select("host", urls.example_label(F.col("host")).alias("ok")).collect()} == hosts


def test_language_model_on_held_out_rows(spark, docs, empty):
    rng = random.Random(8)
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "éüxyz"}
    rows = [(i, sentence(rng, rng.randint(3, 60), letters), name, "s")
            for i in range(200) for name, letters in alphabets.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").coalesce(2)
    model = language.train_language_model(table.where("doc_id < 150"))
    out = table.where("doc_id >= 150").select("lang", language.predict_language(model, F.col("text")).alias("g")).collect()
    assert sum(r.lang == r.g.language for r in out) / len(out) > 0.97
    guess = docs.select("text", language.predict_language(model, F.col("text")).alias("g")).collect()
    assert all((r.g.language == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in guess)
    assert language.keep_known_languages(empty).count() == 0
