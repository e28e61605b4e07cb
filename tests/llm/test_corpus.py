"""Corpus operators against plain Python versions, on small made-up rows with odd cases among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from floodkit.llm import fingerprints, licenses, mixing, packing, quality_classifier, quality_rules, simhash, substring_dedup, token_counts, warc
from floodkit.llm.common import row_keys
from floodkit.llm.license_rules import base_rules, more_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc_key string, kept int"
RNG = random.Random(11)
VOCAB = ["".join(RNG.choice("abcdeé") for _ in range(RNG.randint(2, 9))) for _ in range(3000)]


def prose(n: int) -> str:
    words = [RNG.choice(VOCAB) for _ in range(n)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words))


PASSAGE = prose(70)
TEXTS = [prose(RNG.randint(30, 200)) for _ in range(40)]
TEXTS += [TEXTS[0], TEXTS[1] + " more", None, "", " \n\t ", "one", PASSAGE, f"{prose(40)}. {PASSAGE} {prose(40)}", prose(5000), "line\n" * 40]


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated ids and rows, nulls in every column, and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, None if t is None else len(t), "clash", 1) for i, t in enumerate(TEXTS)]
    rows += [rows[3], rows[3], (5, "another text under the same id", "en", "s1", None, None, None), (None, None, None, None, None, None, None), (None, PASSAGE, "en", "s0", 3, "x", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_sketches_estimate_containment(spark):
    a = prose(4000)
    rows = [(a, a), (a, a[: len(a) // 2]), (a, prose(4000)), ("", None), (None, a)]
    d = spark.createDataFrame(rows, "a string, b string").select(fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b"))
    r = d.select(fingerprints.containment(F.col("a"), F.col("b")).alias("ab"), fingerprints.containment(F.col("b"), F.col("a")).alias("ba"), (fingerprints.merged(F.col("a"), F.col("b")) == F.col("a")).alias("same")).collect()
    assert r[0].ab == 1 and r[0].same and abs(r[1].ab - 0.5) < 0.06 and r[1].ba > 0.98
    assert r[2].ab < 0.01 and r[3].ab == 1 and r[4].ab == 0


def test_short_texts_are_told_apart_and_found_again(spark):
    rows = [(prose(n), prose(n + 1)) for n in range(3, 11)]
    d = spark.createDataFrame(rows, "a string, b string").select("a", "b", F.concat_ws(" ", "a", "b").alias("c"))
    d = d.select(*[fingerprints.sketch(F.col(c)).alias(c) for c in "abc"])
    for (a, _), r in zip(rows, d.select("a", fingerprints.containment(F.col("a"), F.col("b")).alias("ab"), fingerprints.containment(F.col("a"), F.col("c")).alias("ac")).collect()):
        n = len(a.split())
        assert len(r.a) == max(1, n - 4) and r.ab == 0 and (n < 5 or r.ac in (0, 1)) and 0 <= r.ac


def test_merged_sketches_equal_the_sketch_of_all(spark):
    a, b = prose(300), prose(7)
    d = spark.createDataFrame([(a, b)], "a string, b string").select(*[fingerprints.sketch(F.col(c)).alias(c) for c in "ab"])
    r = d.select("a", "b", fingerprints.merged(F.col("a"), F.col("b")).alias("m")).first()
    assert r.m == sorted({*r.a, *(x for x in r.b if x < -(2**62))})


def test_quality_counts_match_plain_python(docs, none):
    got = quality_rules.judged(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").where(F.xxhash64("text") == F.col("text_key")).collect()
    assert quality_rules.judged(docs).count() == docs.count() and quality_rules.judged(none).count() == 0
    for r in got:
        w = split(r.text)
        windows = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        twice = {i for k in range(len(w) - 7) if windows[tuple(w[k : k + 8])] > 1 for i in range(k, k + 8)}
        lines = [x for x in (r.text or "").split("\n") if split(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), len(twice), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 20 or 100 * len(twice) > 30 * len(w))


def test_outliers_are_judged_by_their_own_group(spark):
    rows = [(i, prose(60).replace(" ", " $ " if s == "priced" else " "), "en", s, 0, "", 0) for i, s in enumerate(["plain", "priced"] * 60)]
    rows.append((999, prose(60).replace(" ", " $ "), "en", "plain", 0, "", 0))
    kept = {r.doc_id: r.kept for r in quality_rules.judged(spark.createDataFrame(rows, SCHEMA), prior_rows=50).collect()}
    assert not kept.pop(999) and all(kept.values())


def test_outliers_of_rare_languages_are_rejected(spark):
    rows = [(i, prose(60), f"l{i % 20}", f"s{i % 3}", 0, "", 0) for i in range(100)]
    rows.append((999, prose(60).replace(" ", " $ "), "l1", "s1", 0, "", 0))
    kept = {r.doc_id: r.kept for r in quality_rules.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(999) and all(kept.values())


def test_unusual_repeats_are_outliers(spark):
    again = prose(14)
    rows = [(i, prose(60), "en", "s", 0, "", 0) for i in range(50)] + [(999, f"{prose(36)} {again} {prose(36)} {again}", "en", "s", 0, "", 0)]
    r = {r.doc_id: r for r in quality_rules.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not r[999].base_failed and not r.pop(999).kept and all(x.kept for x in r.values())


def test_texts_without_ids_stay_apart(spark):
    # These two texts have the same 32-bit hash.
    d = spark.createDataFrame([(None, "text 30965"), (None, "text 390187")], "doc_id long, text string")
    assert d.where(F.hash("text") == -1477504865).count() == 2
    assert d.select(*row_keys(F.col("doc_id"), F.col("text"))).distinct().count() == 2


def test_fingerprints_link_within_the_radius(docs, none):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count() and simhash.near_duplicates(none).count() == 0
    f = np.array([r.fingerprint for r in rows]).view(np.uint64)
    root = np.arange(len(f))
    for i in range(len(f)):
        for j in np.flatnonzero(np.bitwise_count(f ^ f[i]) <= 4):
            root[root == max(root[i], root[j])] = min(root[i], root[j])
    smallest = {}
    for k, r in zip(root, rows):
        smallest[k] = min(smallest.get(k, (2**63, 0)), (r.doc_key, r.text_key))
    assert all(tuple(r["first"]) == smallest[k] for k, r in zip(root, rows))


def test_bit_planes_find_every_near_pair():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2**63, 150, dtype=np.uint64)
    x = np.concatenate([x, x[:40] ^ np.uint64(0b1111), x[:40] ^ np.uint64(0b11111 << 50)])
    for radius in (0, 3, 4, 6):
        got = {(i, j) for a, b in simhash.near_pairs(x, x, radius, rows=70) for i, j in zip(a.tolist(), b.tolist())}
        assert got == {(i, j) for i in range(len(x)) for j in range(len(x)) if int(x[i] ^ x[j]).bit_count() <= radius}


def test_large_blocks_are_split_without_losing_links(spark):
    center = 0x0123456789ABCDEF
    f = [center ^ (1 << i) ^ (1 << j) for i in range(40) for j in range(i)]
    edges = simhash.links(spark.createDataFrame([(x,) for x in f], "fingerprint long"), block=64).collect()
    seen, todo, near = {f[0]}, [f[0]], {}
    for e in edges:
        near.setdefault(e.src, []).append(e.dst)
        near.setdefault(e.dst, []).append(e.src)
    while todo:
        new = [y for y in near.get(todo.pop(), []) if y not in seen]
        seen.update(new)
        todo += new
    assert seen == set(f)


@pytest.mark.parametrize("n", [10, 10**6, 10**9, 10**12])
def test_bands_cover_the_radius_at_every_size(n):
    for _ in range(200):
        a = RNG.getrandbits(64)
        b = a
        for bit in RNG.sample(range(64), 4):
            b ^= 1 << bit
        assert any(a & m == b & m for m in simhash.band_masks(n))


def test_mix_meets_targets_and_repeats(docs, none):
    rows = mixing.mixed(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed(docs).collect())) and mixing.mixed(none).count() == 0
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r.copies * r.size <= 3 * r.size
    assert all(t <= 3 * sizes[s] + 1e-6 for s, t in target.items()) and abs(sum(target.values()) - sum(sizes.values())) < 1e-3
    longest = max(r.size for r in rows)
    assert all(abs(taken[s] - target[s]) <= longest for s in target)


def test_each_document_is_drawn_with_its_chance(spark):
    rows = [(g, 10 * k, g, k, p) for g in range(6000) for k, p in ((1, 0.4), (2, 0.1), (5, 0.7))[: 2 + g % 2]]
    units = spark.createDataFrame(rows, "source long, size long, doc_key long, text_key long, p double")
    drawn = mixing.rounded(units, ["source"]).collect()
    assert len(drawn) == len(rows)
    share = {k: np.mean([r.extra for r in drawn if r.text_key == k]) for k in (1, 2, 5)}
    assert share == pytest.approx({1: 0.4, 2: 0.1, 5: 0.7}, abs=0.03)


def test_words_miss_their_target_by_less_than_one_document(spark):
    rows = [(g, RNG.choice([5, 60, 300, 4000]), g, k, (g + 1) / 9) for g in range(8) for k in range(150 * (g + 1))]
    units = spark.createDataFrame(rows, "source long, size long, doc_key long, text_key long, p double")
    extra = {(r.doc_key, r.text_key): r.extra for r in mixing.rounded(units, ["source"]).collect()}
    for g in range(8):
        own = [r for r in rows if r[0] == g]
        assert abs(sum(r[1] * (extra[r[2], r[3]] - r[4]) for r in own)) < 4000


def test_limits_change_gradually_with_a_group(spark):
    counts = []
    for n in (190, 199, 200, 201, 210):
        own = [(i, prose(40).replace(" ", " $ " if i % 2 else " "), "en", "own", 0, "", 0) for i in range(n)]
        d = spark.createDataFrame(own + [(1000 + i, prose(40), "en", "other", 0, "", 0) for i in range(600)], SCHEMA)
        counts.append(sum(not r.kept for r in quality_rules.judged(d).collect()) / n)
    assert max(counts) - min(counts) < 0.02


def test_targets_share_what_caps_cut_off(spark):
    s = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), (None, 200, 1.0)], "source string, source_size long, weight double")
    t = {r.source: r.target for r in mixing.targets(s).collect()}
    assert t == pytest.approx({"a": 30, "b": 280 * 2 / 3, None: 280 / 3})


def test_license_places_and_overlaps(spark):
    texts = ["MIT License", "the GNU  General-Public License version 3 or CC BY-NC 4.0; cc by, cc by", "submit license", None, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "Apache License, Version 2.0. apache license"]
    r = licenses.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [x.n_base for x in r] == [1, 4, 0, 0, 0, 2]
    assert (r[1].first_word, r[1].last_word, r[1].n_words) == (1, 15, 17)
    assert [x.base_labels for x in r] == ["mit", "cc-by,gpl", "", "", "", "apache"]
    assert r[1].labels == "cc-by,cc-by-nc-4.0,gpl,gpl-3.0" and r[4].labels == "mit" and r[3].n_words == 0 and r[2].score == 0


def test_overlaps_are_settled_from_the_highest_priority(spark):
    """Against a plain version, on made-up places; the first row is a chain whose ends do not touch."""
    rng = random.Random(5)
    rows = [[(0, 4, 10, "a"), (3, 8, 20, "b"), (7, 11, 30, "c")], [(0, 9, 10, "a"), (2, 5, 90, "b")], []]
    for _ in range(60):
        starts = [rng.randrange(40) for _ in range(rng.randint(1, 12))]
        rows.append([(a, a + rng.randint(1, 9), rng.choice((10, 20, 30)), f"l{i}") for i, a in enumerate(starts)])
    rows = [sorted(r, key=lambda s: (s[0], -s[1], -s[2], s[3])) for r in rows]

    def plain(spots):
        outer = [s for i, s in enumerate(spots) if not any(o[0] <= s[0] and s[1] <= o[1] for o in spots[:i])]
        kept = []
        for s in sorted(outer, key=lambda s: (-s[2], s[0])):
            if all(s[1] <= k[0] or k[1] <= s[0] for k in kept):
                kept.append(s)
        return {k[3] for k in kept}, max((k[2] for k in kept), default=0)

    d = spark.createDataFrame([(i, [(*s, False) for s in r]) for i, r in enumerate(rows)], f"i int, spots array<{licenses.SPOT}>")
    got = {r.i: (set(r.s.labels), r.s.top) for r in d.select("i", licenses._settled(F.col("spots")).alias("s")).collect()}
    assert got[0] == ({"a", "c"}, 30) and got[1] == ({"a"}, 10)
    assert got == {i: plain(r) for i, r in enumerate(rows)}


def wordings(parts) -> list[str]:
    """Texts that a parsed pattern matches: all alternatives, with and without each optional part."""
    out = [""]
    for op, arg in parts:
        match str(op):
            case "LITERAL":
                found = [chr(arg)]
            case "NOT_LITERAL":
                found = ["x"]
            case "IN":
                found = [chr(x) for _, x in arg]
            case "SUBPATTERN":
                found = wordings(arg[3])
            case "BRANCH":
                found = [w for p in arg[1] for w in wordings(p)]
            case "MAX_REPEAT":
                found = [w * n for n in (arg[0], arg[0] + 1) for w in wordings(arg[2])]
        out = [a + b for a in out for b in dict.fromkeys(found)]
    return out


def test_every_license_wording_contains_its_keyword():
    for _, priority, keyword, pattern in base_rules() + more_rules():
        found = wordings(re._parser.parse(pattern))
        assert 0 < priority < 100 and keyword and all(re.fullmatch(pattern, w) for w in found)
        assert [w for w in found if f" {keyword} " not in f" {w} "] == []


def test_license_plurals_and_short_forms_are_found(spark):
    texts = ["Apache License v2.0 with LLVM Exceptions", "see Responsible AI Licenses", "released under the terms of the MIT."]
    r = licenses.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [x.labels for x in r] == ["apache,apache-2.0,llvm-exception", "rail", "mit"]


def test_warc_round_trip(spark, tmp_path):
    odd = "<p>WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n é</p>"
    rows = [(1, "http://a b", odd), (2, None, None), (3, "u", odd), (4, "u", ""), (5, "u", "x" * 50000), (6, "u", odd)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    c = {int(r.metadata.page_id): r for r in warc.captures(warc.read_records(spark, str(tmp_path / "w"), payload=True)).collect()}
    assert {k: r.response.type for k, r in c.items()} == {1: "revisit", 2: "revisit", 3: "revisit", 4: "response", 5: "response", 6: "response"}
    for page_id, _, html in rows:
        body = (html or "").encode()
        r = c[page_id].response
        assert r.payload_bytes == len(body) and r.digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.payload is None if r.type == "revisit" else bytes(r.payload) == body
        assert c[page_id].request is not None
    assert c[1].response.refers_to == c[6].record_id


def test_packing_keeps_every_token_once(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    rows = packing.packed(docs, path, length=256).collect()
    assert packing.packed(none, path).count() == 0
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and sum(r.start == 0 for r in rows) == docs.count()


def test_remembered_words_encode_like_whole_texts():
    t = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER), limit=500)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    for _ in range(3000):
        text = "".join(RNG.choice("abzÉé ñß\n\t\x1c\x85\xa0́İΣσς'’.,1²漢<|>") for _ in range(RNG.randint(0, 40)))
        if RNG.random() < 0.2:
            text = text.replace("z", "<|endoftext|>").replace("b", " <|startoftext|>")
        assert np.frombuffer(t.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(t.ids("a<|endoftext|>"), "<u4")[-1] == 49407


def test_first_fit_takes_the_first_bin_with_room():
    sizes = np.array(sorted((RNG.randint(1, 100) for _ in range(300)), reverse=True))
    free, want = [], []
    for s in sizes:
        k = next((i for i, room in enumerate(free) if room >= s), len(free))
        free[k:] = free[k:] or [100]
        free[k] -= s
        want.append(k)
    assert packing.first_fit(sizes, 100)[0].tolist() == want


def test_repeated_passages_stay_only_in_the_first_document(docs, none):
    d = substring_dedup.without_repeats(docs)
    assert substring_dedup.without_repeats(none).count() == 0 and d.count() == docs.count()
    rows = [r.row for r in d.collect()]
    middle = " ".join(PASSAGE.split()[20:50])
    assert [r.doc_id for r in rows if r.text and middle in r.text] == [TEXTS.index(PASSAGE)]
    alone = {i: t for i, t in enumerate(TEXTS[2:40], 2)}
    assert all(r.text == alone[r.doc_id] for r in rows if r.doc_id in alone and r.doc_id != 5)
    assert all("".join(substring_dedup.sentences(t)) == t for t in TEXTS if t)


def test_any_fifty_repeated_words_hold_a_whole_run():
    for k in range(300):
        words = [RNG.choice(VOCAB if k % 3 else VOCAB[:4]) for _ in range(50)]
        every = RNG.choice([2, 5, 14, 99])
        shared = " ".join(w + "." if i % every == every - 1 else w for i, w in enumerate(words))
        a, b = (f"{prose(RNG.randint(0, 30))} {shared} {prose(RNG.randint(0, 30))}" for _ in range(2))
        known = set(substring_dedup.run_hashes(a)[1].tolist())
        at, h = substring_dedup.run_hashes(b)
        text, cut = substring_dedup.cut_text(b, [p for p, x in zip(at, h.tolist()) if x in known])
        assert cut >= substring_dedup.RUN and len(text) < len(b)


def test_edits_keep_counts_exact():
    p = token_counts.PieceCounter(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS))
    make = lambda n: "".join(RNG.choice("ab Zé  \n\t'st1²!.ll") for _ in range(n))
    for _ in range(2000):
        text = make(RNG.randint(0, 60))
        tree = token_counts.CountTree.of(text, p, leaf=RNG.choice([1, 2, 5]))
        for _ in range(3):
            start = RNG.randint(0, len(text))
            text, _n = tree.edit(text, start, start + RNG.randint(0, 9), make(RNG.randint(0, 6)), p)
            assert tree.tokens[1] == len(p.encode(text)) and tree.chars[1] == len(text)


def test_tree_columns_follow_edits(docs):
    d = token_counts.with_token_tree(docs)
    edits = F.array(F.struct(F.lit(3).alias("start"), F.lit(5).alias("stop"), F.lit("new words").alias("text")))
    r = d.select("text", token_counts.recounted(F.col("text"), F.col("token_tree"), edits).alias("new")).collect()
    p = token_counts.PieceCounter(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS))
    for x in r:
        t = x.text or ""
        assert x.new.text == t[:3] + "new words" + t[5:] and x.new.tokens[1] == len(p.encode(x.new.text))


def test_classifier_tells_held_out_texts_apart(spark):
    texts = [(i, prose(80) if i % 2 else prose(80).upper().replace(" ", "!! "), i % 2) for i in range(300)]
    d = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality_classifier.fit(d, d.select("doc_id", "quality"))
    s = quality_classifier.scored(d.select("doc_id", "text"), model).join(d, "doc_id").where(quality_classifier.held_out(F.col("doc_id"))).collect()
    assert len(s) > 30 and all((r.score >= 0.3) == (r.quality == 1) for r in s)
    empty = quality_classifier.fit(d, d.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality_classifier.scored(d, empty).collect()} == {0.5}
