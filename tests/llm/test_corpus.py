"""The corpus operators against brute force on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from bibliostat.llm import decontamination, licences, lines, mixing, neardup, passages, quality, sharding, substrings, tokens
from bibliostat.llm.hashing import Words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, mix string, placed int, n_words int"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def made_texts(seed: int = 7) -> list[str | None]:
    """Invented sentences, with copies, shared passages, repeated lines and odd rows."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(400)]
    sentence = lambda: " ".join(pick.choices(vocabulary, k=pick.randint(4, 14))).capitalize() + pick.choice(". ! ? .".split())
    text = lambda n: "".join(sentence() + pick.choice([" ", " ", "\n"]) for _ in range(n))
    shared = text(12)
    texts = [text(pick.randint(1, 25)) for _ in range(40)]
    texts += [texts[3], texts[3], text(4) + shared + text(3), shared, text(2) + shared, texts[5].replace(" ", "  ", 1)]
    long = text(30).split(" ")
    texts += [" ".join(long), " ".join(long[:60] + ["changed"] + long[61:]), "x" * 700, "ab" * 300 + "."]
    return texts + [None, "", None, " \n\t ", "\n\n", "One.", "Ünï çödé ß 日本語 …", "a b c " * 80]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de", None, "xx"][i % 4], ["a", "a", "a", "b", None][i % 5], "m", 1, 2)
            for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_texts()))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def places(found, phrase):
    phrase = phrase.split()
    return [i for i in range(len(found)) if found[i:i + len(phrase)] == phrase]


def test_licences(spark, nothing):
    texts = ["All rights reserved. CC-BY 4.0, all RIGHTS reserved", "Released under the MIT License.", None, "",
             "GNU Affero General Public License; cc all rights by", "licensed under cc by nc 4", "general public", "by cc"]
    found = by_id(licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        w = words(text)
        at = {label: places(w, phrase) for label, phrase in licences.BASE.items()}
        starts = [s for a in at.values() for s in a]
        r = found[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(w), len(starts), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted(k for k, v in at.items() if v))
        assert 0 <= r["score"] <= 1
    assert [found[i]["labels"] for i in (1, 4, 5)] == ["mit", "agpl,gpl", "cc-by,cc-by-nc"]
    assert licences.scan_licences(nothing).count() == 0


def test_token_counts_equal_the_library(docs, texts, nothing):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    found = by_id(tokens.count_tokens(docs, limit=50))
    for i, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i]["n_bytes"], found[i]["n_tokens"], found[i]["over_limit"]) == (len((text or "").encode()), n, n > 50)
    counter = tokens.merger(None)
    for odd in ["<|endoftext|>x<|startoftext|>", "İ ΣΑΣ ½ x² it's I'M", "\x1c\x85 a b", "ŉ ſ ẞ", "z" * 5000]:
        assert counter.count(odd) == len(library.encode(odd, add_special_tokens=False).ids)
    assert tokens.count_tokens(nothing).count() == 0


def test_quality_measures(docs, texts, nothing):
    measured = quality.measure(docs)
    found = by_id(quality.judge(measured, quality.language_references(measured)))
    for i, text in texts.items():
        t = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
        full = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        m, v = found[i]["measures"], found[i]["verdict"]
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(full) - len(set(full)), len(repeated)), i
        assert v["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (v["kept"] and v["base_failed"])
    assert quality.judge(quality.measure(nothing), quality.language_references(quality.measure(nothing))).count() == 0


def test_near_duplicates(docs, texts, nothing, spark):
    bags = {i: Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) for i, t in texts.items() if (w := words(t))}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(bags, 2):
        if sum((bags[a] & bags[b]).values()) >= 0.8 * sum((bags[a] | bags[b]).values()):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = by_id(neardup.near_duplicates(docs))
    assert {i: r["class_id"] for i, r in found.items()} == group
    assert {i for i, r in found.items() if r["kept"]} == set(group.values())
    assert neardup.near_duplicates(nothing).count() == 0
    assert [r["kept"] for r in neardup.near_duplicates(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).collect()] == [True]


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    a = np.arange(1, 301, dtype=np.uint64)
    w, v = np.ones(300), np.r_[np.full(150, 2.5), np.ones(150)]
    same = neardup.dart_signature(a, w, 2000) == neardup.dart_signature(a, v, 2000)
    assert abs(same.mean() - 300 / (150 * 2.5 + 150)) < 0.05


def test_sketches_differ_in_no_more_bits_than_bags_in_runs():
    pick = np.random.default_rng(3)
    for size, kinds in itertools.product((1, 5, 40, 3000), (2, 50)):
        a = pick.integers(1, kinds + 1, size).astype(np.uint64)
        b = np.where(pick.random(size) < 0.1, np.uint64(99), a)
        bags = [Counter(dict(zip(*map(np.ndarray.tolist, neardup.shingles(w))))) for w in (a, b)]
        differ = sum(((bags[0] - bags[1]) + (bags[1] - bags[0])).values())
        bits = sum(int(x).bit_count() for x in (neardup.bag_sketch(a) ^ neardup.bag_sketch(b)).view(np.uint64))
        assert bits <= differ


def test_resharding(docs, texts, nothing):
    found = by_id(sharding.reshard(docs, sharding.hashed_shard(docs["text"])))
    size = Counter()
    slots = defaultdict(list)
    for i, text in texts.items():
        p = found[i]["placed"]
        assert p["size"] == len((text or "").encode()) + 1
        size[p["shard"]] += p["size"]
        slots[p["shard"]].append(p["slot"])
    assert set(size) <= set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - sum(size.values()) / 8 <= 2 * max(r["placed"]["size"] for r in found.values())
    assert sharding.reshard(nothing, sharding.hashed_shard(nothing["text"])).count() == 0


def test_flow_moves_the_fewest_bytes():
    pick = random.Random(3)
    for _ in range(50):
        old = [pick.randint(0, 90) for _ in range(pick.randint(1, 6))]
        new = sharding.even_capacities(sum(old), pick.randint(1, 7))
        flow = sharding.least_moves(old, new)
        assert [sum(r) for r in flow] == old and [sum(c) for c in zip(*flow)] == new
        assert sum(f for i, r in enumerate(flow) for j, f in enumerate(r) if i != j) == sum(old) - sum(map(min, old, new))
    with pytest.raises(ValueError):
        sharding.least_moves([5], [4])


def test_only_affected_shards_are_written(spark):
    rows = [(i, "x" * 9, i % 3) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old int")
    path, written = sharding.rewrite_affected(sharding.reshard(docs, docs["old"], shards=3))
    assert written == []
    placed = sharding.reshard(docs, docs["old"], shards=4)
    path, written = sharding.rewrite_affected(placed)
    assert 3 in written and spark.read.parquet(path).count() == placed.where(placed["placed.shard"].isin(written)).count()


def similar(a, b):
    return len(a & b) >= 0.8 * len(a | b) - 1e-9


def test_similar_lines(docs, texts, nothing, spark):
    pick = random.Random(5)
    base = [" ".join(f"w{pick.randint(0, 60)}" for _ in range(pick.randint(3, 14))) for _ in range(60)]
    variants = [" ".join(w if pick.random() > 0.08 else f"w{pick.randint(0, 60)}" for w in pick.choice(base).split()) for _ in range(120)]
    more = {1000 + i: "\n".join(pick.choices(base + variants, k=4)) for i in range(60)}
    both = docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(
        [(i, t, None) for i, t in more.items()], "doc_id long, text string, lang string"))
    found, earlier = by_id(lines.remove_similar_lines(both)), []
    for i, text in sorted((texts | more).items()):
        kept = []
        for line in (text or "").split("\n"):
            w = set(words(line))
            if not w or not any(similar(w, e) for e in earlier):
                kept.append(line)
            if w:
                earlier.append(w)
        assert found[i]["text"] == (None if text is None else "\n".join(kept)), i
    assert lines.remove_similar_lines(nothing).count() == 0


def test_short_lines_are_removed_too(spark):
    rows = [(1, "Share\n\nRead more\na b c d\na b c"), (2, "share!\n\nread  MORE\na b c d e\na b x\n--"), (3, "more\nRead\n--")]
    found = by_id(lines.remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i in (1, 2, 3)] == [rows[0][1], "\na b x\n--", "more\nRead\n--"]


def test_repeated_passages(docs, texts, nothing):
    found = by_id(passages.remove_repeated_passages(docs))
    seen, gone = {}, defaultdict(set)
    for i, text in sorted(texts.items()):
        w = Words([text or ""])
        starts = passages.sentence_starts(w)
        sentences = np.split(w.hash, starts[1:]) if len(starts) else []
        for a, b in itertools.combinations(range(len(sentences) + 1), 2):
            if sum(map(len, sentences[a:b])) >= 20:
                span = tuple(np.concatenate(sentences[a:b]))
                if seen.setdefault(span, (i, a)) != (i, a):
                    gone[i] |= set(range(a, b))
    for i in texts:
        assert found[i]["passages"] == (len(passages.sentence_starts(Words([texts[i] or ""]))), len(gone[i])), i
    assert gone[43] and found[2]["text"] == texts[2] and found[50]["text"] is None
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_long_sentences_and_ends_of_passages_are_removed(spark):
    run = lambda word, n: " ".join(f"{word}{k}" for k in range(n)) + ". "
    long, passage = run("long", 25), run("first", 12) + run("second", 12) + run("end", 3)
    rows = [(1, long), (2, long), (3, run("a", 5) + long + run("b", 5)), (4, passage), (5, run("c", 5) + passage + run("d", 5)), (6, run("e", 19)), (7, run("e", 19))]
    found = by_id(passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i in range(1, 8)] == [long, "", run("a", 5) + run("b", 5), passage, run("c", 5) + run("d", 5), run("e", 19), run("e", 19)]


def expected_rest(texts):
    count = Counter(b[k:k + 200] for b in texts.values() for k in range(len(b) - 199))
    for i, b in texts.items():
        gone = {x for k in range(len(b) - 199) if count[b[k:k + 200]] > 1 for x in range(k, k + 200)}
        kept = bytes(x for k, x in enumerate(b) if k not in gone)
        yield i, (len(b), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("slices", [15_000, 3])
def test_repeated_substrings(docs, texts, nothing, monkeypatch, slices):
    monkeypatch.setattr(substrings, "SHARD_SLICES", slices)
    found = by_id(substrings.remove_repeated_substrings(docs))
    for i, rest in expected_rest({i: (t or "").encode() for i, t in texts.items()}):
        assert tuple(found[i]["rest"])[:4] == rest, i
    assert substrings.remove_repeated_substrings(nothing).count() == 0


def test_removed_spans_are_merged(spark):
    """Overlapping, touching, nested and repeated spans become one, so each text is joined with its few maximal runs."""
    rng = random.Random(5)
    spans = [(key, low, low + rng.randint(1, 9)) for key in range(40) for low in (rng.randint(0, 60) for _ in range(rng.randint(1, 12)))]
    spans += spans[:30] + [(99, 0, 5), (99, 5, 9), (99, 10, 12)]
    found = {r.key: [tuple(s) for s in r.spans] for r in substrings.merged_spans(spark.createDataFrame(spans, "key long, low int, high int")).collect()}
    covered = defaultdict(set)
    for key, low, high in spans:
        covered[key] |= set(range(low, high))
    assert found == {key: [(b, next(e for e in itertools.count(b) if e not in at)) for b in sorted(at) if b - 1 not in at] for key, at in covered.items()}
    assert found[99] == [(0, 9), (10, 12)]


def test_strings_beside_long_common_ones_are_no_repeats():
    """Made-up bytes: a few slices share 270 of them and go on differently, the others share nothing."""
    pick = random.Random(3)
    made = lambda n: bytes(pick.choices(b"ab", k=n))
    for _ in range(20):
        common = made(270)
        slices = [made(pick.randint(0, 20)) + common + made(pick.randint(20, 46)) for _ in range(3)] + [made(336) for _ in range(9)]
        count = Counter(s[k:k + 200] for s in slices for k in range(len(s) - 199))
        repeated = [count[s[k:k + 200]] > 1 and k <= len(s) - 200 for s in slices for k in range(len(s))]
        assert substrings.repeated_starts(slices).tolist() == repeated


def test_contamination(docs, texts, nothing, spark):
    cut = lambda i, a, b: " ".join(words(texts[i])[a:b])
    items = [(0, cut(42, 5, 40)), (1, cut(3, 0, 13).upper()), (2, "not there at all " * 5), (3, None), (4, ""), (5, cut(7, 2, 6)), (1, "one"), (11, "a b c")]
    found = by_id(decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    windows = [(str(i), w[k:k + 13]) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 12))]
    for i, text in texts.items():
        w, hit, met = words(text), set(), set()
        for item, x in windows:
            for k in range(len(w) - len(x) + 1):
                if w[k:k + len(x)] == x:
                    hit |= set(range(k, k + len(x)))
                    met.add(item)
        c = found[i]["contamination"]
        assert (c["n_words"], c["n_hit"], c["items"], c["contaminated"]) == (
            len(w), len(hit), sorted(met), bool(hit) and 20 * len(hit) >= len(w)), i
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_contamination(docs, empty).where("contamination.n_hit > 0").count() == 0
    assert decontamination.find_contamination(nothing, empty).count() == 0


def test_altered_benchmark_passages_are_near_matches(spark):
    item = [f"w{k:02}" for k in range(40)]
    changed = ["other" if k % 10 == 5 else w for k, w in enumerate(item)]
    added = [x for k, w in enumerate(item) for x in ([w, "more"] if k % 10 == 5 else [w])]
    dropped = [w for k, w in enumerate(item) if k % 10 != 5]
    apart = [x for w in item for x in [w] + ["far"] * 9]
    texts = [" ".join(t) for t in (changed, added, dropped, item[::-1], apart, item)]
    found = by_id(decontamination.find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                                     spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")))
    assert [found[i]["contamination"]["near_items"] for i in range(6)] == [["7"]] * 3 + [[], [], ["7"]]
    assert [found[i]["contamination"]["n_hit"] for i in range(6)] == [0] * 5 + [40]


def test_near_matches_equal_brute_force(spark, docs, texts):
    """Benchmark items made up from the test's texts, with more and more words changed, added or dropped."""
    pick, items = random.Random(9), []
    for i in range(60):
        w = words(texts[pick.choice([3, 7, 11, 42, 43, 46])])
        start = pick.randint(0, max(0, len(w) - 30))
        item = w[start:start + pick.randint(12, 45)]
        for _ in range(i // 6):
            k = pick.randrange(len(item))
            item[k:k + 1] = pick.choice([[], ["changed"], [item[k], "added"], [pick.choice(w)]])
        items.append((i, " ".join(item)))
    want = defaultdict(set)
    for item, text in items:
        w = text.split()
        for k in range(max(1, len(w) - 12)):
            x = w[k:k + 13]
            passage = len(x) == 13 and (k % 13 == 0 or k == len(w) - 13)
            for doc, t in texts.items():
                t = words(t)
                exact = any(t[s:s + len(x)] == x for s in range(len(t) - len(x) + 1))
                if exact or passage and len({*x} & {*t}) > 5 and any(
                        sum(x[i] in t[max(0, s + i - 3):max(0, s + i + 4)] for i in range(13)) >= 10 for s in range(-13, len(t))):
                    want[doc].add(str(item))
    found = by_id(decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert {i: set(r["contamination"]["near_items"]) for i, r in found.items()} == {i: want[i] for i in texts}
    assert any(set(r["contamination"]["items"]) < set(r["contamination"]["near_items"]) for r in found.values())


def test_mixing_stays_within_one_block(spark, docs, texts, nothing):
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.137), (None, 0.063)], "source string, weight double")
    pattern = mixing.slot_pattern(weights).collect()
    order = {r["slot"]: r for r in pattern}
    assert sorted(order) == list(range(pattern[0]["length"]))
    done = Counter()
    for slot in range(len(order)):
        done[order[slot]["source"]] += 1
        for r in {r["source"]: r for r in pattern}.values():
            assert abs(done[r["source"]] - (slot + 1) * r["share"] / r["length"]) < 1
    found = by_id(mixing.mix_sources(docs, block_bytes=500))
    assert set(found) == set(texts)
    slots = defaultdict(set)
    for r in found.values():
        slots[r["mix"]["slot"]].add((r["mix"]["source"], r["mix"]["block"]))
    assert all(len(s) == 1 for s in slots.values())
    ordered = mixing.in_mixed_order(mixing.mix_sources(docs, block_bytes=500), 500, 2000)
    assert sorted(r["doc_id"] for r in ordered.collect()) == sorted(texts)
    assert mixing.mix_sources(nothing).count() == 0


def test_shards_keep_the_mixed_order(spark, scratch_dir):
    import corpus_pipeline

    rows = [(i, f"text {i} " + "x" * 30_000, "ab"[i % 3 > 0]) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    slot = {i: r["mix"]["slot"] for i, r in by_id(mixing.mix_sources(docs)).items()}
    mixing.in_mixed_order(mixing.mix_sources(docs), file_bytes=5 * mixing.BLOCK_BYTES).write.parquet(f"{scratch_dir}/mixed")
    shards = defaultdict(list)
    for r in corpus_pipeline.deal_into_shards(spark, spark.read.parquet(f"{scratch_dir}/mixed"), "").collect():
        shards[r["shard"]].append((r["slot"], slot[r["doc_id"]]))
    assert len(shards) == 8
    for placed in shards.values():
        placed.sort()
        assert [s for s, _ in placed] == list(range(len(placed)))
        assert [m for _, m in placed] == sorted(m for _, m in placed)


def test_pipeline(spark, small_dir):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, small_dir).collect()
    assert 0 < len(result) == len({r["doc_id"] for r in result})
    assert {r["shard"] for r in result} <= set(range(8))
