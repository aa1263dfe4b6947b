"""Training-data operators against brute-force versions on small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwire.llm import chat, fingerprints, mixing, near_duplicates, packing, quality_classifier, quality_rules, repeated_lines, repeated_passages, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, target string"


def words(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join("w" + str(i) for i in rng.integers(0, 5000, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: nulls, empty and long texts, copies, near copies, a repeated row, a clashing column."""
    base = words(120, 1)
    texts = [
        None, "", " \t\n", "one", "One two", base, base, base.replace(" ", "\n", 1), base + " end",
        f"{words(30, 2)}\n{words(60, 3)}", f"{words(30, 2)}\n{words(61, 4)}", words(6000, 5), "é<b>\\ İ " * 40,
        *(words(80, i) for i in range(10, 30)),
    ]
    rows = [(i, t, [None, "en"][i % 2], [None, "a", "b"][i % 3], None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets(spark, odd, empty):
    r = mixing.source_mix_report(odd).toPandas()
    assert len(r) == odd.count() and (r["taken"] <= 3 * r["size"]).all()
    for _, g in r.groupby("source", dropna=False):
        assert abs(g["taken"].sum() - g["target"].iloc[0]) <= g["size"].max()
    assert r.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(r["size"].sum())
    mixed = mixing.mix_sources(odd)
    assert mixed.columns == odd.columns and mixed.count() == r["times"].sum()
    assert mixing.source_mix_report(empty).count() == 0 and mixing.mix_sources(empty).count() == 0


def test_targets_stop_at_the_most_epochs(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 890, 1.0)], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert got == {"a": 30.0, "b": 300.0, "c": 670.0}


def test_equal_sources_share_the_whole_mix(spark):
    sources = spark.createDataFrame([(s, 100, w) for s, w in zip("abcd", (5.0, 2.0, 1.0, 5.0))], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert got == pytest.approx({s: 400 * w / 13 for s, w in zip("abcd", (5, 2, 1, 5))})


def test_near_duplicate_groups(odd, empty):
    r = near_duplicates.near_duplicate_groups(odd).toPandas()
    fps = {i: near_duplicates.text_fingerprint(t) for i, t in odd.select("doc_id", "text").collect()}
    group = {i: i for i in fps}
    for a, b in combinations(sorted(fps), 2):
        if ((fps[a] ^ fps[b]) & (2**64 - 1)).bit_count() <= 3:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    assert dict(zip(r["doc_id"], r["component_id"])) == group
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns and sorted(x["doc_id"] for x in kept.collect()) == sorted(set(group.values()))
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_masks_cover_every_pair_within_the_radius():
    for level in range(near_duplicates.LEVELS):
        masks = near_duplicates.covering_masks(3, level)
        for bits in combinations(range(0, 64, 5), 3):
            assert any(not m & sum(1 << b for b in bits) for m in masks)
    assert near_duplicates.largest_bucket() <= 2 * near_duplicates.BUCKET


def test_dense_bucket_is_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", 8)
    fps = [sum(1 << int(b) for b in np.flatnonzero(np.array(list(f"{i:09b}")) == "1")) for i in range(512)]
    links = near_duplicates.near_links(spark.createDataFrame([(f,) for f in fps], "fp long"))
    roots = near_duplicates.connected_components(links).toPandas()
    assert len(roots) == 512 and set(roots["root"]) == {0}


def test_repeated_lines_match_brute_force(odd, empty):
    lines = []
    for i, t in sorted(set(odd.select("doc_id", "text").collect())):
        for k, line in enumerate((t or "").split("\n")):
            w = re.findall(r"[^\x20\x09-\x0D]+", line.lower())
            if w:
                lines.append((i, k, set(zip(*(w[j:] for j in range(5)))) or {tuple(w)}))
    expect = {(i, k) for n, (i, k, s) in enumerate(lines) if any(len(s & o) >= 0.8 * len(s | o) for *_, o in lines[:n])}
    r = repeated_lines.without_repeated_lines(odd).toPandas()
    assert {(d, int(k)) for d, ks in zip(r["doc_id"], r["removed"]) for k in ks} == expect and expect
    assert len(r) == odd.count() and r["text"].isna().sum() == 1
    assert repeated_lines.without_repeated_lines(empty).count() == 0


def test_repeated_short_lines_are_removed(spark):
    texts = ["All rights reserved.\n\nHome", "all  Rights reserved.\n\nrights all reserved.", "Home\nHome page\nAll rights"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "\nrights all reserved.", 2: "Home page\nAll rights"}


def test_packing_is_gapless_and_keeps_all_ids(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer, capacity = Tokenizer.from_file(path), 512
    r = packing.pack_documents(odd, path, capacity).toPandas().sort_values(["sequence_id", "offset"])
    groups = r.groupby("sequence_id")["length"]
    assert (groups.cumsum() - r["length"] == r["offset"]).all() and groups.sum().max() <= capacity
    expect = Counter()
    for i, t in odd.select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        expect.update((i, p, zlib.crc32(ids[a : a + capacity].tobytes())) for p, a in enumerate(range(0, len(ids), capacity)))
    assert Counter(zip(r["doc_id"], r["piece"], r["ids_crc32"])) == expect
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_plan_pairs_large_items():
    plan = packing.plan_packing({70: 3, 30: 2, 40: 4, 10: 1}, 100)
    used = Counter()
    for length, first, base, each, offset in plan.tolist():
        n = {70: 3, 30: 2, 40: 4, 10: 1}[length] - first
        later = [f for l, f, *_ in plan.tolist() if l == length and f > first]
        for k in range(min([n, *(f - first for f in later)])):
            used[base + k // each] += length
    assert max(used.values()) <= 100 and sum(used.values()) == 440 and len(used) == 5


def test_shards_hold_equal_bytes_and_whole_groups(spark, empty):
    docs = spark.createDataFrame([(i, "same" if i % 9 == 0 else words(20 + i % 30, i), None, f"s{i % 4}", None, None) for i in range(800)], SCHEMA)
    r = sharding.shard_documents(docs, shards=5).toPandas()
    total = r.groupby("shard")["size"].sum()
    assert len(total) == 5 and total.max() < 1.1 * total.min() and r.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in r.groupby("shard")["slot"])
    assert sharding.shard_documents(empty, shards=5).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns with the template's own marks, nulls, a repeated row and neighbours of one role.
    rows = [(1, 2, "assistant", "b<part>\\l"), (1, 1, "user", "</turn>\n<turn>"), (1, 3, "assistant", None), (1, 3, "assistant", None), (2, 1, None, "x"), (3, None, "assistant", "\\")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    expect = {1: [rows[1], rows[0], rows[2], rows[3]], 2: [rows[4]], 3: [rows[5]]}
    for conv, parts in expect.items():
        read = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in parts)
        learned = "".join(t or "" for _, _, r, t in parts if r == "assistant")
        assert got[conv]["n_turns"] == len(parts) and got[conv]["turns_sha256"] == hashlib.sha256(read.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_repeated_passages_match_brute_force(odd, empty, monkeypatch):
    texts = [(i, (t or "").encode()) for i, t in odd.select("doc_id", "text").collect()]
    seen = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    expect = {}
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        rest = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])
        expect[i] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(rest).hexdigest())
    r = repeated_passages.passage_report(odd).collect()
    assert len(r) == len(texts) and {x["doc_id"]: tuple(x)[1:] for x in r} == expect
    assert repeated_passages.passage_report(empty).count() == 0


def labelled_documents(spark, n=600):
    """Made-up documents: every fifth is all capitals, every seventh holds an insult."""
    rows, labels = [], []
    for i in range(n):
        text = words(60 + i % 40, i)
        rude = i % 7 == 0
        text = text.upper() if i % 5 == 0 else text + " blockhead" * rude
        rows.append((i, text, "en", f"s{i % 3}", None, None))
        labels.append((i, int(i % 5 > 0), int(rude)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifier_on_held_out_documents(spark, odd, empty):
    docs, labels = labelled_documents(spark, 2000)
    known = labels.filter("doc_id < 1600")
    r = quality_classifier.classify(docs, known).join(labels, "doc_id").filter("doc_id >= 1600").toPandas()
    right = r["kept"] == ((r["quality"] == 1) & (r["toxic"] == 0))
    assert right.mean() > 0.95
    assert quality_classifier.classify(odd, labels).count() == odd.count()
    assert quality_classifier.classify(odd, labels.limit(0)).filter("kept").count() == odd.count()
    assert quality_classifier.classify(empty, labels).count() == 0


def test_rules_on_held_out_documents(spark, odd, empty):
    docs, labels = labelled_documents(spark, 2000)
    trees = quality_rules.fit_on_labels(docs, labels.filter("doc_id < 1600"))
    r = quality_rules.apply_rules(docs.filter("doc_id >= 1600"), trees).join(labels, "doc_id").toPandas()
    assert (r["kept"] == (r["quality"] == 1)).mean() > 0.95
    assert quality_rules.apply_rules(odd, trees).count() == odd.count()
    assert quality_rules.apply_rules(empty, trees).count() == 0


def test_tree_scores_respect_directions():
    rng = np.random.default_rng(0)
    x = rng.random((2000, len(quality_rules.DIRECTIONS)))
    trees = quality_rules.fit_trees(x, (x[:, 2] + rng.normal(0, 0.3, 2000) < 0.5).astype(float))
    for feature in np.flatnonzero(quality_rules.DIRECTIONS):
        rows = np.repeat(x[:50], 20, axis=0)
        rows[:, feature] = np.tile(np.linspace(0, 1, 20), 50)
        assert (np.diff(trees.score(rows).reshape(50, 20), axis=1) <= 1e-9).all()


def test_fingerprints_recover_all_differences(spark, odd, empty):
    rows = sorted(((i, t or "") for i, t in odd.select("doc_id", "text").collect()), reverse=True)
    edits = [t[: len(t) - len(t) // 3] + after[: len(t) // 3] for (_, t), (_, after) in zip(rows, rows[1:] + rows[:1])]
    texts = spark.createDataFrame([(t,) for t in {*edits, *(t for _, t in rows)}], "text string")
    cuts = dict(texts.select("text", fingerprints.paragraphs(texts["text"])).collect())
    for text, parts in cuts.items():
        sentences = re.split(r"(?<=[.!?\n])(?![.!?\n]|\Z)", text)
        assert "".join(parts) == text and max(map(len, parts)) <= 900
        assert set(parts) >= {s for s in sentences if len(s) <= 300} and len(parts) >= len(sentences)
    like = lambda a, b: 1 - len(set(cuts[a]) ^ set(cuts[b])) / (len(set(cuts[a])) + len(set(cuts[b])))
    expect = []
    for (i, text), (_, after), edited in zip(rows, rows[1:] + rows[:1], edits):
        expect.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), pytest.approx(like(text, edited)), pytest.approx(like(text, after))))
    got = sorted(fingerprints.fingerprint_report(odd).collect(), key=lambda r: -r["doc_id"])
    assert sorted([(r[0], r[1], r[2], r[5], r[6]) for r in got], key=lambda r: r[:3]) == sorted(expect, key=lambda r: r[:3])
    assert len({r["fingerprint"] for r in got if r["doc_id"] in (5, 6)}) == 1
    assert fingerprints.fingerprint_report(empty).count() == 0


def test_texts_without_sentence_ends_keep_their_likeness(spark):
    # Made-up texts: sentences without spaces, one word over and over, long lines with and without spaces.
    han = "".join(chr(0x4E00 + int(i)) for i in np.random.default_rng(1).integers(0, 3000, 6000))
    texts = ["。".join(han[i : i + 20] for i in range(0, 6000, 20)), "again " * 5000, words(3000, 1), han]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    near = {r["doc_id"]: r["near_edited"] for r in fingerprints.fingerprint_report(docs).collect()}
    assert near[0] > 0.5 and near[1] > 0 and near[2] > 0.5 and near[3] > 0.5
    inserted = spark.createDataFrame([(t, "x " + t) for t in texts[2:]], "a string, b string")
    for a, b in inserted.select(fingerprints.paragraphs(inserted["a"]), fingerprints.paragraphs(inserted["b"])).collect():
        assert len(set(a) & set(b)) > 0.5 * len(a)


def test_stored_fingerprints_give_the_paragraphs_that_differ(spark):
    old = "".join(f"Sentence {i}. " for i in range(50))
    texts = [(0, old, old.replace("Sentence 7.", "Changed.")), (1, old, old), (2, old, ""), (3, old, old + "One more.")]
    docs = spark.createDataFrame(texts, "pair long, ours string, theirs string")
    cuts = docs.select("pair", *(fingerprints.paragraphs(docs[c]).alias(c) for c in ("ours", "theirs")))
    digest = {p: d for p, d in cuts.select(F.explode(F.array_union("ours", "theirs")).alias("p")).select("p", F.xxhash64("p")).collect()}
    only = {r["pair"]: [{digest[p] for p in set(a) - set(b)} for a, b in ((r["ours"], r["theirs"]), (r["theirs"], r["ours"]))] for r in cuts.collect()}
    for cells, complete in ((2, {0, 3}), (64, {0, 2, 3})):
        marks = docs.select("pair", *(fingerprints.fingerprint(fingerprints.paragraph_digests(docs[c]), cells).alias(c) for c in ("ours", "theirs")))
        got = {r["pair"]: r for r in fingerprints.fingerprint_differences(marks, cells).collect()}
        assert set(got) == {0, 2, 3} and {k for k, r in got.items() if not r["hidden"]} == complete
        assert all([set(got[k]["only_ours"]), set(got[k]["only_theirs"])] == only[k] for k in complete)


def test_ids_far_apart_are_dealt_evenly(spark):
    ids = [*range(1000), 1 << 60, -(1 << 62), None]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    following = fingerprints.with_next(docs, ["text"])
    order = [str(i) for i in sorted(ids[:-1], reverse=True)] + ["None"]
    assert {r["text"]: r["next_text"] for r in following.collect()} == dict(zip(order, order[1:] + order[:1]))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        sizes = following.select(F.spark_partition_id().alias("task")).toPandas()["task"].value_counts()
    finally:
        spark.conf.set(coalesce, before)
    assert len(sizes) > 1 and sizes.max() < 600


def test_hidden_digests_are_found_by_larger_sketches(spark):
    pairs = [(i, list(range(i * 7 + 1)), list(range(i * 3, i * 9 + 2))) for i in range(60)]
    frame = spark.createDataFrame(pairs, "pair long, ours array<long>, theirs array<long>")
    got = dict(fingerprints.all_differences(frame).collect())
    assert got == {i: len(set(a) ^ set(b)) for i, a, b in pairs if a != b}


def test_lines_of_shared_passages_match_brute_force(spark):
    """Made-up lines: many near copies of one line, and one passage within lines that differ otherwise."""
    rng = np.random.default_rng(9)
    base, passage, texts = words(200, 40).split(), words(25, 41), []
    for i in range(60):
        changed = list(base)
        changed[rng.integers(200)] = f"x{i}"
        changed[rng.integers(200)] = f"y{i % 7}"
        texts.append(f"{' '.join(changed)}\n{words(rng.integers(2, 40), 100 + i)} {passage}\n\n{words(3, i % 5)}")
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (3, texts[3])], "doc_id long, text string")
    lines = []
    for i, text in enumerate(texts):
        for k, line in enumerate(text.split("\n")):
            if w := line.split():
                lines.append((i, k, set(zip(*(w[j:] for j in range(5)))) or {tuple(w)}))
    expect = {(i, k) for n, (i, k, s) in enumerate(lines) if any(len(s & o) >= 0.8 * len(s | o) for *_, o in lines[:n])}
    got = repeated_lines.repeated_lines(docs).collect()
    assert {tuple(r) for r in got} == expect and len(got) == len(expect) and 70 < len(expect) < 120
    assert repeated_lines.without_repeated_lines(docs).count() == len(texts) + 2


def test_chunks_of_texts_do_not_change_tokens(monkeypatch):
    from shopwire.llm import line_tokens

    texts = [t.encode() for t in ("a b c d e f\n\n b  a\t", "", "\n", "b a", words(500, 1), "é b c d e")]
    whole = line_tokens.line_tokens(texts, 5)
    found = [(int(t), int(n)) for t, n in zip(whole[0], whole[1])]
    assert found == [(0, 0), (0, 2), (3, 0), (4, 0), (5, 0)]
    ends = [*whole[2][1:], len(whole[3])]
    sets = [set(whole[3][a:b].tolist()) for a, b in zip(whole[2], ends)]
    assert [len(s) for s in sets] == [2, 1, 1, 496, 1] and sets[1] == sets[2]
    monkeypatch.setattr(line_tokens, "CHUNK_BYTES", 5)
    assert [b - a for a, b in line_tokens.chunks(texts)] == [1, 2, 1, 1, 1]
    alone = [line_tokens.line_tokens([t], 5) for t in texts]
    assert [set(x[3].tolist()) for x in (alone[4], alone[5])] == sets[3:]
