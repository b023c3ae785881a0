"""Corpus operators against plain versions over small texts, odd rows included. All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from arrears.llm import chunks, classlm, decontaminate, fingerprint, language, lines, mixing, neardup, suffixes, wavelet

SCHEMA = "doc_id long, text string, lang string, source string, n_bytes string"
RNG = random.Random(5)


def prose(n, alphabet="abcdefghij"):
    return " ".join("".join(RNG.choices(alphabet, k=RNG.randint(2, 7))) for _ in range(n))


BASE = [prose(120) for _ in range(12)]
PASSAGE = prose(60)
#: Copies, an edited copy, a shared passage, null, empty and blank texts, a null id and a clashing column.
ROWS = [(i, t, "xx", f"s{i % 3}", "old") for i, t in enumerate(BASE)] + [
    (20, BASE[0], "xx", "s0", "old"), (20, BASE[0], "xx", "s0", "old"), (21, BASE[1] + " zz", "xx", None, None),
    (22, prose(40) + " " + PASSAGE, "xx", "s1", None), (23, PASSAGE + " " + prose(50), None, "s1", None),
    (24, None, None, None, None), (25, "", "xx", "s2", None), (26, " \n\n ", "xx", "s2", None),
    (None, "é" * 150 + prose(3), "xx", "s2", None), (27, "ab" * 400, "xx", "s9", None), (28, "!?", "xx", "s9", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def bag(rows):
    return collections.Counter(map(str, rows))


def test_suffix_array_equals_sorting():
    for _ in range(500):
        text = bytes(RNG.choices(b"abc"[:RNG.randint(1, 3)], k=RNG.randint(0, 14)))
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("block", [1000, 2])
def test_repeated_strings(docs, empty, block):
    length, texts = 100, [(r[0], (r[1] or "").encode()) for r in ROWS]
    seen = collections.Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = []
    for doc, text in texts:
        gone = {j for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for j in range(i, i + length)}
        expected.append((doc, len(text), len(gone), bytes(b for i, b in enumerate(text) if i not in gone)))
    got = suffixes.drop_repeated_strings(docs, length, block).select("doc_id", "n_bytes", "n_removed", "_kept").collect()
    assert bag((r[0], r[1], r[2], bytes(r[3])) for r in got) == bag(expected)
    assert suffixes.drop_repeated_strings(empty).count() == 0


def test_passages_and_lines(docs, empty, spark):
    got = {r.doc_id: r for r in chunks.drop_repeats(docs, average=24).collect()}
    assert got[20].text == "" and got[0].n_removed == 0 and got[24].text is None
    assert got[23].n_removed > 100 and got[22].n_removed == 0 and got[5].n_removed == 0
    assert chunks.drop_repeats(empty).count() == lines.drop_repeated_lines(empty).count() == 0
    texts = ["a\nb\nc\nd", "x\nb\nc\ny\n", None, "", "b\n\nc\nb\nc", "a"]
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert kept == {0: texts[0], 1: "x\ny\n", 2: None, 3: "", 4: "", 5: "a"}


def test_similar_documents(docs, empty):
    got = {r.doc_id: r for r in neardup.similar_documents(docs, block=2).collect()}
    assert (got[20].text_class, got[20].class_id, got[20].n_links) == (0, 0, 0)
    assert (got[21].text_class, got[21].class_id, got[21].n_links, got[1].n_links) == (21, 1, 1, 1)
    assert got[24].class_id == 24 and got[25].class_id == 25 and got[22].n_links == 0
    assert neardup.similar_documents(empty).count() == 0


def test_shared_and_missing_ids(spark):
    rows = [(None, BASE[0]), (None, BASE[1]), (None, None), (5, BASE[2]), (5, BASE[3]), (5, BASE[3]), (6, BASE[3] + " new"), (7, BASE[2])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = bag((r.doc_id, r.n_links, r.class_id) for r in neardup.similar_documents(table).collect())
    assert got == bag([(None, 0, None)] * 3 + [(5, 0, 5), (5, 1, 5), (5, 1, 5), (6, 1, 5), (7, 0, 5)])
    assert bag(map(tuple, neardup.one_of_each(table).collect())) == bag(rows[:5])


def test_blocks_count_every_link(spark):
    words = prose(200).split()
    texts = [" ".join(words[:k] + ["new"] + words[k + 1:]) for k in range(0, 200, 5)]
    rows = neardup.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), block=7)
    assert {(r.n_links, r.class_id) for r in rows.collect()} == {(39, 0)}


def test_benchmark_passages(docs, empty, spark):
    words = PASSAGE.split()
    items = spark.createDataFrame([(1, " ".join(words[5:30])), (2, None), (3, " ".join(words[40:44]).upper()), (4, "no such words")],
                                  "item_id long, text string")
    for block in (10_000_000, 2_000):
        got = {r.doc_id: r for r in decontaminate.contamination(docs, items, block=block).collect()}
        assert {k for k, r in got.items() if r.contaminated} == {22, 23}
        assert (got[22].n_hit, got[22].items, got[24].n_words) == (29, ["1", "3"], 0)
    assert decontaminate.contamination(empty, items).count() == 0
    near = {7: np.array([3]), 8: np.array([6])}
    assert decontaminate.phrase_starts(near, [7, 8]).tolist() == [] and len(decontaminate.phrase_starts(near, [7, 8], slop=2)) == 1


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix_sources(docs, block=4).collect()
    assert bag(r.doc_id for r in rows) == bag(r[0] for r in ROWS)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    by = collections.defaultdict(list)
    for r in rows:
        by[r.source_size, r.target].append(r.taken)
    assert sum(t for _, t in by) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(abs(sum(taken) - target) <= 121 for (_, target), taken in by.items())
    assert bag(rows) == bag(mixing.mix_sources(docs, block=4).collect())
    assert mixing.mix_sources(empty).count() == 0


def test_token_files(docs, empty, scratch, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    wavelet.write_tokens(docs, f"{scratch}/t", path, shard_tokens=500)
    tokenizer, at, expected = Tokenizer.from_file(path), 0, []
    for doc, text in sorted(((r[0], r[1] or "") for r in ROWS), key=lambda r: (r[0] is not None, r)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        expected.append((doc, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert bag(map(tuple, wavelet.read_tokens(spark, f"{scratch}/t").collect())) == bag(expected)
    ids = np.array([RNG.choice([5, 9, 9, 40000, 7]) for _ in range(1500)], np.uint32)
    shard = wavelet.WaveletMatrix(wavelet.pack(np.array([1]), np.array([1500]), ids))
    assert shard.tokens().tolist() == ids.tolist() == [shard.access(i) for i in range(1500)]
    assert shard.occurrences(9).tolist() == np.flatnonzero(ids == 9).tolist() and shard.count(6) == 0
    assert shard.count(9, 777) == (ids[:777] == 9).sum()


def test_words_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = wavelet.WordEncoder(path, keep=5)
    for text in ["It's Ünïcode, ÇA-va? 12 ½ İstanbul ΣΑΣ", "<|endoftext|> a<|endoftext|>. été x y", "ß's 'tis _a_ ª"]:
        assert encoder.encode([text], None)[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_fingerprints(docs, empty):
    got = fingerprint.compare_with_edits(docs).collect()
    texts = [t for _, t in sorted(((r[0], r[1] or "") for r in ROWS), key=lambda r: (r[0] is not None, r))]
    edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, texts[1:] + texts[:1])]
    assert bag(r.edited_sha256 for r in got) == bag(hashlib.sha256(e.encode()).hexdigest() for e in edited)
    assert len({r.fingerprint for r in got if r.doc_id in (0, 20)}) == 1
    assert all(r.near_edited > 0.4 > r.near_next for r in got if r.doc_id in range(2, 11))
    a, b = fingerprint.PrefixHashes("xxhello there"), fingerprint.PrefixHashes("hello then")
    assert a.common_extension(2, b, 0) == 9 and fingerprint.compare_with_edits(empty).count() == 0


def test_language(spark, empty):
    rows = [(i, prose(60, "abcde" if i % 2 else "defgh"), "one" if i % 2 else "two") for i in range(40)]
    odd = [(90, None, "one"), (91, "12 !", "two"), (92, "", None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(table.where("doc_id < 20"))
    got = {r.doc_id: r.lang_pred for r in language.detect(table, profiles).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and {got[i] for i in (90, 91, 92)} == {"und"}
    assert language.detect(table, language.learn_profiles(empty)).where("lang_pred = 'und'").count() == 43


def test_class_model(spark, empty):
    sets = ["aa ab ac ad ae".split(), "xa xb xc xd xe".split()]
    rows = [(i, " ".join(RNG.choices(sets[i % 2], k=30))) for i in range(60)] + [(90, None), (91, "new words")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in classlm.score_documents(table, table.where("doc_id < 50")).collect()}
    assert all(got[i].score > got[i].base_score for i in range(50, 60))
    assert (got[90].n_tokens, got[91].n_known, got[0].train_tokens) == (1, 1, 50 * 31)
    assert classlm.score_documents(empty, empty).count() == 0


def test_rare_words_are_classed_by_their_neighbours(spark):
    """Two kinds of words alternate; their endings say nothing, and most words are outside the core."""
    kinds = [[f"{k}{i}same" for i in range(40)] for k in "pq"]
    texts = [" ".join(RNG.choice(kinds[i % 2]) for i in range(60)) for _ in range(80)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for known in (1000, 30):
        model = classlm.learn(table, classes=3, core=21, known=known)
        own = {r.word: r["class"] for r in model.words.collect()}
        found = [{own[classlm.xxhash.xxh3_64_intdigest(w.encode()) - 2**63] for w in kind} for kind in kinds]
        assert len(own) == 81 and not found[0] & found[1]


def test_long_lines_are_runs_by_themselves(spark):
    line, short = prose(51), "a short line"
    texts = [f"one\n{line}\n{short}\ntwo", line, f"three\n  {line[:99]}\nfour\n{short}\nfive", f"six\n{line}\n\nseven", f"{line[:99]}\n"]
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert kept == {0: texts[0], 1: "", 2: texts[2], 3: "six\nseven", 4: texts[4]}


def test_passages_are_cut_whole(spark):
    """Every copy of 96 bytes or more goes, from its first shared byte to its last."""
    shared = [prose(60)[:96 + 5 * i] for i in range(60)] + ["é" * 20 + prose(30), "=" * 300]
    texts = [f"{prose(20, 'klmn')}<{s}>{prose(20, 'klmn')}" for s in shared]
    around = [(prose(20, "opqr") + "[", "]" + prose(20, "opqr")) for _ in shared]
    texts += [a + s + b for s, (a, b) in zip(shared, around)] + [f"({BASE[0][:95]})", f"/{BASE[0][:95]}/"]
    kept = {r.doc_id: r.text for r in chunks.drop_repeats(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    n = len(shared)
    assert [kept[n + i] for i in range(n)] == [a + b for a, b in around]
    assert all(kept[i] == texts[i] for i in [*range(n - 1), 2 * n, 2 * n + 1])


def test_unlabelled_documents_stay(spark):
    texts = ["plain words", "12 !", None, "", "1 é", "語"]
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identified(spark, table, "").collect()) == [0, 4, 5]


def test_borders_take_little_room(spark):
    """Every border moves to be compared, so it takes little more than its digest of 8 bytes, and equal ones meet."""
    rng = random.Random(3)
    docs = [(k, k, "".join(rng.choices("abcdefgh ", k=4000))) for k in range(60)] + [(60, 60, "x" * 50)]
    docs.append((61, 61, docs[7][2][:500]))
    packs = chunks.packed_borders(spark.createDataFrame(docs, "id long, row long, text string").coalesce(1), 31, 65, 3).toPandas()
    size = sum(packs[c].str.len().sum() for c in ("digest", "id", "row", "at"))
    assert packs["n"].sum() > 10_000 and size < 12 * packs["n"].sum()
    found = pd.concat([chunks.later_copies(own) for _, own in packs.groupby("bucket")])
    assert len(found) > 10 and set(zip(found["row"], found["source"], found["distance"])) == {(61, 7, 0)}
