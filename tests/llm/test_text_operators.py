"""The training-data operators against brute force, on rows made up for these tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.llm import (decontaminate, fingerprints, line_dedup, near_dedup, packing, quality, repeated_text,
                          token_counts, url_filter, warc)
from ticklake.llm.components import connected_components
from ticklake.llm.encoder import load_tokenizer, read_vocabulary

RNG = random.Random(5)
VOCABULARY = ["river", "Stone", "over,", "the", "bridge", "größer", "日本", "x1", "and", "slowly.", "moss", "green"]


def prose(words):
    return " ".join(RNG.choice(VOCABULARY) + str(RNG.randrange(40)) for _ in range(words))


LONG = prose(3000)
TEXTS = [None, "", " ", "one", LONG, LONG, LONG[:9000] + " changed " + LONG[9000:], "a" * 500, "a" * 500 + "b",
         prose(60) + "\n" + LONG[200:420], "  two   spaces \n\n<|endoftext|> x ", *(prose(80) for _ in range(20))]
ITEMS = [(1, LONG[200:320]), (2, "One"), (3, None), (4, ""), (None, LONG[600:700])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_hit string, score double").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_decontamination(spark, docs, empty):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in ITEMS:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])] |= {str(item)} - {"None"}
    want = {}
    for i, text in enumerate(TEXTS):
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit |= {*range(at, at + size)}
                    found |= windows[tuple(own[at:at + size])]
        want[i] = (len(own), len(hit), sorted(found))
    got = decontaminate.find_contamination(docs, items).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got} == want
    clean = decontaminate.remove_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[1]}
    assert decontaminate.find_contamination(empty, items).count() == 0
    assert decontaminate.remove_contaminated(docs, items.limit(0)).count() == len(TEXTS)


def test_longest_benchmark_match(spark, monkeypatch):
    """A long copy counts in full, and a clean document reads 0 beside it. The texts are made up."""
    item = [f"w{i % 90}x{i // 7}" for i in range(300)]
    rows = [(1, " ".join(["own", "words", *item[20:170], "end"])), (2, " ".join([*item[:5], "clean"])),
            (3, " ".join([*item[:12], "other", *item[200:260], *item[3:50]])), (4, None), (5, " ".join(item * 2))]
    items = spark.createDataFrame([("a", " ".join(item)), ("b", " ".join(item[:230])), ("c", "")], "item_id string, text string")

    def longest(text):
        own = (text or "").split()
        lengths = [next((k for k in range(len(own) - i) if j + k >= len(item) or own[i + k] != item[j + k]), len(own) - i)
                   for i in range(len(own)) for j in range(len(item))]
        return max([n for n in lengths if n >= 10], default=0)

    for block_bytes in (decontaminate.TEST_BLOCK_BYTES, 700):
        monkeypatch.setattr(decontaminate, "TEST_BLOCK_BYTES", block_bytes)
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        got = {r.doc_id: r for r in decontaminate.find_contamination(docs, items).collect()}
        assert {i: r.longest_match for i, r in got.items()} == {i: longest(t) for i, t in rows}
        assert [tuple(s) for s in got[1].stretches] == [(2, 150)] and not got[2].stretches
        assert [tuple(s) for s in got[3].stretches] == [(0, 12), (13, 107)]
        assert [r.doc_id for r in decontaminate.remove_contaminated(docs, items).collect()] == [2, 4]


def test_tokens_and_packing(docs, empty):
    vocabulary = read_vocabulary()
    tokenizer = load_tokenizer(vocabulary)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    for chunk, overlap in ((50_000, 200), (300, 8)):
        got = token_counts.count_tokens(docs, vocabulary, chunk_chars=chunk, overlap_chars=overlap).collect()
        assert {r.doc_id: r.n_tokens for r in got} == {i: len(x) for i, x in want.items()}
    pieces = packing.with_checksum(packing.pack(docs, vocabulary, window=256)).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in pieces:
        own = np.array([*want[r.doc_id], 1], "<u4")
        assert zlib.crc32(own[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        ids[r.doc_id].append((r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    gapless = lambda parts: all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:])) and min(parts)[0] == 0
    assert all(gapless(x) for x in [*ids.values(), *places.values()])
    assert {i: sum(n for _, n in x) for i, x in ids.items()} == {i: len(x) + 1 for i, x in want.items()}
    lengths = [sum(n for _, n in x) for x in places.values()]
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths)  # full, or another power of two
    assert packing.pack(empty, vocabulary).count() == token_counts.count_tokens(empty, vocabulary).count() == 0


@pytest.mark.parametrize("shard_bytes", [1_000_000, 3_000])
def test_repeated_text(docs, empty, shard_bytes):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        own = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = {k for j, s in enumerate(own) if s in seen for k in range(j, j + 50)}
        seen |= {*own}
        want[i] = (len(data), len(gone), bytes(b for j, b in enumerate(data) if j not in gone))
    got = repeated_text.remove_repeated_text(docs, shard_bytes=shard_bytes).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == want
    assert repeated_text.remove_repeated_text(empty).count() == 0


@pytest.mark.parametrize("slice_bytes", [70, 997])
def test_repeated_text_in_small_slices(docs, monkeypatch, slice_bytes):
    rows = lambda: sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in repeated_text.remove_repeated_text(docs).collect())
    whole = rows()
    monkeypatch.setattr(repeated_text, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(repeated_text, "SLICE_PIECES", 3)
    assert rows() == whole


def test_near_duplicates(docs, empty):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in (0, 1, 2, 3, 4, 5, 6)] == [0, 1, 2, 3, 4, 4, 4]
    assert [got[i].n_shingles for i in (0, 1, 2, 3, 7)] == [0, 0, 0, 1, 1]
    assert sum(r.kept for r in got.values()) == len(TEXTS) - 2
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) - 2
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_in_a_crowd(spark):
    """Made-up form letters, all of them a little too different, and one true pair for every ten."""
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    form, rows = words(164), []
    for i in range(400):
        own = words(40)
        rows.append((2 * i, " ".join(form + own)))
        if i % 10 == 0:
            rows.append((2 * i + 1, " ".join(form + own[:14] + words(26))))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    alike = lambda a, b: len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])
    assert {(a, b) for a in sets for b in sets if a < b and alike(a, b)} == {(i, i + 1) for i in range(0, 800, 20)}
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect() if not r.kept} == {i + 1 for i in range(0, 800, 20)}


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 50), (100, 70), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(41)} | {(50, 50), (70, 50), (100, 50)}


def test_repeated_lines(spark, docs, empty):
    line = "a long enough line about nothing in particular, written down for this test only"
    rows = [(1, f"title\n{line}\nown words that nobody else has written before"), (2, f"title\n{line}!"), (3, None), (4, "")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == {rows[0], (2, "title"), rows[2], rows[3]}
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_repeated_lines_in_a_crowd(spark):
    """Made-up notices of one pattern, each too different from the others but for its own near copy."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**7):07}" for _ in range(n)]
    form, rows = words(32), []
    for i in range(600):
        own = words(8)
        rows += [(2 * i, " ".join(form + own)), (2 * i + 1, " ".join(form + own[:7] + words(1)))]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in left.collect() if r.text} == set(range(0, 1200, 2))


def test_repeated_lines_without_spaces(spark):
    """Made-up characters in a row; the second line has one more in front."""
    rng = random.Random(4)
    line = "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(120))
    rows = [(1, line), (2, "新" + line), (3, line[::-1])]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in left.collect()} == {rows[0], (2, ""), rows[2]}


def test_short_repeated_lines(spark):
    rows = [(1, "Report\nAll rights reserved.\n* 1\n\nfirst"), (2, "Report\nAll rights reserved.\n* 1\n\nAll rights reserved!")]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in left.collect()} == {rows[0], (2, "Report\n* 1\n\nAll rights reserved!")}


def test_fingerprints(spark, docs, empty):
    got = {r.doc_id: r for r in fingerprints.edit_sensitivity(docs).collect()}
    assert len(got) == len(TEXTS) and got[4].fingerprint == got[5].fingerprint and got[5].near_next == 1
    a, b = got[6], TEXTS[5]
    half = len(TEXTS[6]) // 2
    edited = TEXTS[6][:len(TEXTS[6]) - half] + b[:half]
    assert a.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    bags = [(i, prose(150)) for i in range(60)]
    halves = [(i + 100, " ".join(t.split()[:75]) + " " + prose(75)) for i, t in bags]
    prints = dict(map(tuple, fingerprints.fingerprint(spark.createDataFrame(bags + halves, "doc_id long, text string")).collect()))
    errors = []
    for (i, s), (j, t) in zip(bags, halves):
        x, y = Counter(s.split()), Counter(t.split())
        same = np.mean([prints[i][k:k + 8] == prints[j][k:k + 8] for k in range(0, len(prints[i]), 8)])
        errors.append(same - (x & y).total() / (x | y).total())
    assert abs(np.mean(errors)) < 0.05
    assert fingerprints.edit_sensitivity(empty).count() == 0


def test_quality(spark, empty):
    bad = lambda: prose(40).upper().replace(" ", "!! ")
    rows = [(i, bad() if i % 3 == 0 else prose(40)) for i in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(300, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = quality.score_documents(docs, model).filter(quality.held_out(F.col("doc_id"))).collect()
    right = [(r.score >= quality.KEEP_SCORE) == (r.doc_id % 3 > 0) for r in scores if r.doc_id < 300]
    assert np.mean(right) > 0.95
    assert quality.score_documents(docs, model).count() == len(rows)
    assert quality.score_documents(docs, quality.train(docs, labels.limit(0))).first().score == 0.5
    assert quality.score_documents(empty, model).count() == 0


def test_quality_learns_from_every_shard(spark):
    """Swapping the labels of any third of the documents changes the model."""
    rows = [(i, prose(20) if i % 3 else prose(20).upper(), int(i % 3 > 0)) for i in range(250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(2).cache()
    given = quality.train(docs, docs, shard_docs=80)
    scores = quality.score_documents(docs, given).join(docs, "doc_id").collect()
    assert np.mean([(r.score >= quality.KEEP_SCORE) == (r.quality == 1) for r in scores]) > 0.95
    for shard in range(3):
        swapped = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(3)) == shard
        labels = docs.withColumn("quality", F.when(swapped, 1 - F.col("quality")).otherwise(F.col("quality")))
        assert not np.allclose(quality.train(docs, labels, shard_docs=80).c, given.c, atol=1e-3)


def test_quality_in_other_scripts():
    """Made-up Chinese: good texts repeat common words, bad ones are random characters."""
    rng = random.Random(6)
    words = ["的", "我们", "河流", "在", "桥上", "慢慢", "是", "城市", "说", "今天", "很", "老师", "学生", "，", "。"]
    good = lambda: "".join(rng.choice(words) for _ in range(300)).encode()
    bad = lambda: "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(500)).encode()
    texts = [good() if i % 2 else bad() for i in range(300)]
    labels = np.arange(300) % 2
    model = quality.fit(*quality.encode(texts[:200]), labels[:200].astype(np.float32))
    assert ((quality.score(model, texts[200:]) > 0.5) == labels[200:]).mean() >= 0.99


def test_passages_are_encoded_alike_in_any_company(monkeypatch):
    texts = [(t or "").encode() for t in TEXTS]
    together, begins = quality.encode(texts)
    monkeypatch.setattr(quality, "PASSAGES_AT_ONCE", 3)
    apart = [quality.encode([t])[0] for t in texts]
    assert np.array_equal(together, np.concatenate(apart))
    assert begins.tolist() == np.cumsum([0, *map(len, apart[:-1])]).tolist()
    assert np.allclose((together[len(apart[0]) + len(apart[1]):, :quality.PAIRS] ** 2).sum(1).max(), 1)


def test_archives(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "x\r\n\r\ny"), (2, None, "x\r\n\r\ny"), (3, "u", None), (4, "v", LONG)],
                                  "page_id long, url string, html string")
    warc.write_captures(pages, f"{tmp_path}/in", least_bytes=1)
    index = warc.normalise(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    for r in index:
        with open(f"{tmp_path}/out/archives/{r.archive}", "rb") as f:
            f.seek(r.offset)
            record = zlib.decompressobj(31).decompress(f.read(r.length))
        assert record.startswith(b"WARC/1.1\r\n") and r.record_id.encode() in record
    got = {r.record_id[-1]: r for r in warc.read_archives(spark, f"{tmp_path}/out/archives").collect()}
    assert got["1"].record_type == "revisit" and got["1"].refers_to[-1] == "2" and got["1"].payload_bytes == 6
    assert got["4"].payload.decode() == LONG and got["3"].payload == b"" and len(index) == 4


def test_dated_list(spark):
    entries = spark.sql("""select * from values ('example.com', 'add', 'ads', timestamp '2026-01-02'),
        ('example.com', 'remove', null, timestamp '2026-01-05'), ('b.example.com/x', 'add', 'spam', timestamp '2026-01-03')
        as t(pattern, action, category, effective_at)""")
    captures = spark.sql("""select * from values (1, 'http://a.Example.com/', timestamp '2026-01-01'),
        (2, 'http://a.example.com:80/', timestamp '2026-01-02'), (3, 'http://example.com', timestamp '2026-01-05'),
        (4, 'https://u@b.example.com/x/y?q', timestamp '2026-01-04'), (5, null, timestamp '2026-01-04'),
        (6, 'http://notexample.com/', timestamp '2026-01-04'), (7, 'http://example.com/', null)
        as t(page_id, url, fetched_at)""")
    got = {r.page_id: r.category for r in url_filter.judge_captures(captures, entries).collect()}
    assert got == {1: None, 2: "ads", 3: None, 4: "spam", 5: None, 6: None, 7: None}
