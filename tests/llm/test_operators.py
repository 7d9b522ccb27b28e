"""Operators on text collections against plain versions on small invented tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from martlet.llm import bpe, fingerprints, mixing, near_duplicates, private_data, quality, repeats, staging, toxicity, warc, web_text
from martlet.llm.components import components
from martlet.llm.suffix_arrays import by_doubling, common_prefixes, suffix_array
from martlet.sources.paths import fresh_folder

# "size", "row", "kept" and "node" clash with names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, kept string, node string"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeilmnorstu", k=pick.randint(2, 9))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Made-up texts: nulls, empty and blank ones, repeated rows and ids, ties, one very long text."""
    long_text = words(1, 30_000)
    texts = [None, "", " \n\t ", "x", words(2, 80), words(2, 80), words(3, 120), words(3, 119) + " end", long_text, "é" * 3_000]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(4, texts[4], "en", "s1"), (6, words(5, 70), None, None), (None, words(6, 90), "fr", None), (None, None, None, None)]
    return [(*r, len(r[1] or ""), "a", "b", "c", "d") for r in rows]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCUMENTS)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_suffix_arrays_match_sorted_suffixes():
    pick = np.random.default_rng(1)
    for _ in range(300):
        text = pick.integers(0, pick.integers(1, 5), pick.integers(1, 60))
        plain = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array(text).tolist() == by_doubling(text).tolist() == plain
        shared = common_prefixes(text, np.array(plain), 7)
        for before, at in zip(plain, plain[1:]):
            a, b = text[before:].tolist(), text[at:].tolist()
            n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[at] == min(n, 7)


def plain_repeats(rows: list[tuple]) -> list[tuple]:
    """Brute force over all strings of 50 bytes."""
    ids = [float("inf") if i is None else i for i, _ in rows]
    data = [(t or "").encode() for _, t in rows]
    first: dict[bytes, float] = {}
    for i, d in zip(ids, data):
        for p in range(len(d) - 49):
            first[d[p : p + 50]] = min(i, first.get(d[p : p + 50], i))
    out = []
    for i, d in zip(ids, data):
        gone = bytearray(len(d))
        for p in range(len(d) - 49):
            if first[d[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((None if i == float("inf") else i, sum(gone), len(re.findall(b"\1+", gone)), kept))
    return out


def test_repeats_match_brute_force(spark):
    pick = random.Random(4)
    shared = [words(i, 14) for i in range(6)]
    texts = []
    for i in range(60):
        part = list(pick.choice(shared))
        if i % 3:
            part[pick.randrange(len(part))] = "#"
        texts.append(words(100 + i, pick.randint(0, 12)) + "".join(part)[pick.randrange(20) :] + words(200 + i, 5))
    texts += ["ab" * 200, "ab" * 150, "a" * 49, "a" * 50, "a" * 90, None, ""]
    rows = [*enumerate(texts), (3, texts[3]), (5, texts[9]), (None, texts[0])]
    pick.shuffle(rows)
    done = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    got = [(r.doc_id, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in done.collect()]
    assert sorted(got, key=repr) == sorted(plain_repeats(rows), key=repr)


def test_repeats_of_an_empty_table(empty):
    assert repeats.without_repeats(empty).collect() == []


def test_archives_round_trip(spark):
    page = "<p>" + words(7, 300)
    rows = [(1, "http://a/1", page), (2, None, page), (3, "http://a/ü\r\nx", None), (4, "http://b/", "short"), (5, "http://b/", "short"), (None, "http://c/", page)]
    listed = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), fresh_folder(spark, "test-archives"))
    got = {r.page_id: r for r in warc.read_archives(listed).collect()}
    assert got[1].record_type == "revisit" and got[1].refers_to == 2 and got[1].payload is None
    for page_id, _, html in rows[1:]:
        data = (html or "").encode()
        r = got[page_id]
        assert (r.record_type, bytes(r.payload), r.payload_bytes) == ("response", data, len(data))
    assert all(r.payload_digest == hashlib.sha1((html or "").encode()).hexdigest() for i, _, html in rows for r in [got[i]])


def test_damaged_archives_are_refused(tmp_path):
    path = str(tmp_path / "a.warc.zst")
    payload = words(8, 50).encode()
    warc.write_archive(path, [warc.record(1, "u", payload, hashlib.sha1(b"other").hexdigest(), None, "2020-01-01T00:00:00Z")])
    with open(path, "rb") as archive:
        assert int.from_bytes(archive.read(4), "little") == warc.DICTIONARY_MAGIC
    with pytest.raises(ValueError):
        list(warc.read_archive(path))


def test_archives_with_a_compressed_dictionary_are_read(tmp_path):
    payload = words(8, 50).encode()
    raw = warc.record(1, "u", payload, hashlib.sha1(payload).hexdigest(), None, "2020-01-01T00:00:00Z")
    _, trained = warc.dictionary_frame([words(i, 40).encode() for i in range(400)])
    packed = zstandard.compress(trained.as_bytes())
    head = struct.pack("<II", warc.DICTIONARY_MAGIC, len(packed)) + packed
    path = tmp_path / "a.warc.zst"
    path.write_bytes(head + zstandard.ZstdCompressor(dict_data=trained).compress(raw))
    assert [r[-1] for r in warc.read_archive(str(path))] == [payload]


def test_targets_share_what_full_sources_leave(spark):
    sizes = [("a", 1000), ("b", 10), ("c", 100), (None, 500), ("z", 0)]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    weights, room = dict(zip(["a", "b", "c", "z", None], [1, 2, 3, 1, 2])), {s: 3.0 * n for s, n in sizes}
    target, left, free = dict.fromkeys(room, 0.0), 1610.0, set(room)
    while left > 1e-9 and free:
        share = left / sum(weights[s] for s in free)
        for s in free:
            target[s] += share * weights[s]
        left = sum(max(0.0, target[s] - room[s]) for s in free)
        target = {s: min(target[s], room[s]) for s in target}
        free = {s for s in free if target[s] < room[s]}
    assert got == pytest.approx(target)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, words(i, 20 + i % 50), "ab"[i % 5 == 0]) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.with_copies(docs).selectExpr("source_size", "target", "size * copies as taken", "copies").collect()
    assert max(r.copies for r in taken) <= 3
    for target in {r.target for r in taken}:
        assert sum(r.taken for r in taken if r.target == target) == pytest.approx(target, rel=0.1)
    assert mixing.mix(docs).count() == mixing.mix(docs).count() == sum(r.copies for r in taken)


def test_encoding_equals_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    own, other = bpe.Codec(bpe.vocabulary()), tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pick = random.Random(2)
    texts = ["", "it's <|endoftext|> 42", "a" * 3_000, "x\x1cy\x85z", "ΑΣ ΟΔΟΣ", "İ ẞ ﬁ"]
    texts += ["".join(pick.choices("aAéß Σσİıŉ'stre’1½²Ⅷ一二\t\n-_$<|>́", k=40)) for _ in range(500)]
    for text in texts:
        ids = other.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == other.decode(ids, skip_special_tokens=False)


def test_fingerprints_keep_shared_runs_and_the_next_document(spark):
    shared = words(9, 30)
    rows = [(1, words(10, 20) + " " + shared), (2, shared + " " + words(11, 20)), (2, "tie"), (None, "last"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.text: set(r.kept) for r in docs.select("text", fingerprints.hashes(fingerprints.selected("text")).alias("kept")).where("text is not null").collect()}
    assert kept[rows[0][1]] & kept[rows[1][1]]
    following = {(r.doc_id, r.text): r.next.text for r in fingerprints.with_next(docs, ["text"]).collect()}
    assert len(following) == 5 and following[(None, "last")] is None and following[(1, rows[0][1])] == "last"
    pairs = [following[(2, rows[1][1])], following[(2, "tie")]]
    assert rows[0][1] in pairs and following[(7, None)] in (rows[1][1], "tie")


def test_fingerprints_keep_passages_at_any_offset_of_a_long_run(spark):
    # Made-up strings of Chinese characters.
    pick = random.Random(15)
    run = lambda n: "".join(chr(pick.randrange(0x4E00, 0x9FA5)) for _ in range(n))
    shared = run(60)
    rows = [(run(i) + shared + run(i % 7),) for i in range(9)]
    kept = [set(r.kept) for r in spark.createDataFrame(rows, "text string").select(fingerprints.hashes(fingerprints.selected("text")).alias("kept")).collect()]
    assert all(a & b for a in kept for b in kept)


def test_winnowing_matches_its_definition(spark):
    text = words(12, 60)
    pieces = re.findall(rf"\S{{1,{fingerprints.PIECE}}}", text)
    docs = spark.createDataFrame([(text, pieces)], "text string, pieces array<string>")
    grams = docs.selectExpr(f"transform(sequence(1, size(pieces) - {fingerprints.GRAM - 1}), i -> hash(slice(pieces, i, {fingerprints.GRAM})) & 2147483647) g")
    grams, expected = grams.first().g, []
    for start in range(len(grams) - fingerprints.WINDOW + 1):
        window = grams[start : start + fingerprints.WINDOW]
        at = start + max(i for i, h in enumerate(window) if h == min(window))
        if at not in expected:
            expected.append(at)
    assert docs.select(fingerprints.positions(fingerprints.selected("text")).alias("p")).first().p == expected


def test_signatures_estimate_weighted_similarity():
    elements = near_duplicates.mixed(np.arange(600, dtype=np.uint64))
    weights = np.tile([1, 2, 5], 200)
    a, b = slice(0, 500), slice(100, 600)
    both = np.r_[elements[a], elements[b]]
    x, y = near_duplicates.dart_signatures(both, np.array([500, 500]), np.r_[weights[a], weights[b]], 4_000)
    assert np.mean(x == y) == pytest.approx(weights[100:500].sum() / weights.sum(), abs=0.04)


def test_near_duplicates_share_a_class(spark):
    base = words(13, 200).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 40, 2)]
    rows = [*enumerate([" ".join(base), *near, " ".join(base)]), (50, words(14, 200)), (51, None), (52, ""), (53, "short one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.classes(docs).collect()}
    assert got == {**dict.fromkeys(range(22), 0), 50: 50, 51: 51, 52: 51, 53: 53}
    assert {r.doc_id for r in near_duplicates.without_near_duplicates(docs).collect()} == {0, 50, 51, 53}


def test_texts_are_compared_a_few_hundred_at_a_time():
    """Results come out in parts, so what is made of a large batch of texts never stands in memory at once."""
    texts = pa.array([f"made up text number {i} with a few more words" for i in range(staging.ROWS_AT_ONCE * 2 + 1)] + [None])
    sizes = [staging.ROWS_AT_ONCE, staging.ROWS_AT_ONCE, 2]
    for function in (near_duplicates.band_keys, near_duplicates.distinct_runs):
        assert [len(part) for part in function.func(iter([texts]))] == sizes
    parts = list(near_duplicates.similarity.func(iter([(texts, texts)])))
    assert [len(part) for part in parts] == sizes
    assert parts[0].to_pylist() == [1.0] * sizes[0] and parts[-1].to_pylist() == [1.0, 0.0]


def test_all_near_duplicates_of_a_large_bucket_are_linked(spark):
    texts = [words(600 + i // 2, 100) + " end" * (i % 2) for i in range(120)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    nodes = docs.selectExpr("md5(cast(text as binary)) as node", "doc_id", "array(1L) as bands", "-1L as copies")
    found = {frozenset(r) for r in near_duplicates.links(docs, nodes).collect()}
    keys = [hashlib.md5(t.encode()).hexdigest() for t in texts]
    assert found == {frozenset(pair) for pair in zip(keys[::2], keys[1::2])}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {*((i, 0) for i in range(1, 41)), (100, 99)}


def test_main_text_of_pages(spark):
    # Made-up pages.
    chrome = '<nav><a href="/">Home</a></nav>{}<div class="cookie-notice">We use cookies</div><footer>&copy; a</footer>'
    article = "<article><header><h1>Title &amp; more</h1></header><p>One <b>two</b>\n three<p>Four<div class=comments><p>Nice!</div></article>"
    plain = "<div><p>Read all of our many offers every single day</p><p>Unique {}</p></div>"
    rows = [(1, "http://a/1", chrome.format(article)), (2, "http://a/2", plain.format("first")), (3, "http://a/3", plain.format("second")), (4, None, None)]
    got = {r.page_id: r.text for r in web_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Title & more\nOne two three\nFour", 2: "Unique first", 3: "Unique second", 4: ""}


def test_hosts_of_any_size_lose_what_few_pages_repeat(spark):
    # Made-up pages; a few of a large host share a passage, and one page is there twice.
    notice = words(500, 12)
    rows = [(i, f"http://a/{i}", f"<p>{words(1000 + i, 9)}</p>" + (f"<p>{words(i, 2)} {notice}</p>" if i % 300 == 0 else "")) for i in range(1500)]
    rows += [(2000 + i, f"http://a/copy{i}", f"<p>{words(501, 30)}</p><footer>{i}</footer>") for i in range(2)]
    got = {r.page_id: r.text for r in web_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: words(1000 + i, 9) for i in range(1500)}, 2000: words(501, 30), 2001: words(501, 30)}


def test_fixed_formats_match_plain_patterns():
    # Made-up values.
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda s: re.sub("[^0-9]", "", s)
    passes = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 14 <= len(digits(s)) <= 19 and private_data.luhn(digits(s)),
        "phone": lambda s: 10 <= len(digits(s)) <= 15,
    }
    pick = random.Random(3)
    parts = ["a.b@c.de", "@", "x@y", ".", "1", "25", "4111 1111 1111 1111", "+1 (555) 010-9999", "256.1.1.1", "10.0.0.7", " ", "-", "é", "+"]
    for _ in range(3_000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 9)))
        plain = [(k, *m.span()) for k, p in kinds.items() for m in re.finditer(p, text) if passes[k](m[0])]
        assert private_data.in_order(private_data.fixed_spans(text)) == private_data.in_order(plain), text


def test_terms_that_give_a_value_away_are_removed(spark):
    # Made-up address and nickname.
    rows = [(i, f"{words(i, 12)} zorblax ann@mail.example {words(50 + i, 12)}") for i in range(6)]
    rows += [(10, "seen with zorblax today"), (11, None), (0, None), *((20 + i, f"{words(i + 80, 9)} bob{i}@mail.example") for i in range(30))]
    done = private_data.generalised(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.text is None for r in done) == 2
    got = {r.doc_id: r.text for r in done if r.text or r.doc_id == 11}
    assert "zorblax" not in got[0] and "<email>" in got[0] and got[10] == "seen with <term> today" and got[11] is None


def test_copies_do_not_hide_terms_that_give_a_value_away(spark):
    # Made-up address and nickname; one text is copied whole, and one passage into many texts.
    near = [f"{words(i, 12)} zorblax ann@mail.example {words(50 + i, 12)}" for i in range(3)]
    texts = [*near, *near[:1] * 150, *(f"{near[1]} {words(300 + i, 9)}" for i in range(150)), "seen with zorblax today"]
    texts += [f"{words(i + 80, 9)} bob{i}@mail.example" for i in range(60)]
    done = private_data.generalised(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert len(done) == len(texts) and not any("zorblax" in r.text for r in done)


def test_texts_go_to_python_once_to_be_redacted(spark):
    # Invented address.
    docs = spark.createDataFrame([(1, "write to ann@mail.example"), (2, None), (3, "")], "doc_id long, text string")
    done = private_data.generalised(docs)
    assert done._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: r.text for r in done.collect()} == {1: "write to <email>", 2: None, 3: ""}


def test_quality_measures_match_their_definitions():
    pick = random.Random(5)
    for _ in range(300):
        own = [pick.randrange(3) for _ in range(pick.randint(0, 25))]
        runs = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        covered = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)}
        assert quality.repeated_words(np.array(own, np.int64)) == len(covered)
    assert quality.repeated_lines("a\n\n \na\nb\na") == 2


def test_long_batches_of_texts_are_taken_in_parts():
    texts = pa.array([None, *map(str, range(2 * staging.ROWS_AT_ONCE))])
    parts = [part.to_pylist() for part in staging.arrow_parts(iter([texts, texts[:0]]))]
    assert max(map(len, parts)) == staging.ROWS_AT_ONCE and sum(parts, []) == texts.to_pylist()


def test_words_are_counted_per_language(spark):
    docs = spark.createDataFrame([("a b a", "en"), ("a", None), (None, "en"), ("a\nc", "en")], "text string, lang string")
    got = {(r.lang, bytes(r.word)): r.n for r in quality.word_counts(docs).collect()}
    assert got == {("en", b"a"): 3, ("en", b"b"): 1, ("en", b"c"): 1, ("", b"a"): 1}


def test_quality_rules_reject_noise_and_keep_prose(spark):
    noise = [" ".join(f"{w.upper()}$$##" for w in words(i, 80).split()) for i in range(5)]
    rows = [(i, words(i + 20, 100), "en") for i in range(120)] + [(500 + i, t, "en") for i, t in enumerate(noise)]
    got = {r["row"].doc_id: r.kept for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert sum(got[i] for i in range(120)) >= 119 and not any(got[500 + i] for i in range(5))


def test_altered_insults_are_recognised(spark):
    # Invented words stand for insults.
    insults = ["grumblot", "snarfwit", "plonkard"]
    rows = [(i, words(i, 60) + (" " + insults[i % 3] if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(docs.where("doc_id < 300"), docs.select("doc_id", "toxic"))
    extra = [(900, "you gr-umb.lot", 1), (901, "you snarfxwit", 1), (902, "", 0), (903, None, 0)]
    tested = docs.where("doc_id >= 300").union(spark.createDataFrame(extra, docs.schema))
    got = tested.select("toxic", toxicity.toxicity(tested, machine).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in got]) > 0.95
