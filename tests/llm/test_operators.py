"""Corpus operators on small made-up rows, against plain Python."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fieldvisits.llm import counts, exact_dedup, mixing, packing, passages, pii, quality, secret_scan, tables, top_k, toxicity

SCHEMA = "lang string, doc_id long, text string, source string, score string, row long"


def documents(spark, rows):
    """Rows (doc_id, text, source) with extra columns whose names the operators use as well."""
    return spark.createDataFrame([("en", i, t, s, "x", 1) for i, t, s in rows], SCHEMA).repartition(4)


def odd_texts():
    return [None, "", " \n", "x", "Ünï çödé", "same text", "SAME text", "same text", "w " * 3000, "a" * 20_000]


def test_exact_copies(spark):
    rows = [(i, t, None) for i, t in enumerate([*odd_texts(), *["Hot copy"] * 2100, *map(str, range(900))])]
    for largest in (False, True):
        groups = defaultdict(list)
        for i, t, _ in rows:
            groups[re.sub("[A-Z]", lambda m: m[0].lower(), t or "")].append(i)
        pick = max if largest else min
        want = sorted((i, pick(g), len(g), i == pick(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
        got = exact_dedup.mark_copies(documents(spark, rows), keep_largest=largest)
        assert sorted(map(tuple, got.collect())) == want
    kept = exact_dedup.mark_copies(documents(spark, [(None, "a", "s")] * 3 + [(1, "a", "s")] * 2), with_row=True).where("kept")
    assert [r["row"]["doc_id"] for r in kept.collect()] == [1]
    assert exact_dedup.mark_copies(documents(spark, [])).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["a", "a", "a", "b", "é", None])) for i in range(600)] + [(1, None, "only null")]
    got = mixing.mix_sources(documents(spark, rows)).collect()
    again = mixing.mix_sources(documents(spark, rows)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    taken, total = Counter(), sum(r["size"] for r in got)
    for r in got:
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    targets = {r["source"]: r["target"] for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_mix_shares_by_weight(spark):
    for sizes in ([50, 10, 300, 40, 5], [1, 1, 1], [900, 3, 2, 1, 0, 70, 8], [10]):
        names = [*"abcdefg"[: len(sizes) - 1], None]
        got = mixing.mix_sources(documents(spark, [(i, "w " * n, s) for i, (n, s) in enumerate(zip(sizes, names))]))
        want, left = {}, dict(zip(range(len(sizes)), [5, 2, 1] * 3))
        while left:  # fill sources up to twice their size until all others fit
            share = (1.5 * sum(sizes) - sum(want.values())) / sum(left.values())
            full = [i for i, weight in left.items() if share * weight > 2 * sizes[i]]
            want |= {i: 2 * sizes[i] if full else share * left[i] for i in full or left}
            left = {i: weight for i, weight in left.items() if i not in want}
        assert {r["doc_id"]: r["target"] for r in got.collect()} == pytest.approx(want)


def test_secrets_with_a_ledger(spark, scratch):
    # made-up credentials
    texts = ['é password = "abcdefghijkl" x', "token: short", "AKIA" + "A1" * 8, "0123456789abcdef0 and 0123456789abcde", None, ""]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts + texts[:1])])
    ledger = secret_scan.scan_new_blobs(docs)
    found = {r["doc_id"]: [tuple(f) for f in r["findings"]] for r in secret_scan.document_findings(docs, ledger).collect()}
    assert found == {0: [("assign", 2, 26)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 0, 17)], 4: [], 5: [], 6: [("assign", 2, 26)]}
    assert secret_scan.scan_new_blobs(docs, ledger).count() == 0
    folder = f"{scratch}/ledger"
    for _ in range(2):
        stored = secret_scan.update_ledger(docs, folder)
        assert sorted(map(str, stored.collect())) == sorted(map(str, ledger.collect()))
    newer = [rule._replace(version=2) if rule.kind == "hex" else rule for rule in secret_scan.RULES]
    assert {r["kind"] for r in secret_scan.scan_new_blobs(docs, ledger, newer).collect()} == {"hex"}


def test_personal_data(spark):
    # made-up addresses and numbers
    text = "é mail a.b@c.example.org, card 4111 1111 1111 1111, 4111 1111 1111 1112, 10.0.0.255 256.1.1.1 +1 (555) 010-9999 GB82 WEST 1234 5698 7654 32"
    got = {r["doc_id"]: r["findings"] for r in pii.find_personal_data(documents(spark, [(1, text, None), (2, None, None), (3, "", None)])).collect()}
    assert [(f["kind"], text[f["start"] : f["end"]]) for f in got[1]] == [
        ("email", "a.b@c.example.org"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert got[1][0]["score"] > pii.SURE["email"] and got[2] == got[3] == []


def test_accounts_end_where_their_country_has_it():
    # made-up texts around well-known sample accounts
    german, british = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    text = f"{german} BIC COBADEFFXXX, {british} 2024 {german} {british} AB12 {german} EUR 500, DE89 3704 0044 0532 0130 01 BIC"
    assert [text[a:b] for a, k, b in pii.find_spans(text) if pii.KINDS[k] == "iban"] == [german, british, german, british, german]


def test_packing_is_a_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(5)
    words = ["The", "don't", "end...", "ÉTÉ,", "a.b", "İx.", "x" * 50, "<|endoftext|>", "12,", "naïve.", "\t", "ΑΣ.", "<|ENDOFTEXT|>", "x<|EndOfText|>.", "İ.", "İ,", "e\u0301.", "a\u00a0b", "\u0301x", "I'LL.", "\x1c", "a\x0bB"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 30, 700, 4000]))) for _ in range(60)] + odd_texts()
    rows = packing.pack_documents(documents(spark, [(i, t, None) for i, t in enumerate(texts)]), path).collect()
    model = Tokenizer.from_file(path)
    read, filled = defaultdict(bytes), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert len(read[r["doc_id"]]) == 4 * r["start"] and len(r["ids"]) == 4 * r["length"]
        read[r["doc_id"]] += bytes(r["ids"])
    for i, t in enumerate(texts):
        assert np.frombuffer(read[i], "<u4").tolist() == [*model.encode(t or "", add_special_tokens=False).ids, 1]
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled[r["sequence_id"]] == r["offset"]
        filled[r["sequence_id"]] += r["length"]
    tier = {r["sequence_id"]: r["tier"] for r in rows}
    assert sum(filled[s] != tier[s] for s in tier) <= 4  # one per task


def test_packing_takes_null_ids_beside_equal_lengths(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, "same words", "same words", "w " * 700, "w " * 700]
    rows = [(i, t, None) for t in texts for i in (None, 1, None, 2)]
    got = packing.pack_documents(documents(spark, rows).coalesce(1), path).collect()
    assert Counter(r["doc_id"] for r in got if r["start"] == 0) == {None: 12, 1: 6, 2: 6}
    assert sum(r["length"] for r in got) == sum(r["doc_tokens"] for r in got if r["start"] == 0)


def test_toxicity_learns_disguised_terms(spark):
    rng = random.Random(9)
    plain = lambda: " ".join("".join(rng.choices("abdeghmnu", k=5)) for _ in range(30))
    texts = [(i, plain() + (" what a clown " if i % 4 == 0 else " ") + plain(), None) for i in range(400)]  # made-up insults
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, texts), labels)
    tests = ["such a clown", "such a c1оwn", "a clown fish", "clownish", None, ""]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(documents(spark, [(i, t, None) for i, t in enumerate(tests)]), model).collect()}
    assert min(scores[0], scores[1]) > 0.5 > max(scores[i] for i in (2, 3, 4, 5))
    empty = toxicity.fit(documents(spark, texts), labels.where("toxic = 0"))
    assert not empty.weights


def test_quality_keeps_good_text(spark):
    rng = random.Random(11)
    good = lambda: " ".join("".join(rng.choices("abdeghmnu", k=5)) for _ in range(40))
    rows = [(i, good() if i % 5 else good().upper().replace(" ", "!! "), None) for i in range(500)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 500, 3)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.resample(documents(spark, rows), labels).collect()}
    assert sum((i in kept) == (i % 5 > 0) for i in range(500)) >= 495
    assert quality.resample(documents(spark, rows), labels.where("quality > 1")).count() == 500
    mixed = documents(spark, [(i, good() + " A!" * (i % 40), None) for i in range(300)])
    draws = [{r["doc_id"] for r in quality.resample(mixed.repartition(n), labels).collect()} for n in (1, 3, 8)]
    assert draws[0] == draws[1] == draws[2] and 0 < len(draws[0]) < 300
    keys = spark.createDataFrame([(float(x),) for x in [5, 1, 1, 1, -1e6, 3]], "key double")
    assert [quality.kth_largest(keys, k) for k in (1, 2, 3, 5)] == [5, 3, 1, 1]


def test_shared_passages(spark):
    rng = random.Random(13)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    long, short = text(70), text(30)
    rows = [(i, f"{text(80)} {long if i % 2 else short} {text(rng.randint(0, 200))}", None) for i in range(20)] + [(50, None, None), (51, "", None)]
    got = passages.shared_passages(documents(spark, rows)).collect()
    assert {r["doc_id"] for r in got} | {r["other_doc_id"] for r in got} == set(range(1, 20, 2))
    words = dict((i, (t or "").split()) for i, t, _ in rows)
    assert any(words[r["doc_id"]][r["start_word"] : r["end_word"]] == words[r["other_doc_id"]][r["other_start_word"] : r["other_end_word"]] for r in got)


def paired(spark, texts, **options):
    rows = passages.shared_passages(documents(spark, [(i, t, None) for i, t in enumerate(texts)]), **options).collect()
    return {(r["doc_id"], r["other_doc_id"]) for r in rows}


def test_passages_meet_beyond_the_first_document(spark):
    rng = random.Random(19)
    text = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    for _ in range(8):
        shared = text(50)
        parts = [text(40) + shared[i : i + 30] + text(40) for i in range(0, 21, 4)]
        texts = [" ".join(x) for x in [*parts, text(60) + shared + text(60), text(9) + shared + text(80)]]
        assert paired(spark, texts) == {(7, 6)}


def test_every_passage_of_just_enough_words_is_found(spark):
    rng = random.Random(23)
    text = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    texts = []
    for k in range(400):
        shared, at, lead = text(50 + (k % 4 == 1)), rng.randint(3, 46), rng.randint(0, 90)
        dropped, added = [(0, 0), (1, 0), (1, 1), (0, 1)][k % 4]  # words
        edited = shared[:at] + text(added) + shared[at + dropped :]
        texts += [" ".join(text(lead) + x + text(60)) for x in (shared, edited)]
    assert paired(spark, texts) == {(i + 1, i) for i in range(0, 800, 2)}


def test_passages_equal_those_of_all_pairs(spark):
    rng = random.Random(29)
    text = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    texts = []
    for _ in range(7):  # made-up texts: a passage with none to four edits, and a text that shares only half of it
        shared = text(56)
        for edits in range(4):
            words = list(shared)
            for at in rng.sample(range(56), edits):
                words[at] = text(1)[0]
            texts.append(text(rng.randint(0, 12)) + words + text(rng.randint(0, 12)))
        texts.append(text(20) + shared[:28] + text(20))
    rng.shuffle(texts)

    def stretches(words):
        parts = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        return [set(parts[i : i + 46]) for i in range(len(parts) - 45)]

    alike = lambda x, y: any(len(a & b) >= 0.8 * len(a | b) for a in x for b in y)
    found = [stretches(words) for words in texts]
    common = lambda i, j: len(set(texts[i]) & set(texts[j])) >= 40
    want = {i for i in range(len(texts)) if any(common(i, j) and alike(found[i], found[j]) for j in range(i))}
    pairs = paired(spark, [" ".join(words) for words in texts])
    assert {i for i, _ in pairs} == want and all(alike(found[i], found[j]) for i, j in pairs)


def test_passages_with_parts_in_another_order_are_found(spark):
    rng = random.Random(31)
    text = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    texts = []
    for k in range(24):  # made-up texts: parts between repeats of one phrase, turned around in every second text
        phrase, parts = text(2 + k % 3), [text(6) for _ in range(7)]
        for order in (parts, [parts[0], *parts[-2:0:-1], parts[-1]]):
            texts.append(" ".join(text(20) + [w for part in order for w in [*phrase, *part]] + phrase + text(20)))
    sets = [{tuple(x[i : i + 5]) for i in range(len(x) - 4)} for x in (t.split()[20:-20] for t in texts)]
    reordered = {(i + 1, i) for i in range(0, len(texts), 2) if sets[i] == sets[i + 1]}
    assert len(reordered) == 8 and paired(spark, texts) >= reordered


def test_passages_connect_all_that_are_similar(spark):
    rng = random.Random(37)
    text = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    texts = []
    for _ in range(10):  # the third text is like both others, which are not like each other
        shared = text(50)
        edited = [[*shared[:at], *text(1), *shared[at + 1 :]] for at in (4, 45)]
        texts += [" ".join(text(30) + x + text(30)) for x in (*edited, shared)]
    assert paired(spark, texts) == {(i + 2, i + k) for i in range(0, 30, 3) for k in (0, 1)}


def test_compact_windows_cover_every_run():
    values = np.random.default_rng(1).permutation(200)
    windows = passages.compact_windows(values, 20)
    for low in range(180):
        at = low + int(values[low : low + 20].argmin())
        assert sum(a <= low and low + 19 <= b and c == at for a, c, b in windows) == 1


def test_compact_windows_of_repeated_values():
    values = np.tile(np.random.default_rng(2).permutation(7), 700)
    windows = {(a, c, b) for a, c, b in passages.compact_windows(values, 20)}
    for low in range(0, len(values) - 50, 11):
        at = low + int(values[low : low + 50].argmin())
        assert sum(a <= low and low + 49 <= b and c == at for a, c, b in windows) == 1
    assert len(passages.compact_windows(np.zeros(200_000), 20)) == 199_981


def test_runs_of_one_key_stay_whole(monkeypatch):
    monkeypatch.setattr(tables, "BINARY_BYTES", 100)
    keys = [1] * 3 + [2] * 40 + [3]
    rows = pa.RecordBatch.from_pydict({"key": keys, "members": [bytes([i]) * 9 for i in range(44)]})
    found = list(tables.key_runs((rows.slice(i, 5) for i in range(0, 44, 5)), "key"))
    assert [(x["key"][0].as_py(), x["key"][-1].as_py()) for x in found] == [(1, 1), (2, 2), (3, 3)]
    assert found[1]["members"].type == pa.large_binary()
    assert pa.concat_arrays([x["members"].cast(pa.binary()) for x in found]) == rows["members"]


def test_counts_go_beyond_32_bits(spark):
    got = counts.corpus_counts(spark.range(2).repartition(2), lambda batch: np.full(64, batch.num_rows * (3 << 31)), 64)
    assert got.tolist() == [3 << 32] * 64


def test_nearest_vectors(spark):
    rng = random.Random(17)
    vectors = [[rng.choice([0.5, -0.25, 1.0, 0.1]) for _ in range(4)] for _ in range(200)]
    vectors[3], vectors[4], vectors[5], vectors[6] = None, [1.0, None, 0.0, 0.0], [float("nan")] * 4, [1e9, -1e9, 1e9, 1.0]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").repartition(3)
    got = top_k.nearest(table, table.where("vec_id % 20 = 0"), k=5)
    ints = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in enumerate(vectors) if i not in (3, 4, 5)}
    want = []
    for q in range(0, 200, 20):
        best = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == want
    assert top_k.nearest(table.where("vec_id < 0"), table.where("vec_id = 0")).count() == 0


def test_best_entries_over_many_blocks():
    rng = np.random.default_rng(3)
    scores, ids = rng.integers(-4, 5, (7, 90)), rng.permutation(90)
    best = np.full((2, 7, 5), top_k._NONE)
    for low in range(0, 90, 9):
        best = top_k._better(best, scores[:, low : low + 9], ids[low : low + 9])
    for query in range(7):
        want = sorted(zip((-scores[query]).tolist(), ids.tolist()))[:5]
        assert list(zip((-best[0, query]).tolist(), best[1, query].tolist())) == want


def test_empty_tables(spark):
    none, path = documents(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [
        passages.shared_passages(none), quality.resample(none, labels), pii.find_personal_data(none), packing.pack_documents(none, path),
        secret_scan.document_findings(none, secret_scan.scan_new_blobs(none)), toxicity.score(none, toxicity.fit(none, labels)),
    ]
    assert [x.count() for x in results] == [0] * 6
