"""Near duplicates, quality, personal data, mixing and sharding against plain versions."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from logtide.llm import hotkeys, mixing, neardup, pieces, pii, quality, sharding, tokenfiles, words
from tests.llm.rows import documents, no_documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text)


def linked_groups(size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts():
        words = WORD.findall(lower(text or ""))
        grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    first = list(range(len(sets)))

    def find(i: int) -> int:
        while first[i] != i:
            i = first[i]
        return i
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                first[b] = a
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, size):
    found = {r["doc_id"]: r for r in neardup.near_duplicates(documents(spark), size, 80).collect()}
    expected = linked_groups(size, 80)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == expected
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())
    assert len({c for _, c in expected.values()}) < len(expected) - 200


def test_signature_estimates_similarity():
    rng = np.random.default_rng(3)
    shared, own = rng.integers(0, 1 << 63, 800, dtype=np.uint64), rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    a, b = np.append(shared, own[:100]), np.append(shared, own[100:])
    low = neardup.unpack([neardup.pack(neardup.minima(np.sort(x))) for x in (a, b)])
    assert abs(neardup.estimated((low[0] == low[1]).mean()) - 0.8) < 0.12


def plain_measures(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_a_plain_count():
    line = "one two three four five six seven eight nine"
    odd = [*texts(), f"{line}\n{line}\n\n {line}", "# * a|b <c>\n\n\n", "a " * 40, "é ü\n" * 9, "\n", "x\n", "\nx"]
    found = quality.measure(pa.array(odd))
    got = list(zip(*(found[name].tolist() for name in quality.MEASURES[:5])))
    assert got == [plain_measures(text or "") for text in odd]


def test_rule_ledger_policies_and_ablations(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(1, good), (2, "too short"), (3, good + " ###" * 9), (4, "#### ####"), (5, None)]
    ledger = quality.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = {r["doc_id"]: r["ok"] for r in ledger.select("doc_id", quality.passes("v2").alias("ok")).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: False, 5: False}
    rules = {r["rule"]: (r["fails"], r["only_rule"], r["kept_without"]) for r in quality.ablations(ledger, "v2").collect()}
    assert rules["too_few_words"] == (3, 2, 3)
    assert rules["many_symbols"][0] == 2
    same = quality.filter_documents(spark.createDataFrame(rows, "doc_id long, text string"), "v2")
    assert [r["doc_id"] for r in same.collect()] == [1]


EXACT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    def fits(kind: str, span: str) -> bool:
        digits = re.sub("[^0-9]", "", span)
        if kind == "ip":
            return all(int(part) <= 255 for part in span.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15
    return {kind: [m.span() for m in re.finditer(p, text) if fits(kind, m[0])] for kind, p in EXACT.items()}


def test_exact_personal_data_equals_the_patterns():
    # Made-up fragments that join to addresses and numbers, valid and broken.
    parts = ["a", "b.", "@", "1", "23", "255", ".", "-", " ", "+", "(", ")", "4539578763621486", "é", "_", "0"]
    rng = np.random.default_rng(5)
    for _ in range(20_000):
        text = "".join(parts[i] for i in rng.integers(0, len(parts), rng.integers(1, 22)))
        assert pii.exact_spans(text) == plain_spans(text), text
    assert pii.exact_spans("0" * 9000 + ".1.1.1")["ip"] == [(0, 9006)]


def test_classifier_accepts_secrets_and_leaves_checksums(spark):
    # Made-up secrets and checksums; no span has a label.
    digest = lambda i: f"{zlib.crc32(b'%d' % i):08x}{zlib.crc32(b'x%d' % i):08x}ab12cd34"
    rows = [(i, f'my account token = "{digest(i)}" thanks') for i in range(40)]
    rows += [(100 + i, f"md5 checksum: {digest(i)} of version") for i in range(40)] + [(200, None), (201, "")]
    found = {r["doc_id"]: r for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i]["spans"].startswith("secret:") for i in range(40))
    assert all(found[i]["spans"] == "" for i in [*range(100, 140), 200, 201])
    masked = pii.mask_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert masked.where("doc_id = 3").first()["text"] == 'my account token = "<secret>" thanks'


def test_labeler_reliabilities_find_the_careless_labeler():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.4
    votes = np.stack([np.where(rng.random(4000) < right, truth, ~truth) * 2 - 1 for right in (0.95, 0.9, 0.5)], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    likely = {tuple(p): v for p, v in zip(patterns.tolist(), pii.labeler_reliabilities(patterns, counts.astype(float)))}
    assert likely[1, 1, -1] > 0.9 and likely[-1, -1, 1] < 0.1


def shared_out(sizes: dict, weights: tuple) -> dict:
    """Share by weight; what lies above three times a size is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full, total = {}, set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        open_ = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / open_ for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_reaches_its_targets_on_any_partitioning(spark):
    results = []
    for parts in (1, 7):
        sizes = mixing.document_sizes(documents(spark, parts=parts))
        results.append(sorted(tuple(r) for r in mixing.with_copies(sizes, mixing.source_plan(sizes)).select(
            "doc.doc_id", "doc.source", "doc.size", "target", "copies").collect()))
    assert results[0] == results[1]
    size, taken, target = Counter(), Counter(), {}
    for _, source, n, aim, copies in results[0]:
        assert 0 <= copies <= 3
        size[source] += n
        taken[source] += n * copies
        target[source] = aim
    assert target == pytest.approx(shared_out(size, (1, 2, 3)))
    assert all(abs(taken[s] - target[s]) <= 0.02 * sum(size.values()) for s in size)


def test_differencing_beats_dealing_the_largest_to_the_emptiest():
    totals = np.zeros((5, 2), dtype=np.int64)
    totals[:, 1] = [8, 7, 6, 5, 4]
    sums, final = sharding.difference(totals)
    assert sorted(sums.tolist()) == [14, 16]
    again = np.zeros(2, dtype=np.int64)
    for row, place in zip(totals, final):
        again[place] += row
    assert again.tolist() == sums.tolist()


@pytest.mark.parametrize("cell_groups", [20, 100, 50_000])
def test_shards_are_even_keep_copies_together_and_have_no_gaps(spark, monkeypatch, cell_groups):
    monkeypatch.setattr(sharding, "CELL_GROUPS", cell_groups)
    rows = sharding.assign_shards(documents(spark), 4).collect()
    plain = dict(enumerate(texts()))
    size, slots, of = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = plain[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        of[text].add(r["shard"])
    assert len(rows) == len(plain) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, of.values())) == 1
    assert max(size.values()) - min(size.values()) <= 0.02 * sum(size.values())


def test_levels_of_cells_nest(monkeypatch):
    monkeypatch.setattr(sharding, "CELL_GROUPS", 1600)
    assert sharding._levels(1, 16) == [1] and sharding._levels(70, 16) == [1, 70]
    assert sharding._levels(250, 16) == [1, 100, 300]


def test_hot_keys_and_null_keys_find_their_values(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 50 = 7, null, if(id % 3 = 0, id, 1)) as k")
    table = rows.where("k is not null").groupBy("k").count().selectExpr("k", "count as n", "k * 2 as v", "if(k = 1, null, k) as w")
    found = hotkeys.join_hot_keys(rows, table, ["k"], "n", 5000).collect()
    assert len(found) == 5000
    for r in found:
        k = None if r["id"] % 50 == 7 else r["id"] if r["id"] % 3 == 0 else 1
        assert (r["k"], r["v"], r["w"]) == (k, None if k is None else 2 * k, None if k == 1 else k)


def test_a_group_above_the_fair_share_is_cut(spark):
    rows = [(i, "the same text") for i in range(900)] + [(1000 + i, f"text {i}") for i in range(100)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4)
    sizes = [r["b"] for r in found.groupBy("shard").agg({"size": "sum"}).toDF("shard", "b").collect()]
    assert len(sizes) == 4 and max(sizes) < 1.25 * min(sizes)


@pytest.mark.parametrize("job", [
    lambda d: neardup.near_duplicates(d), lambda d: quality.rule_ledger(d), lambda d: quality.filter_documents(d, "v2"),
    lambda d: pii.find_personal_data(d), lambda d: pii.mask_documents(d), lambda d: sharding.assign_shards(d),
    lambda d: mixing.with_copies(d, mixing.source_plan(mixing.document_sizes(d)))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(no_documents(spark)).collect() == []


def colliding_texts() -> tuple[str, str]:
    """The Thue-Morse sequence over a and b, and its complement: polynomials modulo 2^64 can't tell them apart."""
    text = "a"
    while len(text) < 1024:
        text += text.translate({97: "b", 98: "a"})
    return text, text.translate({97: "b", 98: "a"})


def test_texts_made_to_collide_are_told_apart(spark):
    from tokenizers import Tokenizer

    a, b = colliding_texts()
    rows = [(1, a), (2, b), (3, f"{a}\n{b}"), (4, f"{a}\n{a}"), (5, f"x {b} {a}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert all(r["kept"] for r in neardup.near_duplicates(docs, 2).collect())
    assert quality.measure(pa.array([text for _, text in rows]))["n_dup_lines"].tolist() == [0, 0, 0, 1, 0]
    folder = os.environ["TOKENIZER_DIR"]
    assert all(r["restored"] for r in pieces.sample_and_restore(docs, f"{folder}/piece_bpe_32k.model").collect())
    ids = np.split(*(lambda ids, counts: (ids, np.cumsum(counts)[:-1]))(*next(
        tokenfiles.PieceEncoder(f"{folder}/byte_bpe_50k.json").encode(pa.array([text for _, text in rows])))))
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode_batch([text for _, text in rows], add_special_tokens=False)
    assert [x.tolist() for x in ids] == [x.ids for x in whole]


def test_spans_with_equal_hashes_are_compared_by_their_bytes(monkeypatch):
    monkeypatch.setattr(words, "span_hashes", lambda data, starts, ends: np.zeros(len(starts), dtype=np.uint64))
    text = b"ab c ab def c"
    starts, ends = words.word_spans(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    data, begins, which = words.distinct_spans(np.frombuffer(text, np.uint8), starts, ends)
    found = [data[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]
    assert [found[k] for k in which] == text.split() and len(found) == 3


def test_long_documents_are_included_by_their_words(spark):
    # At one chance per word, the long document would be above certainty.
    rows = [(i, "a", size) for i, size in enumerate([1, 2, 4, 8] * 1500 + [3000])] + [(90_000 + i, "b", 10) for i in range(1000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(4)
    taken = mixing.with_copies(sizes, mixing.source_plan(sizes, weights=(1, 1))).where("doc.source = 'a'").select(
        "doc.size", "copies", "target").collect()
    target = taken[0]["target"]
    per_word = (target - 3000) / (1500 * sum(size * size for size in (1, 2, 4, 8)))
    assert next(r["copies"] for r in taken if r["size"] == 3000) == 1
    for size in (1, 2, 4, 8):
        share = np.mean([r["copies"] for r in taken if r["size"] == size])
        assert share == pytest.approx(min(1, per_word * size), abs=0.04)
    assert abs(sum(r["size"] * r["copies"] for r in taken) - target) <= 8
