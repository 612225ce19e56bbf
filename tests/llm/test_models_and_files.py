"""Language identification, pieces, token files, archives, search and the pipeline stages."""

from __future__ import annotations

import gzip
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtide.llm import archives, codes, language, pieces, search, stages, tokenfiles
from logtide.llm.store import stored
from logtide.session import new_run_dir
from tests.llm.rows import documents, no_documents, texts


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_phrase_count_cuts_into_longest_known_phrases():
    known = "the cat sat on the mat"

    def plain(text: str) -> int:
        count = 0
        while text:
            size = next((n for n in range(len(text), 0, -1) if text[:n] in known), 1)
            text, count = text[size:], count + 1
        return count
    root = language.suffix_automaton(known)
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choice("the catsonmz") for _ in range(rng.randrange(1, 30)))
        assert language.phrase_count(text, root) == plain(text), text


def test_languages_of_held_out_texts(spark):
    # Made-up languages: words over different syllables.
    rng = random.Random(4)
    syllables = {"xx": ["ba", "ko", "mi", "ta"], "yy": ["bra", "ski", "tor", "mi"], "zz": ["ta", "tta", "mmi", "ka"]}
    say = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(20))
    rows = [(i, say(lang), lang) for i, lang in enumerate(list(syllables) * 60)] + [(900, None, "xx"), (901, "12 ½ ② ###", "xx"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.predict_language(docs, docs.where(~language.held_out())).collect()}
    held = [(i, lang) for i, _, lang in rows if i < 900 and zlib.crc32(str(i).encode()) % 3 == 1]
    assert len(held) > 40 and sum(found[i]["lang_pred"] == lang for i, lang in held) >= 0.95 * len(held)
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.predict_language(no_documents(spark), no_documents(spark)).collect() == []


def test_pieces_restore_every_text_and_follow_the_row_key(spark):
    docs = documents(spark).union(documents(spark).where("doc_id < 0"))
    first = pieces.sample_pieces(docs, vocabulary("piece_bpe_32k.model"))
    again = pieces.sample_pieces(docs.repartition(5), vocabulary("piece_bpe_32k.model"))
    other = pieces.sample_pieces(docs, vocabulary("piece_bpe_32k.model"), seed=1)
    ids = lambda df: {r["doc_id"]: r["ids"] for r in df.collect()}
    assert ids(first) == ids(again) != ids(other)
    plain = {i: text or "" for i, text in enumerate([*texts()])}
    assert {r["doc_id"]: r["text"] for r in pieces.decode_pieces(first, vocabulary("piece_bpe_32k.model")).collect()} == plain
    assert pieces.sample_and_restore(docs, vocabulary("piece_bpe_32k.model")).where("not restored").count() == 0


def test_segmentations_have_their_model_probability():
    model = pieces.PieceModel(vocabulary("piece_bpe_32k.model"))
    scores = {raw.decode(): (i, model.scores[i]) for i, raw in enumerate(model.raw) if i > 258}
    ways = {}

    def extend(at: int, ids: tuple, score: float) -> None:
        if at == len(text):
            ways[ids] = math.exp(score)
        for end in range(at + 1, len(text) + 1):
            if text[at:end] in scores:
                i, s = scores[text[at:end]]
                extend(end, (*ids, i), score + s)
    text, n = " hello", 40_000
    extend(0, (), 0.0)
    data = np.frombuffer(text.encode() * n, np.uint8)
    ids, counts = model.sample(data, np.arange(n + 1) * len(text), np.arange(n, dtype=np.uint64))
    seen = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    assert set(seen) <= set(ways)
    assert all(abs(seen[ids] / n - p / sum(ways.values())) < 0.01 for ids, p in ways.items())


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_codes_give_any_number_back(n):
    rng = np.random.default_rng(n)
    numbers = (rng.integers(0, 1 << 40, n) >> rng.integers(0, 40, n)).astype(np.uint64)
    found = codes.Codes(codes.encode(numbers))
    assert len(found) == n and found.slice(0, n).tolist() == numbers.tolist()
    assert [found[i] for i in range(0, n, 37)] == numbers[::37].tolist()
    for lo, hi in np.sort(rng.integers(0, n + 1, (30, 2)), axis=1).tolist():
        assert found.slice(lo, hi).tolist() == numbers[lo:hi].tolist()


def test_pieces_of_text_are_tokenised_as_the_whole_text():
    from tokenizers import Tokenizer

    parts = ["a", "B", "é", " ", "  ", "\n", "\t", " ", " ", "　", "'s", "'", " 12", "!", "\x1c", "\x85", "日", "\r\n", "…"]
    rng = random.Random(3)
    odd = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(5000)] + [t or "" for t in texts()]
    found = []
    for ids, counts in tokenfiles.PieceEncoder(vocabulary("byte_bpe_50k.json")).encode(pa.array(odd)):
        found += [x.tolist() for x in np.split(ids, np.cumsum(counts))[:-1]]
    whole = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).encode_batch(odd, add_special_tokens=False)
    assert found == [x.ids for x in whole]


def test_token_files_hold_all_documents_in_order(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    folder = new_run_dir(spark, "test-tokens")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # for several files
    files = stored(tokenfiles.write_tokens(documents(spark), folder, vocabulary("byte_bpe_50k.json"), file_tokens=5000), "test-manifest")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = sorted(tuple(r) for r in tokenfiles.read_token_index(spark, folder, files).collect())
    expected, start = [], 0
    for i, text in enumerate(texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected and files.count() > 3


def test_no_documents_and_no_archives_give_no_files(spark):
    folder = new_run_dir(spark, "test-none")
    files = stored(tokenfiles.write_tokens(no_documents(spark), folder, vocabulary("byte_bpe_50k.json")), "test-manifest")
    assert tokenfiles.read_token_index(spark, folder, files).collect() == []
    none = spark.createDataFrame([], "archive string, content binary")
    assert archives.convert_archives(none, f"{folder}-warc").collect() == []
    assert archives.with_originals(archives.read_warcs(spark, f"{folder}-warc")).collect() == []


def test_archives_that_would_become_one_file_are_an_error(spark):
    same = [(f"{folder}/pages.arc", arc(1, [("http://a.test/", b"x")])) for folder in ("2001", "2002")]
    with pytest.raises(ValueError, match="pages.warc.gz"):
        archives.convert_archives(spark.createDataFrame(same, "archive string, content binary"), new_run_dir(spark, "test-same"))


def test_languages_are_learned_from_whole_texts(spark):
    rows = [(1, "12 " * 400 + "known words", "xx"), (2, "y" * 900, "yy"), (3, "z" * 50_000, "yy"), (None, "a", "xx"), (4, "½", "zz")]
    sample = dict(language.labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert sample == {"xx": "known words", "yy": "y" * 900}


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """A made-up archive."""
    more = " 200 - - 0 made" if version == 2 else ""
    about = b"%d 0 made\nfields\n" % version
    out = [f"filedesc://made 0.0.0.0 20010203 text/plain{more} {len(about)}\n".encode() + about + b"\n"]
    out += [f"{url} 192.0.2.9 20010203040506 text/html{more} {len(block)}\n".encode() + block + b"\n" for url, block in records]
    return b"".join(out)


def test_archives_of_both_versions_become_warc_files(spark):
    http = lambda order, body: b"HTTP/1.0 200 OK\r\nDate-Order: %d\r\n\r\n" % order + body
    rows = [("one.arc", arc(1, [("http://a.test/x y", http(1, b"same")), ("dns:a.test", b"192.0.2.9"), ("http://a.test/e", http(2, b""))])),
            ("two.arc.gz", gzip.compress(arc(2, [("http://b.test/", http(7, b"same")), ("http://b.test/n", http(3, b"a\r\n\r\nb\n"))])))]
    folder = new_run_dir(spark, "test-warc")
    written = stored(archives.convert_archives(spark.createDataFrame(rows, "archive string, content binary"), folder), "test-warc-files")
    assert sorted(tuple(r) for r in written.collect()) == [("one.warc.gz", 4, 1), ("two.warc.gz", 3, 0)]
    found = {r["url"]: r for r in archives.read_warcs(spark, folder).where("url is not null").collect()}
    assert {u: (r["record_type"], r["payload_bytes"]) for u, r in found.items()} == {
        "http://a.test/x y": ("revisit", None), "dns:a.test": ("resource", 9), "http://a.test/e": ("response", 0),
        "http://b.test/": ("response", 4), "http://b.test/n": ("response", 7)}
    assert found["http://a.test/x y"]["refers_to"] == found["http://b.test/"]["record_id"]
    assert found["http://a.test/x y"]["payload_digest"] == archives.digest(b"same")
    assert found["dns:a.test"]["date"] == "2001-02-03T04:05:06Z" and archives.timestamp("2001") == "2001-01-01T00:00:00Z"


def test_a_cut_off_archive_is_an_error():
    with pytest.raises(ValueError, match="cut off"):
        list(archives.read_arc(arc(1, [("http://a.test/", b"body")])[:-3]))


def test_search_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 64)
    rng = np.random.default_rng(6)
    vectors = rng.integers(-3, 4, (700, 5)) / 1024  # few distinct scores, so many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows[10:14] = [(10, None), (11, [1.0, None, 0.0, 0.0, 0.0]), (12, [math.nan] * 5), (13, [math.inf] * 5)]
    table = spark.createDataFrame(rows, "id long, v array<double>").repartition(5)
    found = search.top_k(table.select("id", search.whole_numbers(F.col("v")).alias("vector")), F.col("id") % 100 == 0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    valid = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows if i not in range(10, 14)}
    expected = {q: sorted((-int(valid[q] @ v), i) for i, v in valid.items() if i != q)[:10] for q in range(0, 700, 100)}
    assert got == expected
    none = table.where("id < 0").select("id", F.array(F.lit(1)).alias("vector"))
    assert search.top_k(none, F.col("id") % 100 == 0).collect() == []


def test_block_scores_stay_exact_beyond_floating_point():
    a, b = np.array([[1 << 30, 1]]), np.array([[1 << 30, 1], [(1 << 30) + 1, -1]])
    assert search.block_scores(a, b).tolist() == [[(1 << 60) + 1, (1 << 60) + (1 << 30) - 1]]


def test_a_repeated_row_stays_once(spark):
    docs = documents(spark).where("doc_id between 100 and 600")
    once = stages.keep_one_of_each_group(spark, docs, "").orderBy("doc_id").collect()
    assert stages.keep_one_of_each_group(spark, docs.union(docs), "").orderBy("doc_id").collect() == once


def test_stages_keep_columns_and_handle_empty_tables(spark):
    order = [stages.keep_good_text, stages.keep_one_of_each_group, stages.mask_personal_data, stages.mix_sources]
    for docs in (documents(spark), no_documents(spark)):
        for stage in order:
            kept = stored(stage(spark, docs, ""), "test-stage")
            assert kept.dtypes == docs.dtypes
            assert kept.count() <= 3 * docs.count()
            docs = kept
        assert stages.encode_pieces(spark, docs, "").where("not restored").count() == 0
