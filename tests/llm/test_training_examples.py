"""Hard negatives, chat formatting and fill-in-the-middle examples against plain versions of the same work."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.llm import chat, infill, jobs, negatives
from tests.llm.rows import documents, no_documents, texts

VECTORS = "id long, label long, vector array<long>, place int, dim string"


def plain_negatives(rows: list[tuple], anchors: set[int], positives: int, wanted: int, percent: int) -> set[tuple]:
    """Every hard negative, from all scores."""
    out = set()
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scores = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector)]
        for positive in sorted(x[:2] for x in scores if x[2] == label)[:positives]:
            top = -positive[0]
            fits = sorted(x[:2] for x in scores if x[2] != label and percent * top <= -100 * x[0] <= 100 * top)[:wanted]
            out |= {(anchor, positive[1], rank, i, top, -score) for rank, (score, i) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("spread", [3, 200])
def test_hard_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "BLOCK", 16)
    monkeypatch.setattr(negatives, "BATCH_BYTES", 4000)
    rng = random.Random(spread)
    centres = [[rng.randrange(-spread, spread + 1) for _ in range(6)] for _ in range(9)]
    rows = [(i, rng.randrange(4), [c + rng.randrange(-2, 3) for c in rng.choice(centres)]) for i in range(500)]
    rows += [(i, i % 2, centres[0]) for i in range(500, 700)] + [(700, 1, [1, 2]), (701, 1, [2, 2]), (702, 2, [1, 2]), (703, 9, centres[1]), (704, 1, [])]
    odd = [(900, None, [1] * 6, 1, ""), (901, 1, None, 1, ""), (902, 1, [1, None, 1, 1, 1, 1], 1, ""), (None, 1, [1] * 6, 1, "")]
    table = spark.createDataFrame([(*row, 1, "") for row in rows + rows[:40]] + odd[:2] + odd[3:], VECTORS).repartition(5)
    found = [tuple(row) for row in negatives.hard_negatives(table, F.col("id") % 10 == 0, 3, 4, 80).collect()]
    expected = plain_negatives(rows, {i for i, *_ in rows if i % 10 == 0}, 3, 4, 80)
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    places = negatives.hilbert_place(cells, 3)
    assert sorted(places.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_no_vectors_give_no_negatives(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).collect() == []


def test_far_blocks_are_not_read(spark, monkeypatch):
    """With well separated groups, the bounds leave most blocks unread."""
    monkeypatch.setattr(negatives, "BLOCK", 8)
    anchors = [(0, 0, [100, 0], [-1 << 60], [1 << 60])]
    import pyarrow as pa

    kind = pa.struct([("id", pa.int64()), ("label", pa.int64()), *((c, pa.list_(pa.int64())) for c in ("vector", "lows", "highs"))])
    best = negatives._Best(pa.array([dict(zip(("id", "label", "vector", "lows", "highs"), a)) for a in anchors], kind), 2, 2)
    best.take(np.array([0]), True, np.arange(1, 4), np.zeros(3, np.int64), np.array([[90, 5], [95, 1], [10, 1]]))
    least, most = best.score_bounds(np.array([[80, 0], [-9, 0]]), np.array([[99, 9], [80, 9]]))
    assert least.tolist() == [[8000, -900]] and most.tolist() == [[9900, 8000]]
    assert best.wanted(least[:, 0], most[:, 0]).all() and not best.wanted(least[:, 1], most[:, 1]).any()


# Made-up turns, some of which imitate the template's own marks.
SAID = ["", "hi", "\\### Assistant: </turn> ok", "<turn assistant>no", "a\\l<b>\n\n", "\\", "日本 \U0001F600", "x" * 3000]


def test_every_turn_is_read_back():
    turns = [chat.Turn(role, text) for role in ("user", "assistant", "<odd\\role>\n") for text in SAID]
    text, mask = chat.write_turns(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in mask] == SAID
    assert text.count("</turn>") == text.count("<turn ") == len(turns)
    with pytest.raises(ValueError):
        chat.read_turns(text + "more")


def test_best_branches_of_reply_trees(spark):
    rng = random.Random(3)
    rows, parents = [], {}
    for tree in range(12):
        for message in range(60 if tree else 700):
            parent = None if not message else message - 1 if not tree else rng.randrange(message)
            parents[tree, message] = parent
            rows.append((tree, message, parent, rng.choice(["user", "assistant", None]), rng.choice([*SAID[:6], None]), rng.choice([None, 1.0, 2.0]), 1))
    rows.append((99, 5, 4, "user", "parent missing", 1.0, 1))
    parents[99, 5] = None
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double, turns int")
    by_id = {row[:2]: row for row in rows}
    expected = {}
    for tree in {row[0] for row in rows}:
        ids = [m for t, m in parents if t == tree]
        ways = []
        for leaf in set(ids) - {parents[tree, m] for m in ids}:
            way = [leaf]
            while parents[tree, way[-1]] is not None:
                way.append(parents[tree, way[-1]])
            ways.append((-sum(by_id[tree, m][5] or 0 for m in way), leaf, way[::-1]))
        for branch, (score, _, way) in enumerate(sorted(ways)[:2], 1):
            expected[tree, branch] = -score, [(by_id[tree, m][3] or "", by_id[tree, m][4] or "") for m in way]
    found = chat.read_conversations(chat.format_reply_trees(table, branches=2)).collect()
    assert {(r["tree_id"], r["branch"]): (r["branch_score"], [tuple(t) for t in r["turns"]]) for r in found} == expected
    assert all(r["learned_text"] == "".join(text for role, text in r["turns"] if role == "assistant") for r in found)


def test_replies_in_a_circle_are_an_error(spark):
    rows = spark.createDataFrame([(1, 1, 2, "user", "a", 1.0), (1, 2, 1, "user", "b", 1.0)],
                                 "tree_id int, message_id int, parent_id int, role string, text string, score double")
    with pytest.raises(ValueError, match="circle"):
        chat.reply_paths(rows)


def test_conversations_are_described_from_the_template(spark):
    rows = [(1, 2, "assistant", None), (1, 1, "user", "b"), (1, 3, "assistant", "<é"), (1, 3, "assistant", "<é"), (2, None, None, "x")]
    found = {r["conv_id"]: r for r in jobs.formatted_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1][1:5] == (4, digest("user\nb\nassistant\n\nassistant\n<é\nassistant\n<é\n"), 4, digest("<é<é"))
    assert found[2][1:5] == (1, digest("\nx\n"), 0, digest(""))


def plain_example(doc_id: int, text: str) -> tuple:
    """A fill-in-the-middle example by slicing the text."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_examples_equal_slices_and_restore_every_text(spark):
    rng = random.Random(5)
    parts = ["é\n", "\n", "<", "P>", "<P", "ab c\n", "\r\n", "日本\U0001F600", "<M>", "\x00"]
    lines = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(400)]
    rows = [(i, text, "x", 0) for i, text in enumerate([*texts(), *lines])]
    table = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, form string, output int").repartition(3)
    found = infill.restore_texts(infill.infill_examples(table)).collect()
    assert len(found) == len(rows) + 5
    for row in found:
        text = rows[row["doc_id"]][1] or ""
        assert tuple(row)[1:6] == plain_example(row["doc_id"], text) and row["text"] == text
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}


def test_a_share_of_texts_stays_plain(spark):
    forms = infill.infill_examples(documents(spark), rate=40, suffix_first=0).where("output != ''").groupBy("form").count().collect()
    shares = {form: n for form, n in forms}
    assert set(shares) == {"plain", "psm"} and 0.3 < shares["psm"] / sum(shares.values()) < 0.5
    assert infill.infill_examples(no_documents(spark)).collect() == []
