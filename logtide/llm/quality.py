"""Rule-based text quality with a ledger of failed rules.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule.  Which rules reject a document is decided later by
a versioned policy, a mask over those bits, so policies can be changed,
compared and taken apart without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.words import mix, rows_of, span_hashes, text_slices, word_spans

WINDOW = 8
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_IS_ASCII_LETTER = np.isin(np.arange(256), np.r_[65:91, 97:123])
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80
_PLACE = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 62, size=WINDOW + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper",
            "n_stutters")

#: Rule name to the condition under which a document fails it; a rule's bit is its place here.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "mostly_capitals": "100 * n_upper > 50 * n_letters",
    "stuttered_words": "100 * n_stutters > 30 * n_words",
}

#: Policy version to the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": tuple(RULES),
    # Short texts often quote a line again, so repeated lines alone don't reject.
    "v2": tuple(rule for rule in RULES if rule != "repeated_lines"),
}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def _repeated_words(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window found twice or more in that text."""
    n = len(words) - WINDOW + 1
    if n <= 0:
        return np.zeros(len(rows) - 1, dtype=np.int64)
    owner = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))
    windows = owner[:n] * _PLACE[WINDOW]
    for k in range(WINDOW):
        windows += words[k:k + n] * _PLACE[k]
    windows = mix(windows)
    at = np.flatnonzero(owner[:n] == owner[WINDOW - 1:])
    order = at[np.argsort(windows[at], kind="stable")]
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(order) + 1, dtype=bool)
    again[1:-1] = same
    found = order[again[:-1] | again[1:]]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[found] += 1
    edges[found + WINDOW] -= 1
    return _per_text(np.cumsum(edges[:-1]) > 0, rows)


def _lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines that hold a word, and those among them equal to an earlier one."""
    breaks = np.flatnonzero(data == 10)
    first = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    last = np.sort(np.concatenate([breaks, offsets[1:]]))
    filled = np.searchsorted(starts, first) < np.searchsorted(starts, last)
    first, last = first[filled], last[filled]
    owner = np.searchsorted(offsets, first, side="right") - 1
    keys = mix(span_hashes(data, first, last) + owner.astype(np.uint64) * _PLACE[0])
    _, distinct = np.unique(keys, return_index=True)
    n = len(offsets) - 1
    lines = np.bincount(owner, minlength=n)
    return lines, lines - np.bincount(owner[distinct], minlength=n)


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of every text of a column; a null text counts as empty."""
    out = {name: np.zeros(len(column), dtype=np.int64) for name in MEASURES}
    for lo, hi, data, offsets in text_slices(column):
        starts, ends = word_spans(data, offsets)
        rows, words = rows_of(starts, offsets), span_hashes(data, starts, ends)
        again = np.zeros(len(words), dtype=bool)
        again[1:] = words[1:] == words[:-1]
        again[rows[:-1][rows[:-1] < len(words)]] = False
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8)
        lines, doubled = _lines(data, offsets, starts)
        part = {
            "n_words": np.diff(rows),
            "word_chars": _per_text((inside > 0) & _STARTS_CHAR[data], offsets),
            "n_symbols": _per_text(_IS_SYMBOL[data], offsets),
            "n_dup_lines": doubled,
            "n_repeat_words": _repeated_words(words, rows),
            "n_lines": lines,
            "n_letters": _per_text(_IS_ASCII_LETTER[data], offsets),
            "n_upper": _per_text(_IS_UPPER[data], offsets),
            "n_stutters": _per_text(again, rows),
        }
        for name, values in part.items():
            out[name][lo:hi] = values
    return out


def failed_rules(measures: dict[str, np.ndarray]) -> np.ndarray:
    """One bit per rule that each text fails."""
    table = pd.DataFrame(measures)
    bits = np.zeros(len(table), dtype=np.int64)
    for k, fails in enumerate(RULES.values()):
        bits |= table.eval(fails).to_numpy(dtype=np.int64) << k
    return bits


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = measure(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *(pa.array(values[name]) for name in MEASURES), pa.array(failed_rules(values))],
            ["doc_id", *MEASURES, "failed"])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, every measurement, and ``failed``.

    ``failed`` has bit k set when the document fails the k-th rule of ``RULES``.
    A null or empty text has no words and fails ``too_few_words`` only.
    Repeated rows give repeated results; other columns are ignored.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *MEASURES, "failed"))
    return docs.select("doc_id", "text").mapInArrow(_measured, schema)


def mask_of(policy: str) -> int:
    """The rule bits that reject a document under a policy version."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: str = "failed") -> Column:
    """True where a ledger row passes every rule of a policy."""
    return F.col(failed).bitwiseAND(F.lit(mask_of(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: (rule, fails, only_rule, kept_without).

    ``fails`` counts the documents that fail the rule, ``only_rule`` those that
    no other rule of the policy would reject, and ``kept_without`` the documents
    kept if the rule were dropped.  Only one row per distinct bit pattern is
    shuffled.
    """
    mask = mask_of(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                      for k, name in enumerate(RULES) if mask >> k & 1))
    each = patterns.withColumn("r", F.explode(rules)).select("bits", "n", "r.rule", "r.bit")
    rest = F.col("bits").bitwiseAND(F.bitwise_not("bit"))
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("fails"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("only_rule"),
        F.coalesce(F.sum(F.when(rest == 0, F.col("n"))), F.lit(0)).alias("kept_without"))


def filter_documents(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs`` whose text passes a policy, with all their columns.

    Each row's ledger bits are found where the row is, so no text is shuffled.
    """
    mask = mask_of(policy)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(failed_rules(measure(batch.column("text"))) & mask == 0))

    return docs.mapInArrow(run, docs.schema)
