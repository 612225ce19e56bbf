"""Language identification by cross-parsing.

For every language, labelled text is turned into a suffix automaton, which
recognises every passage of that text.  A document is then cut, from left to
right, into the longest phrases that the automaton knows.  The fewer phrases a
language needs, the better it explains the document.  The phrase count is
normalised to bits per character, phrases times the logarithm of the labelled
text's length over the document's length, so that languages with more labelled
text gain nothing by it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bounds of the labelled sample: texts per language, and characters of all of them.
SAMPLE_TEXTS, SAMPLE_CHARS = 60, 40_000
#: Texts up to this length are chosen first.
USUAL_CHARS = 1000
UNDETERMINED = "und"

_OTHER = re.compile(r"[\W\d_]+")
_WORKER: dict = {}


def suffix_automaton(text: str) -> dict:
    """The root state of an automaton that accepts every substring of ``text``.

    A state is a dict from a character to the next state.
    """
    following, link, length, last = [{}], [-1], [0], 0
    for char in text:
        new = len(following)
        following.append({}), link.append(0), length.append(length[last] + 1)
        at = last
        while at >= 0 and char not in following[at]:
            following[at][char] = new
            at = link[at]
        if at >= 0:
            old = following[at][char]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(following)
                following.append(dict(following[old])), link.append(link[old]), length.append(length[at] + 1)
                while at >= 0 and following[at].get(char) == old:
                    following[at][char] = copy
                    at = link[at]
                link[old] = link[new] = copy
        last = new
    for state in following:
        for char, there in state.items():
            state[char] = following[there]
    return following[0]


def letters(text: str) -> str:
    """The text in lower case, with every run of other characters than letters as one space."""
    text = text.lower()
    # Word characters include numbers that aren't decimal digits, such as fractions and circled digits.
    numbers = {ord(c) for c in set(text) if c.isnumeric() and not c.isalpha() and not c.isdecimal()}
    return _OTHER.sub(" ", text.translate(dict.fromkeys(numbers, " ")) if numbers else text).strip()


def phrase_count(text: str, root: dict) -> int:
    """Number of longest known phrases that make up ``text``; an unknown character is one."""
    count, state = 0, root
    for char in text:
        following = state.get(char)
        if following is None:
            count += state is not root
            following = root.get(char)
            if following is None:
                count, following = count + 1, root
        state = following
    return count + (state is not root)


def _models(samples: tuple[tuple[str, str], ...]) -> list[tuple[str, dict, float]]:
    if _WORKER.get("samples") != samples:
        _WORKER.update(samples=samples, models=[
            (lang, suffix_automaton(text), math.log2(len(text) + 1)) for lang, text in samples])
    return _WORKER["models"]


def labelled_sample(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """(language, labelled text) for each language of ``labelled(doc_id, text, lang)``.

    Takes at most ``texts`` whole texts per language, and no more of them than fit
    in ``chars`` characters; the first is taken whatever its length.  Texts of up
    to ``USUAL_CHARS`` characters come first, in the order of a hash of doc_id, then
    longer ones by length.  The sample is collected on the driver; it grows with the number of
    languages only.
    """
    usable = labelled.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    pick = Window.partitionBy("lang").orderBy(F.greatest("size", F.lit(USUAL_CHARS)), F.xxhash64("doc_id"), "doc_id")
    first = usable.select("doc_id", "lang", F.length("text").alias("size")).withColumn("n", F.row_number().over(pick)).where(F.col("n") <= texts)
    upto = F.sum("size").over(Window.partitionBy("lang").orderBy("n"))
    chosen = first.withColumn("upto", upto).where((F.col("upto") <= chars) | (F.col("n") == 1)).select("doc_id", "lang", "n")
    rows = usable.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("lang", "n").agg(F.min("text").alias("text")).collect()
    found: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["n"])):
        found.setdefault(row["lang"], []).append(letters(row["text"]))
    return tuple((lang, " ".join(parts)) for lang, parts in found.items())


def _predict(samples: tuple[tuple[str, str], ...]):
    def one(text: str | None) -> tuple[str, float]:
        text = letters(text or "")
        if not text or not samples:
            return UNDETERMINED, 0.0
        bits = sorted((phrase_count(text, root) * scale / len(text), lang) for lang, root, scale in _models(samples))
        if len(bits) == 1:
            return bits[0][1], 1.0
        return bits[0][1], 1 - bits[0][0] / bits[1][0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [one(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])
    return run


def predict_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every whole text of ``docs(doc_id, text)``: doc_id, lang_pred, score.

    Learns from ``labelled(doc_id, text, lang)``.  The score is the share of bits
    that the best language saves over the next best, from 0 to 1.  Ties go to the
    first language in code point order.  A text that is null or has no letter,
    and every text when nothing is labelled, gets ``und`` and 0.  Repeated rows
    give repeated results; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _predict(labelled_sample(labelled)), "doc_id long, lang_pred string, score double")


def held_out(folds: int = 3, fold: int = 1) -> Column:
    """True for documents kept out of learning, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
