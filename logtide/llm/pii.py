"""Personal data in texts, by weak supervision.

Four kinds have exact patterns and are always reported: e-mail addresses, IP
addresses, card numbers and international phone numbers.  Looser patterns
propose further spans: access secrets, phone numbers without a country code and
e-mail addresses written in words.  Three kinds of labelers vote on each of these:
its form, a gazetteer of field names, and the words around it.  No span has a
reviewed label.  Expectation-maximisation estimates from how the votes agree how
reliable each labeler is, and how likely each vote pattern marks personal data.
A logistic classifier trained on those likelihoods then decides on every span.

Only counts of vote and feature patterns reach the driver.  Their number is
bounded by the patterns that exist, not by the data.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
LOOSE_KINDS = ("secret", "local_phone", "spelled_email")
KINDS = BASE_KINDS + LOOSE_KINDS

# Possessive repeats and the look-behind keep every pattern linear in the text.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SECRET = re.compile(r"[=:] {0,3}[\"']?([A-Za-z0-9_/+-]{16,})")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")
_SPELLED_AT = re.compile(r" ?[(\[]at[)\]] ?")
_SPELLED_NAME = re.compile(r"[A-Za-z0-9._-]{1,64}$")
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{2,63}){1,4}")

#: Field names that announce each loose kind, and words near a span that speak for or against it.
FIELD_NAMES = {
    "secret": {"token", "password", "passwd", "pwd", "secret", "key", "apikey", "api_key", "auth", "credential"},
    "local_phone": {"phone", "tel", "mobile", "cell", "fax", "telefon", "téléphone", "teléfono"},
    "spelled_email": {"email", "e-mail", "mail", "contact", "correo", "courriel"},
}
CONTEXT_FOR = {"call", "contact", "reach", "write", "login", "account", "user", "private", "my", "personal", "=", "@"}
CONTEXT_AGAINST = {"version", "license", "isbn", "page", "pages", "section", "commit", "sha1", "sha256", "md5", "checksum",
                   "figure", "table", "order", "http", "https", "www"}
_NEAR = re.compile(r"[\w-]+|=|@")
NEAR_CHARS = 40


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Everything before an @ that may belong to the address, and the domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else done
        if domain:
            yield start, done
        at = text.find("@", max(at + 1, done))


def _octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def _digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def exact_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of the four exact kinds, in code points, from left to right."""
    ips = [m.span() for m in _IP.finditer(text) if all(_octet(p) for p in m[0].split("."))]
    cards, phones = [], []
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _digits(m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                cards.append(m.span())
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            phones.append(m.span())
    return {"email": list(_emails(text)), "ip": ips, "card": cards, "phone": phones}


def _loose(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _SECRET.finditer(text):
        yield "secret", *m.span(1)
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()
    for m in _SPELLED_AT.finditer(text):
        name = _SPELLED_NAME.search(text, max(0, m.start() - 64), m.start())
        domain = _SPELLED_DOMAIN.match(text, m.end())
        if name and domain:
            yield "spelled_email", name.start(), domain.end()


def _form_vote(kind: str, span: str) -> int:
    """Does the span itself look like its kind?"""
    if kind == "secret":
        digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
        return 1 if len(span) >= 20 and digits >= 4 and letters >= 4 else -1
    if kind == "local_phone":
        return 1 if 9 <= len(_digits(span)) <= 11 else -1
    return 1 if re.search(r"[A-Za-z]{2,}$", span) else -1


def votes(text: str, kind: str, start: int, end: int) -> tuple[int, int, int]:
    """Votes of form, gazetteer and context on a span: 1 for, -1 against, 0 without opinion."""
    before = _NEAR.findall(text[max(0, start - NEAR_CHARS):start].lower())
    after = _NEAR.findall(text[end:end + NEAR_CHARS].lower())
    field = next((w for w in reversed(before) if w not in "=@"), "")
    context = sum(w in CONTEXT_FOR for w in before + after) - 2 * sum(w in CONTEXT_AGAINST for w in before + after)
    named = 1 if field in FIELD_NAMES[kind] else -1 if field in CONTEXT_AGAINST else 0
    return _form_vote(kind, text[start:end]), named, (context > 0) - (context < 0)


def features(kind: str, span: str, quoted: bool) -> int:
    """What the classifier sees of a span, as a pattern: kind, length, share of digits, case, quotes."""
    digits = sum(c.isdigit() for c in span) * 4 // (len(span) + 1)
    mixed = span != span.lower() and span != span.upper()
    return (((LOOSE_KINDS.index(kind) * 4 + min(len(span) // 12, 3)) * 4 + digits) * 2 + mixed) * 2 + quoted


N_PATTERNS = len(LOOSE_KINDS) * 64


def proposals(text: str, taken: dict[str, list[tuple[int, int]]]) -> list[tuple[str, int, int, int, tuple[int, int, int]]]:
    """Loose spans apart from the exact ones: (kind, start, end, feature pattern, votes)."""
    used = sorted(span for spans in taken.values() for span in spans)
    begins, reach = [a for a, _ in used], list(accumulate((b for _, b in used), max))
    out, done = [], 0
    for kind, start, end in sorted(_loose(text), key=lambda x: (x[1], -x[2])):
        earlier = bisect_left(begins, end)
        if start < done or earlier and reach[earlier - 1] > start:
            continue
        done = end
        quoted = text[start - 1:start] in ('"', "'") and start > 0
        out.append((kind, start, end, features(kind, text[start:end], quoted), votes(text, kind, start, end)))
    return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple, int] = {}
    for batch in batches:
        for cell in batch.column("text"):
            text = cell.as_py() or ""
            for _, _, _, pattern, vote in proposals(text, exact_spans(text)):
                counts[pattern, *vote] = counts.get((pattern, *vote), 0) + 1
    rows = [(*key, n) for key, n in counts.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], ["pattern", "form", "named", "context", "n"])


def labeler_reliabilities(votes: np.ndarray, weights: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Expectation-maximisation over vote patterns: the likelihood of each to mark personal data.

    ``votes`` has a row per pattern and a column per labeler, ``weights`` how often
    each pattern occurs.  Labelers are taken as independent given the truth.
    """
    likely = np.clip(0.5 + votes.sum(axis=1) * 0.2, 0.05, 0.95)
    for _ in range(rounds):
        score = np.zeros((len(votes), 2))
        for truth, share in enumerate((1 - likely, likely)):
            mass = (share * weights).sum()
            score[:, truth] = np.log((mass + 1) / (weights.sum() + 2))
            for labeler in votes.T:
                # One imagined span per vote keeps a labeler from becoming certain.
                seen = {v: (share * weights)[labeler == v].sum() for v in (-1, 0, 1)}
                score[:, truth] += np.log([(seen[v] + 1) / (mass + 3) for v in labeler.tolist()])
        new = 1 / (1 + np.exp(score[:, 0] - score[:, 1]))
        if np.abs(new - likely).max() < 1e-9:
            break
        likely = new
    return likely


def _columns(patterns: np.ndarray) -> np.ndarray:
    """Feature patterns as indicator columns and a constant."""
    kind, length, digits = patterns // 64, patterns // 16 % 4, patterns // 4 % 4
    parts = [np.eye(len(LOOSE_KINDS))[kind], np.eye(4)[length], np.eye(4)[digits],
             (patterns // 2 % 2)[:, None], (patterns % 2)[:, None], np.ones((len(patterns), 1))]
    return np.concatenate(parts, axis=1)


def train_classifier(docs: DataFrame) -> np.ndarray:
    """The probability of being personal data for every feature pattern and vote pattern.

    Learns from all loose spans of ``docs(text)``.  Entry [pattern, v] is for vote
    pattern v, see ``vote_index``.
    """
    counted = docs.select("text").mapInArrow(_counted, "pattern long, form long, named long, context long, n long")
    rows = np.array([tuple(r) for r in counted.groupBy("pattern", "form", "named", "context").agg(
        F.sum("n").alias("n")).orderBy("pattern", "form", "named", "context").collect()], dtype=np.int64).reshape(-1, 5)
    table = np.zeros((N_PATTERNS, 27))
    if not len(rows):
        return table
    likely = labeler_reliabilities(rows[:, 1:4], rows[:, 4].astype(float))
    x = np.concatenate([_columns(rows[:, 0]), rows[:, 1:4]], axis=1)
    weight, target = rows[:, 4] / rows[:, 4].sum(), likely
    theta = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method, with a weak pull to zero
        p = 1 / (1 + np.exp(-x @ theta))
        slope = x.T @ (weight * (p - target)) + 1e-3 * theta
        theta -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(theta)), slope)
    every = _columns(np.arange(N_PATTERNS)) @ theta[:-3]
    ballots = np.array([(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]) @ theta[-3:]
    return 1 / (1 + np.exp(-(every[:, None] + ballots[None, :])))


def vote_index(vote: tuple[int, int, int]) -> int:
    return (vote[0] + 1) * 9 + (vote[1] + 1) * 3 + vote[2] + 1


def personal_spans(text: str, classifier: np.ndarray) -> dict[str, list[tuple[int, int]]]:
    """All spans of a text by kind: the exact ones and those the classifier accepts."""
    found = exact_spans(text) | {kind: [] for kind in LOOSE_KINDS}
    for kind, start, end, pattern, vote in proposals(text, {k: found[k] for k in BASE_KINDS}):
        if classifier[pattern, vote_index(vote)] >= 0.5:
            found[kind].append((start, end))
    return found


def listed(found: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of every span, by kind and place, joined by commas."""
    return ",".join(f"{kind}:{a}:{b}" for kind in kinds for a, b in found[kind])


def _reported(classifier: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [personal_spans(cell.as_py() or "", classifier) for cell in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array([len(x[k]) for x in found], pa.int64()) for k in BASE_KINDS),
                 pa.array([hashlib.sha256(listed(x, BASE_KINDS).encode()).hexdigest() for x in found], pa.string()),
                 pa.array([listed(x, KINDS) for x in found], pa.string())],
                ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])
    return run


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs(doc_id, text)``.

    Returns doc_id, the number of spans of each exact kind, ``base_sha256`` (a
    digest of the list of exact spans) and ``spans`` (the list of all spans).
    Offsets count code points.  A null text counts as empty.  Repeated rows give
    repeated results; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _reported(train_classifier(docs)),
        "doc_id long, " + ", ".join(f"n_{k} long" for k in BASE_KINDS) + ", base_sha256 string, spans string")


def masked(text: str, found: dict[str, list[tuple[int, int]]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans by one."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, kind) for kind, spans in found.items() for a, b in spans):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all rows and columns stay."""
    classifier = train_classifier(docs)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else masked(x, personal_spans(x, classifier)) for x in batch.column("text").to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
