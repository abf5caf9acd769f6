"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments to telling names, access key ids and long hex
strings.  The random field tags every token as the begin or inside of a
secret or as outside, from the token's shape, the words around it and what
kind of file it stands in, and Viterbi decoding picks each line's best tags.
It is trained on lines of the corpus into which random secrets are put.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.sources.tables import read_table

#: Kind, pattern, the group whose length counts, and the least length.
PATTERNS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: One of these stands in every match of the first pattern; the others need a token of 20 characters.
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

OUTSIDE, BEGIN, INSIDE = range(3)
TOKEN = re.compile(r"[\w+/.-]+|[^\w\s]|\n")
#: Documents whose lines are used for training, lines taken from them, and tokens of a line used.
TRAIN_DOCS, TRAIN_LINES, TRAIN_TOKENS = 400, 2000, 32
WEIGHTS, STEPS, RATE = 1 << 14, 60, 0.1
REMEMBERED = 500_000

Span = tuple[int, int, str]


def pattern_spans(text: str, tokens: set[str]) -> list[Span]:
    """(start, end, kind) of all pattern matches that are long enough; ``tokens`` are the text's distinct ones."""
    lowered, found = text.lower(), []
    long = any(len(t) >= 20 for t in tokens)
    for kind, (pattern, group, least) in PATTERNS.items():
        if any(name in lowered for name in _NAMES) if kind == "assign" else long:
            found += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def _slot(name: str, value: object) -> int:
    """A weight's place; those of neighbouring words fill the upper half."""
    place = zlib.crc32(f"{name}={value}".encode()) % (WEIGHTS // 2)
    return place + WEIGHTS // 2 if name.startswith("near") else place


def form(token: str) -> tuple:
    """What a token looks like: character classes in order, length and variety of characters."""
    if token.isalpha():
        shape = "lower" if token.islower() else "title" if token.istitle() else "upper" if token.isupper() else "mixed"
    else:
        shape = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "0", re.sub(r"[^\x00-\x7F]+", "x", token))))
        if len(shape) > 8:
            shape = "".join(sorted(set(shape))) + f" {min(len(shape).bit_length(), 8)}"
    return shape, min(len(token).bit_length(), 8), min(len(set(token)) // 4, 20)


def own_slots(form: tuple) -> list[int]:
    """Weights that a token of this form uses."""
    return [_slot("shape", form[:1]), _slot("size", form[:2]), _slot("varied", form[1:]), _slot("bias", "")]


#: Places of the neighbouring words looked at, relative to the token.
NEAR = (-3, -2, -1, 1)


def word_of(token: str) -> str:
    """A token as its neighbours see it."""
    word = token.lower()
    if len(word) > 64:
        return hashlib.sha256(word.encode("utf-8", "replace")).hexdigest()
    return word if word.isalpha() else re.sub(r"[0-9]", "0", word)


def near_slots(word: str) -> list[int]:
    """Weights that a word gives to its neighbours, one for each place in NEAR."""
    return [_slot(f"near{place}", word) for place in NEAR]


def file_slot(text: str) -> int:
    """Weight of the kind of file: how much of it looks like code or settings."""
    marks = sum(text.count(c) for c in "={};")
    return _slot("file", min((1000 * marks // max(len(text), 1)).bit_length(), 6))


def _secret(rng: random.Random) -> str:
    """A made-up random secret of a common form."""
    letters = string.ascii_letters + string.digits
    draw = lambda alphabet, low, high: "".join(rng.choices(alphabet, k=rng.randint(low, high)))
    return rng.choice(
        [
            lambda: draw("0123456789abcdef", 24, 64),
            lambda: "AKIA" + draw(string.ascii_uppercase + string.digits, 16, 16),
            lambda: draw(letters + "+/", 20, 60),
            lambda: rng.choice(["ghp_", "sk_live_", "xoxb-", "glpat-"]) + draw(letters, 20, 40),
            lambda: ".".join(draw(letters + "_-", 16, 40) for _ in range(3)),
        ]
    )()


def _password(rng: random.Random) -> str:
    """A made-up password of 8 to 11 letters and digits."""
    drawn = [rng.choice(string.ascii_letters), rng.choice(string.digits), *rng.choices(string.ascii_letters + string.digits, k=rng.randint(6, 9))]
    rng.shuffle(drawn)
    return "".join(drawn)


def _address(rng: random.Random, line: str) -> str:
    """A made-up url or file path from a line's words, which is no secret."""
    words = [t.lower() for t in TOKEN.findall(line) if t.isalpha() and len(t) < 20] or ["page"]
    parts = [rng.choice([rng.choice(words), f"{rng.choice(words)}-{rng.choice(words)}", str(rng.randint(1, 99999))]) for _ in range(rng.randint(1, 5))]
    host = rng.choice(["https://", "http://www.", "https://docs."]) + rng.choice(words) + rng.choice([".com", ".org", ".net", ".io"])
    return rng.choice([host, "", "/usr", "src"]) + "/" + "/".join(parts) + rng.choice(["", "", ".html", ".py", ".txt", "/"])


#: What stands around a password; short ones are told by it.
_PASSWORD_FRAMES = ["pwd: {}", "pwd={}", "pass: {}", 'db_pass = "{}"', "password is {}", "passphrase: {}", "login: admin pw: {}", "passcode = '{}'"]
_FRAMES = ['api_key = "{}"', "token: {}", "Authorization: Bearer {}", "export SECRET_KEY={}", "password={}", "client_secret: '{}'", "key {}", *["{}"] * 4]


def training_lines(texts: list[str], seed: int = 7) -> list[tuple[list[str], list[int], int]]:
    """(tokens, tags, file weight) of corpus lines: half with a made-up secret put in, a quarter with a url or path."""
    rng, out = random.Random(seed), []
    lines = [(line, file_slot(text)) for text in texts for line in text.split("\n") if line.strip()]
    rng.shuffle(lines)
    for n, (line, kind) in enumerate(lines[:TRAIN_LINES]):
        spans = [(a, b) for a, b, _ in pattern_spans(line, set(TOKEN.findall(line)))]
        at = rng.choice([0, *(m.end() for m in re.finditer(" ", line[:200])), min(len(line), 200)])
        if n % 4 == 0:
            line = f"{line[:at]} {_address(rng, line)} {line[at:]}"
            spans = [(a, b) for a, b, _ in pattern_spans(line, set(TOKEN.findall(line)))]
        elif n % 2:
            short = rng.random() < 0.3
            secret, frame = (_password(rng), rng.choice(_PASSWORD_FRAMES)) if short else (_secret(rng), rng.choice(_FRAMES))
            start = at + frame.index("{}")
            line, spans = f"{line[:at]}{frame.format(secret)} {line[at:]}", [(start, start + len(secret))]
        tokens, tags = [], []
        for m in TOKEN.finditer(line):
            inside = any(a < m.end() and m.start() < b for a, b in spans) and len(m[0]) > 5
            tags.append((INSIDE if tags and tags[-1] else BEGIN) if inside else OUTSIDE)
            tokens.append(m[0])
        first = max(0, min((i for i, t in enumerate(tags) if t), default=0) - TRAIN_TOKENS // 2)
        out.append((tokens[first : first + TRAIN_TOKENS], tags[first : first + TRAIN_TOKENS], kind))
    return out


def _slots(tokens: list[str], kind: int) -> np.ndarray:
    near = [near_slots(word_of(t)) for t in tokens]
    edge = near_slots("\n")
    around = [[near[i + p][k] if 0 <= i + p < len(near) else edge[k] for k, p in enumerate(NEAR)] for i in range(len(near))]
    return np.array([own_slots(form(t)) + a + [kind] for t, a in zip(tokens, around, strict=True)])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(lines: list[tuple[list[str], list[int], int]]) -> tuple[np.ndarray, np.ndarray]:
    """Weights (slot, tag) and transitions (tag, next tag), by gradient ascent on the tags' likelihood.

    Without lines nothing is ever tagged as a secret.
    """
    weights, moves = np.zeros((WEIGHTS, 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -20.0
    if not lines:
        weights[_slot("bias", "")] = 20.0, 0.0, 0.0
        return weights, moves
    long, n = TRAIN_TOKENS, len(lines)
    slots, tags, real = np.zeros((n, long, 9), np.int64), np.zeros((n, long), np.int64), np.zeros((n, long), bool)
    for i, (tokens, own, kind) in enumerate(lines):
        if tokens:
            slots[i, : len(tokens)], tags[i, : len(tokens)], real[i, : len(tokens)] = _slots(tokens, kind), own, True
    truth = np.eye(3)[tags] * real[..., None]
    pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    flat, pace = slots[real].ravel(), {}

    def climb(name: str, values: np.ndarray, gradient: np.ndarray) -> None:
        """One step of Adam's rule."""
        mean, square, n = pace.get(name, (0.0, 0.0, 0))
        mean, square, n = 0.9 * mean + 0.1 * gradient, 0.95 * square + 0.05 * gradient**2, n + 1
        pace[name] = mean, square, n
        values += RATE * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.95**n)) + 1e-8)

    for _ in range(STEPS):
        score = weights[slots].sum(axis=2)
        ahead, back = np.zeros((n, long, 3)), np.zeros((n, long, 3))
        ahead[:, 0] = score[:, 0] + np.array([0.0, 0.0, -20.0])
        for t in range(1, long):
            step = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(long - 2, -1, -1):
            step = _log_sum(moves + (score[:, t + 1] + back[:, t + 1])[:, None], 2)
            back[:, t] = np.where(real[:, t + 1, None], step, 0.0)
        total = _log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + back - total[:, None, None]) * real[..., None]
        both = ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None] - total[:, None, None, None]
        expected = (np.exp(np.minimum(both, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))
        off = np.repeat((truth - chance)[real], slots.shape[2], axis=0)
        gradient = np.column_stack([np.bincount(flat, off[:, k], WEIGHTS) for k in range(3)]) - 0.05 * weights
        climb("weights", weights, gradient)
        gradient = pairs - expected
        gradient[OUTSIDE, INSIDE] = 0.0
        climb("moves", moves, gradient)
    return weights, moves


def viterbi(score: np.ndarray, moves: np.ndarray) -> list[int]:
    """The best tags for token scores (token, tag)."""
    best, back = score[0] + np.array([0.0, 0.0, -20.0]), []
    for own in score[1:]:
        paths = best[:, None] + moves
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + own
    tags = [int(best.argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


class Tagger:
    """Finds secrets in whole texts.

    Scores are looked up by a token's form and by the words around it; words
    that training did not see tell nothing.
    """

    def __init__(self, weights: np.ndarray, moves: np.ndarray, words: list[str]):
        self.weights, self.moves = weights, moves
        self.near = np.array([np.zeros((len(NEAR), 3)), *(weights[near_slots(w)] for w in words)])
        self.words = {w: i for i, w in enumerate(words, 1)}
        self.edge = self.near[self.words.get("\n", 0)]
        #: The most that entering, staying in and leaving a secret can gain over staying outside, for one token.
        self.moved = max(0.0, float(moves.max() - moves[0, 0])) + max(0.0, float(moves[1:, 0].max() - moves[0, 0]))
        self.forms: dict[tuple, int] = {}
        self.own = np.zeros((0, 3))
        self.known: dict[str, int] = {}

    def _look_up(self, distinct: set[str]) -> None:
        """Remember the numbers of each token's form and word, joined in one."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        scores = []
        for token in [t for t in distinct if t not in self.known]:
            key = form(token)
            if key not in self.forms:
                self.forms[key] = len(self.forms)
                scores.append(self.weights[own_slots(key)].sum(axis=0))
            self.known[token] = self.forms[key] * len(self.near) + self.words.get(word_of(token), 0)
        if scores:
            self.own = np.vstack([self.own, scores])

    def spans(self, text: str, tokens: list[str], distinct: set[str]) -> list[tuple[int, int]]:
        """(start, end) of the secrets in ``text``, cut into ``tokens``.

        A token is scored with the words that stand around it.  Only lines
        with a token that could then be part of a secret need decoding.
        """
        if not tokens:
            return []
        self._look_up(distinct)
        forms, words = np.divmod(np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens)), len(self.near))
        breaks = np.array([t == "\n" for t in tokens]) if "\n" in distinct else np.zeros(len(tokens), bool)
        line = np.cumsum(breaks)
        score = self.own[forms] + self.weights[file_slot(text)]
        for k, place in enumerate(NEAR):
            other = np.arange(len(tokens)) + place
            inside = (other >= 0) & (other < len(tokens))
            other[~inside] = 0
            inside &= (line[other] == line) & ~breaks[other]
            score += np.where(inside[:, None], self.near[words[other], k], self.edge[k])
        suspects = (score[:, 1:].max(axis=1) - score[:, 0] > -self.moved) & ~breaks
        if not suspects.any():
            return []
        found, places = [], [m.span() for m in TOKEN.finditer(text)]
        for number in np.unique(line[suspects]).tolist():
            first, last = np.searchsorted(line, [number, number + 1]).tolist()
            first += int(breaks[first])
            for i, tag in enumerate(viterbi(score[first:last], self.moves), first):
                if tag == BEGIN:
                    found.append(places[i])
                elif tag == INSIDE:
                    found[-1] = (found[-1][0], places[i][1])
        return found


KINDS = (*PATTERNS, "field")


def find_spans(text: str, tagger: Tagger) -> list[Span]:
    """All secrets: every pattern match, and what the random field finds elsewhere."""
    tokens = TOKEN.findall(text)
    distinct = set(tokens)
    base = pattern_spans(text, distinct)
    more = [(a, b, "field") for a, b in tagger.spans(text, tokens, distinct) if not any(a < end and start < b for start, end, _ in base)]
    return sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterator[pa.RecordBatch], *model: object) -> Iterator[pa.RecordBatch]:
    tagger = Tagger(*model)
    for batch in batches:
        found = [find_spans(text or "", tagger) for text in batch.column("text").to_pylist()]
        counts = [pa.array([sum(s[2] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS]
        base = [_joined([s for s in spans if s[2] != "field"]) for spans in found]
        digests = pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *counts, digests, pa.array(map(_joined, found), pa.string())],
            names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
        )


def _training_texts(docs: DataFrame) -> list[str]:
    """At most TRAIN_DOCS distinct texts, chosen by hashes; only these go to the driver."""
    keyed = docs.where("text <> ''").select(F.xxhash64("doc_id").alias("place"), F.xxhash64("text").alias("key"), "text")
    chosen = keyed.select("place", "key").distinct().orderBy("place", "key").limit(TRAIN_DOCS).collect()
    if not chosen:
        return []
    of_key = {row.key: row.place for row in reversed(chosen)}
    texts = keyed.where(F.col("key").isin(list(of_key))).groupBy("key").agg(F.min("text").alias("text")).collect()
    return [row.text for row in sorted(texts, key=lambda row: (of_key[row.key], row.key))]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every row of ``docs`` (doc_id, text).

    Returns doc_id, a count for each kind, base_sha256 (digest of the pattern
    matches) and spans: kind:start:end, comma-joined in order of start, in
    code points.  The random field is trained on lines of a few hundred
    documents, chosen by a hash of their ids.  Null texts are empty; repeated
    rows are scanned one by one; an empty table gives an empty result.  Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = training_lines(_training_texts(docs))
    weights, moves = train(lines)
    words = sorted({word_of(t) for tokens, _, _ in lines for t in [*tokens, "\n"]})
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.mapInArrow(
        lambda batches: _scan(batches, weights, moves, words), f"doc_id long, {counts}, base_sha256 string, spans string"
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    found = find_secrets(read_table(spark, root, "documents"))
    return found.select(*(c for c in found.columns if c != "n_field"), "n_field")
