"""Find secrets in text by patterns and by a linear-chain conditional random field.

Three patterns find assignments, access keys and long hexadecimal strings.  The random field then
tags the tokens of the whole text as the begin of a secret, inside one or outside, from their shape,
the words before them and features of the file, and so finds secrets that no pattern describes.  It
learns from what the patterns found in the same corpus.  A secret holds no white space and has eight
characters or more, for the patterns and the field alike.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.records import as_records
from kiln.llm.words import Remembered
from kiln.tables import read_table
from kiln.workspace import write_step

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
#: Every match of the three holds a match of this one, which Arrow looks for in many texts at once.
ANY_PATTERN = "(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{32}"
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "field")
TOKEN = re.compile(r"[^\W_]+|[^\s]")
TOKEN_OR_END = re.compile(r"[^\W_]+|[^\s]|\n")
#: A secret has at least this many characters, so a shorter stretch between white space holds none.
MIN_SECRET = 8
STRETCH = re.compile(rf"\S{{{MIN_SECRET},}}")
#: A long token with both letters and digits, or one that changes between small and capital letters often.
UNSURE = re.compile(r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{16,}|(?:[a-z]+[A-Z]+){4,}")
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
CONSONANTS = re.compile("[b-df-hj-np-tv-xz]{5}", re.I)
TURN = re.compile("[a-z](?=[A-Z0-9])|[0-9](?=[A-Za-z])|[A-Z](?=[0-9])")
#: Bytes of text that are searched together; more would take more memory than they save time.
PART_BYTES = 1 << 20
#: Characters before a stretch in which its three preceding tokens are looked for.
CONTEXT = 48
SPANS = "array<struct<kind: string, start: int, end: int, value: int>>"


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of about ``PART_BYTES``, or of one longer text."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // PART_BYTES
    cuts = (np.flatnonzero(np.diff(part)) + 1).tolist()
    for start, end in zip([0, *cuts], [*cuts, len(texts)]):
        yield texts.slice(start, end - start)


def pattern_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret itself) of every pattern match, by start and then kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def pattern_spans_by_text(texts: pa.Array) -> list[list[tuple[str, int, int, int]]]:
    """:func:`pattern_spans` of each text; most texts have none, which one search over all of them tells."""
    matched = pc.match_substring_regex(texts, ANY_PATTERN).to_pylist()
    return [pattern_spans(text.as_py()) if has_match else [] for text, has_match in zip(texts, matched)]


def file_features(text: str) -> str:
    """How often a text holds marks of code and numbers."""
    return file_features_by_text(pa.array([text]))[0]


def file_features_by_text(texts: pa.Array) -> list[str]:
    """:func:`file_features` of each text."""
    chars = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    marks, numbers = (pc.count_substring_regex(texts, x).to_numpy() / chars for x in ("[={};]", "[0-9]+"))
    return [f"marks{sum(m > x for x in (0, .002, .01, .03))} numbers{sum(n > x for x in (.0005, .003, .01))}"
            for m, n in zip(marks.tolist(), numbers.tolist())]


def _shape(token: str) -> str:
    if not token[0].isalnum():
        return token
    if token.isalpha() and token[1:].islower() and (token[0].islower() or token[0].isupper()):
        kinds = "a" if token[0].islower() else "aA"
    else:
        kinds = "".join(k for k, test in (("a", str.islower), ("A", str.isupper), ("9", str.isdigit)) if any(map(test, token)))
    return f"{kinds}{min(len(token).bit_length(), 7)}"


def _traits(token: str) -> tuple[str, int, bool, int, bool]:
    """Shape of a token, how varied its characters are, if it is hexadecimal, how often its kind changes, if consonants pile up."""
    chars = set(token)
    turns = 0 if token[1:].islower() and token.isalpha() else min(8 * len(TURN.findall(token)) // len(token), 3)
    return (_shape(token), min(len(chars) * 4 // min(len(token), 16), 4), len(token) > 3 and chars <= HEX_DIGITS, turns,
            CONSONANTS.search(token) is not None)


def _own_features(traits: tuple[str, int, bool, int, bool]) -> list[str]:
    """Features of a token that depend on nothing else."""
    shape, variety, hexadecimal, turns, consonants = traits
    return [f"shape {shape}", f"variety {variety} {shape}", f"hex {hexadecimal} {shape}", f"turns {turns} {shape}",
            f"consonants {consonants} {shape}"]


def token_features(tokens: list[str], before: str, file: str) -> list[list[str]]:
    """Features of each token of a stretch: its own first, then those of its surroundings."""
    earlier = TOKEN.findall(before.lower())[-3:]
    shapes = [_shape(t) for t in tokens]
    rows = []
    for k, token in enumerate(tokens):
        last = (earlier + [t.lower() for t in tokens[max(0, k - 3):k]])[-3:]
        rows.append([*_own_features(_traits(token)),
                     f"left {shapes[k - 1] if k else ''} {shapes[k]}", f"right {shapes[k + 1] if k + 1 < len(tokens) else ''} {shapes[k]}",
                     f"length {min(sum(map(len, tokens)).bit_length(), 8)}",
                     *[f"before{n} {word}" for n, word in enumerate(reversed(last))], *file.split()])
    return rows


#: Features of a token and its stretch alone, which stay when the surroundings are blanked.
OWN_FEATURES = 8
OUTSIDE, BEGIN, INSIDE = range(3)


@dataclass(frozen=True)
class SecretField:
    """Weights of a conditional random field over the tags outside, begin and inside."""

    features: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def scores(self, rows: list[list[str]]) -> np.ndarray:
        return np.array([self.emission[[self.features[f] for f in row if f in self.features]].sum(axis=0) for row in rows])

    def tags(self, rows: list[list[str]]) -> list[int]:
        """Most likely tags (Viterbi).  A stretch starts outside."""
        best, back = np.array([0.0, -np.inf, -np.inf]), []
        for score in self.scores(rows):
            ways = best[:, None] + self.transition
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        tags = [int(best.argmax())]
        for step in reversed(back[1:]):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


class Tagger:
    """Tags whole texts with a random field.

    The features' weights lie in tables.  The texts of a part share the work: each distinct stretch
    between white space is cut into tokens once, all tokens are scored at once, and all stretches go
    through the Viterbi steps together.
    """

    def __init__(self, field: SecretField):
        self.field = field
        split = [(name.split(" "), field.emission[k]) for name, k in field.features.items()]
        self.shapes = {"": 0} | {name[1]: k for k, name in enumerate((n for n, _ in split if n[0] == "shape"), 1)}
        self.words = {word: k for k, word in enumerate(sorted({n[1] for n, _ in split if n[0].startswith("before")}), 1)}
        size = len(self.shapes) + 1
        self.beside = {"left": np.zeros((size, size, 3)), "right": np.zeros((size, size, 3))}
        self.before = np.zeros((3, len(self.words) + 1, 3))
        self.length = np.zeros((9, 3))
        for name, weight in split:
            if name[0] in self.beside:
                self.beside[name[0]][self.shapes[name[1]], self.shapes[name[2]]] = weight
            elif name[0].startswith("before"):
                self.before[int(name[0][-1]), self.words[name[1]]] = weight
            elif name[0] == "length":
                self.length[int(name[1])] = weight
        self.looks: dict[tuple, int] = {}
        self.look_shape, self.look_score = np.zeros(0, dtype=int), np.zeros((0, 3))
        self.look_of = Remembered(self._look, most_bytes=32 << 20)

    def _look(self, token: str) -> int:
        """Number of a token's look, that is of its traits."""
        traits = _traits(token)
        look = self.looks.get(traits)
        if look is None:
            own = [self.field.features[f] for f in _own_features(traits) if f in self.field.features]
            look = self.looks[traits] = len(self.looks)
            self.look_shape = np.append(self.look_shape, self.shapes.get(traits[0], len(self.shapes)))
            self.look_score = np.vstack([self.look_score, self.field.emission[own].sum(axis=0)])
        return look

    def secrets(self, text: str) -> list[tuple[int, int]]:
        """Start and end of every secret in a text."""
        return self.secrets_by_text(pa.array([text]))[0]

    def secrets_by_text(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """Start and end of every secret in each of the texts, none of which is null."""
        found: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        by_text = pc.utf8_split_whitespace(texts)
        coded = by_text.flatten().dictionary_encode()
        kind = coded.indices.to_numpy()  # of each stretch, the number of its distinct string
        chars = pc.utf8_length(coded.dictionary).to_numpy()
        is_long = chars >= MIN_SECRET  # only these can be secrets; the others are words before them
        if not is_long.any():
            return found
        # Tokens of the distinct strings, one string after the other; a line break ends each.
        lines = pc.binary_join_element_wise(coded.dictionary, "", "\n")
        tokens = TOKEN_OR_END.findall("".join(lines.to_numpy(zero_copy_only=False)))
        ends = np.flatnonzero(np.fromiter(map("\n".__eq__, tokens), bool, len(tokens)))
        firsts = np.append(0, ends[:-1] + 1)
        counts = ends - firsts
        scored = np.repeat(is_long, counts + 1)
        scored[ends] = False
        word = np.fromiter(map(self.words.get, map(str.lower, tokens), repeat(0)), int, len(tokens))
        look = np.zeros(len(tokens), dtype=int)
        look[scored] = np.fromiter(map(self.look_of.__getitem__, compress(tokens, scored)), int, np.count_nonzero(scored))
        # Tokens of the texts, as places in those lists.
        size = counts[kind]
        ends = np.cumsum(size)
        place = np.arange(ends[-1]) + np.repeat(firsts[kind] - (ends - size), size)
        used = np.flatnonzero(scored[place])
        stretch = np.repeat(np.arange(len(kind)), size)[used]
        first_stretch = by_text.offsets.to_numpy()
        text = np.searchsorted(first_stretch, stretch, side="right") - 1
        text_start = np.append(0, ends)[first_stretch[text]]

        file = np.array([self.field.emission[[self.field.features[f] for f in x.split() if f in self.field.features]].sum(axis=0)
                         for x in file_features_by_text(texts)])
        look = look[place[used]]
        shape = self.look_shape[look]
        opens = np.append(True, stretch[1:] != stretch[:-1])
        closes = np.append(opens[1:], True)
        shapes = len(self.shapes) + 1
        score = self.look_score.take(look, axis=0)
        score += self.beside["left"].reshape(-1, 3).take(np.where(opens, 0, np.roll(shape, 1)) * shapes + shape, axis=0)
        score += self.beside["right"].reshape(-1, 3).take(np.where(closes, 0, np.roll(shape, -1)) * shapes + shape, axis=0)
        score += self.length.take(np.minimum(np.frexp(chars[kind[stretch]])[1], 8), axis=0) + file.take(text, axis=0)
        for n in range(3):
            before = used - 1 - n
            score += self.before[n].take(np.where(before >= text_start, word[place[np.maximum(before, 0)]], 0), axis=0)
        tags = self._tags(score, np.flatnonzero(opens), np.flatnonzero(closes) + 1)

        begins = np.flatnonzero(tags == BEGIN)
        breaks = np.append(np.flatnonzero(tags != INSIDE), len(tags))
        lasts = breaks[np.searchsorted(breaks, begins, side="right")] - 1
        length = np.fromiter(map(len, tokens), int, len(tokens))[place[used]]
        end = np.cumsum(length)
        start = end - length
        nth = np.cumsum(opens) - 1  # of the long stretches of all texts
        stretch_start = start[opens][nth[begins]]
        nth_in_text = nth[begins] - nth[np.searchsorted(text, text[begins])]
        known, places = -1, []
        for of, n, first, last in zip(text[begins].tolist(), nth_in_text.tolist(), (start[begins] - stretch_start).tolist(),
                                      (end[lasts] - stretch_start).tolist()):
            if of != known:
                known, places = of, [m.start() for m in STRETCH.finditer(texts[of].as_py())]
            found[of].append((places[n] + first, places[n] + last))
        return found

    def _tags(self, score: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Most likely tags of stretches, as :meth:`SecretField.tags` finds them one by one."""
        tags = np.zeros(len(score), dtype=int)
        # A tag other than outside changes two transitions at most; where no token makes up for them, all are outside.
        gain = np.maximum(score[:, BEGIN], score[:, INSIDE]) - score[:, OUTSIDE]
        unsure = np.maximum.reduceat(gain, first) >= -2 * (self.field.transition.max() - self.field.transition[OUTSIDE, OUTSIDE])
        first, end = first[unsure], end[unsure]
        if not len(first):
            return tags
        order = np.argsort(first - end, kind="stable")
        first, count = first[order], (end - first)[order]
        going = np.searchsorted(-count, -np.arange(count[0]), side="left")  # stretches with more than k tokens
        best, back = np.tile([0.0, -np.inf, -np.inf], (len(first), 1)), []
        for k, n in enumerate(going):
            ways = best[:n, :, None] + self.field.transition
            back.append(ways.argmax(axis=1))
            best[:n] = ways.max(axis=1) + score[first[:n] + k]
        tags[first + count - 1] = best.argmax(axis=1)
        for k in range(len(going) - 1, 0, -1):
            at = first[:going[k]] + k
            tags[at - 1] = back[k][np.arange(going[k]), tags[at]]
        return tags


def train_field(stretches: list[tuple[list[list[str]], list[int]]], rounds: int = 60, decay: float = 0.02) -> SecretField:
    """Fit the weights to tagged stretches by gradient ascent on their conditional likelihood.

    Every stretch is also shown with its surroundings blanked, so shape alone can tell a secret.
    """
    seen = stretches + [([row[:OWN_FEATURES] for row in rows], tags) for rows, tags in stretches]
    names = sorted({f for rows, _ in seen for row in rows for f in row})
    index = {name: k for k, name in enumerate(names)}
    barred = np.zeros((3, 3))
    barred[OUTSIDE, INSIDE] = -1e9
    if not seen:
        return SecretField({}, np.zeros((0, 3)), barred)
    seen.sort(key=lambda s: -len(s[1]))
    sizes = np.array([len(tags) for _, tags in seen])
    real = np.arange(sizes[0]) < sizes[:, None]
    going = real.sum(axis=0)  # the first so many have a token at each place
    width = max(len(row) for rows, _ in seen for row in rows)
    used = np.full((sizes.sum(), width), len(names))
    for k, row in enumerate(row for rows, _ in seen for row in rows):
        used[k, :len(row)] = [index[f] for f in row]
    eye = np.eye(3)
    gold = np.concatenate([tags for _, tags in seen])
    previous = np.concatenate([[OUTSIDE, *tags[:-1]] for _, tags in seen])
    weights, moves = np.zeros((len(names) + 1, 3)), np.zeros((3, 3))
    speed, move_speed = np.full_like(weights, 1e-6), np.full((3, 3), 1e-6)
    gold_moves = np.zeros((3, 3))
    np.add.at(gold_moves, (previous, gold), 1)
    emit, forward, backward = (np.ones((*real.shape, 3)) for _ in range(3))
    for _ in range(rounds):
        score = weights[used].sum(axis=1)
        step = np.exp(moves + barred)
        emit[real] = np.exp(score - score.max(axis=1, keepdims=True))
        state = np.tile(eye[OUTSIDE], (len(seen), 1))
        for k, n in enumerate(going):
            state = (state[:n] @ step) * emit[:n, k]
            state /= state.sum(axis=1, keepdims=True)
            forward[:n, k] = state
        for k in range(len(going) - 2, -1, -1):
            n = going[k + 1]
            after = (backward[:n, k + 1] * emit[:n, k + 1]) @ step.T
            backward[:n, k] = after / after.sum(axis=1, keepdims=True)
        chance = (forward * backward)[real]
        chance /= chance.sum(axis=1, keepdims=True)
        before = np.concatenate([np.tile(eye[OUTSIDE], (len(seen), 1, 1)), forward[:, :-1]], axis=1)[real]
        pair = before[:, :, None] * step * (emit * backward)[real][:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        wrong = eye[gold] - chance
        slope = np.stack([np.bincount(used.ravel(), np.repeat(wrong[:, t], width), len(names) + 1)
                          for t in range(3)], axis=1) - decay * weights
        slope[-1] = 0
        move_slope = gold_moves - pair.sum(axis=0) - decay * moves
        speed += slope**2
        move_speed += move_slope**2
        weights += 0.3 * slope / np.sqrt(speed)
        moves += 0.3 * move_slope / np.sqrt(move_speed)
    return SecretField(index, weights[:-1], moves + barred)


def _tagged(text: str, before: str, file: str, secrets: list[tuple[int, int]]) -> tuple[list[list[str]], list[int]]:
    """Features and true tags of a stretch whose secrets stand at the given places."""
    tokens, tags = list(TOKEN.finditer(text)), []
    for token in tokens:
        held = any(start < token.end() and token.start() < end for start, end in secrets)
        tags.append(OUTSIDE if not held else INSIDE if tags and tags[-1] != OUTSIDE else BEGIN)
    return token_features([t[0] for t in tokens], before, file), tags


def _secrets_by_stretch(text: str, spans: list[tuple[str, int, int, int]], max_chars: int) -> dict[int, list[tuple[int, int]]]:
    """Places of the pattern matches within their stretch, by its start, if that is at most ``max_chars`` before."""
    found: dict[int, list[tuple[int, int]]] = {}
    for _, _, end, value in spans:
        head = text[max(0, value - max_chars):value]
        start = value - (len(head.split()[-1]) if head and not head[-1].isspace() else 0)
        found.setdefault(start, []).append((value - start, end - start))
    return found


def sample_stretches(texts: DataFrame, most: dict[bool, int], max_chars: int = 100) -> DataFrame:
    """Distinct stretches of the texts with a pattern match (``matched``) and without, of each kind those with the lowest hash.

    Tasks keep the lowest of each kind only, so the sample has secrets however rare they are.
    """
    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bool, dict[str, tuple]] = {True: {}, False: {}}
        limit = {True: 1 << 32, False: 1 << 32}

        def trim(matched: bool) -> None:
            rows = sorted(kept[matched].items(), key=lambda x: (x[1][0], x[0]))[:most[matched]]
            kept[matched] = dict(rows)
            if len(rows) == most[matched]:
                limit[matched] = rows[-1][1][0]

        parts = (part for batch in batches for part in _parts(batch.column(0).fill_null("")))
        for texts in parts:
            for text, spans, file in zip(texts.to_pylist(), pattern_spans_by_text(texts), file_features_by_text(texts)):
                known = _secrets_by_stretch(text, spans, max_chars)
                for match in STRETCH.finditer(text):
                    stretch, start = match[0], match.start()
                    secrets = known.get(start, [])
                    matched = bool(secrets)
                    key = zlib.crc32(stretch.encode())
                    if key > limit[matched] or len(stretch) > max_chars or not matched and UNSURE.search(stretch):
                        continue
                    row = (key, text[max(0, start - CONTEXT):start], file, secrets)
                    kept[matched][stretch] = min(row, kept[matched].get(stretch, row))
                    if len(kept[matched]) >= 2 * most[matched]:
                        trim(matched)
        for matched in kept:
            trim(matched)
            rows = [{"matched": matched, "text": text, "hash": key, "before": before, "file": file,
                     "secrets": [{"start": a, "end": b} for a, b in secrets]}
                    for text, (key, before, file, secrets) in kept[matched].items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("matched", pa.bool_()), ("text", pa.string()), ("hash", pa.int64()), ("before", pa.string()), ("file", pa.string()),
                ("secrets", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    parts = write_step(texts.mapInArrow(lowest, "matched boolean, text string, hash long, before string, file string, "
                                                "secrets array<struct<start: int, end: int>>"), "sampled-stretches")
    each = parts.groupBy("matched", "text").agg(F.min(F.struct("hash", "before", "file", "secrets")).alias("row"))
    picked = [each.filter(F.col("matched") == matched).select("text", "row.*").orderBy("hash", "text").limit(n)
              for matched, n in most.items()]
    return picked[0].union(picked[1])


def fit_secrets(texts: DataFrame, max_secrets: int = 1500, max_others: int = 6000) -> SecretField:
    """Train on distinct stretches of the only column, tagged by the pattern matches in them.

    Each stretch with a secret is shown again with the secret redrawn from letters and digits or from
    letters alone, in its place and bare, as the patterns know few alphabets and surroundings.
    Unmatched stretches that look random may be secrets themselves and teach nothing.  The others are
    also joined to compounds, as long words are rare and length alone makes no secret.  The two bounds
    limit what the Spark driver receives.
    """
    random, tagged, words = Random(7), [], []
    for row in sample_stretches(texts, {True: max_secrets, False: max_others}).collect():
        secrets = [(x.start, min(x.end, len(row.text))) for x in row.secrets]
        tagged.append(_tagged(row.text, row.before, row.file, secrets))
        if secrets:
            start, end = secrets[0]
            for letters in (string.ascii_letters + string.digits, string.ascii_letters):
                drawn = "".join(random.choices(letters, k=random.randint(16, 44)))
                tagged.append(_tagged(row.text[:start] + drawn + row.text[end:], row.before, row.file, [(start, start + len(drawn))]))
                tagged.append(_tagged(drawn, "", row.file, [(0, len(drawn))]))
        else:
            words += [(word, row) for word in TOKEN.findall(row.text) if word.isalpha()]
    for word, row in words[::2]:
        more = [random.choice(words)[0] for _ in range(random.randint(1, 3))]
        tagged.append(_tagged(word + "".join(map(random.choice((str.lower, str.capitalize)), more)), row.before, row.file, []))
    return train_field(tagged)


def all_spans(texts: pa.Array, tagger: Tagger) -> Iterator[list[tuple[str, int, int, int]]]:
    """For each text the pattern matches, and secrets of the random field that overlap none."""
    for spans, secrets in zip(pattern_spans_by_text(texts), tagger.secrets_by_text(texts)):
        covered = np.zeros(max((end for _, _, end, _ in spans), default=0), dtype=bool)
        for _, start, end, _ in spans:
            covered[start:end] = True
        more = [("field", start, end, start) for start, end in secrets
                if end - start >= MIN_SECRET and not covered[start:end].any()]
        yield sorted(spans + more, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets_of(text: str | Column, field: SecretField) -> Column:
    """Column of :func:`all_spans`; none for a null text."""
    shared = SparkSession.active().sparkContext.broadcast(field)

    @F.arrow_udf(SPANS)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = Tagger(shared.value)
        for texts in batches:
            rows = [[dict(zip(("kind", "start", "end", "value"), s)) for s in spans]
                    for part in _parts(texts.fill_null("")) for spans in all_spans(part, tagger)]
            yield pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), *[(x, pa.int32()) for x in ("start", "end", "value")]])))
    return of(text)


def find_secrets(df: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add ``into``, the secrets of every whole text: kind, start, end and start of the secret itself.

    Positions count code points and ends are exclusive.  Null and empty texts have none.  A column
    named ``into`` is replaced and all others stay.  ``df`` should be a saved table, as it is read
    twice: to learn, and to tag.
    """
    field = fit_secrets(df.select(text))
    return as_records(df, into).select("record.*", secrets_of(F.col(f"record.{text}"), field).alias(into))


def redact(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask``; what names it, such as ``token =``, stays."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def cut(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["value"] - state["at"])
        return F.when(span["value"] < state["at"], F.struct(
            state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at"))).otherwise(
            F.struct(F.concat(state["done"], kept, F.lit(mask)).alias("done"), span["end"].alias("at")))

    by_value = F.array_sort(F.transform(secrets, lambda x: F.struct(x["value"].alias("value"), x["end"].alias("end"))))
    whole = F.aggregate(by_value, start, cut, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, whole).otherwise(text).alias("redacted")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, all spans, and a checksum of the pattern matches."""
    found = find_secrets(read_table(spark, data_dir, "documents", "doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    kinds = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *[c for kind, c in zip(KINDS, kinds) if kind != "field"],
                        F.sha2(listed(F.filter("secrets", lambda x: x["kind"] != "field")), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"), count("field").alias("n_field"))
