"""Personal data and secrets found by a semi-Markov conditional random field.

The field scores whole candidate segments of up to ``LONGEST`` words: their shape, length,
digits and the words before them. Dynamic programming over the bounded segments chooses
boundaries and kinds together. Spans of fixed formats (see patterns) are always reported;
the field adds segments elsewhere, such as keys and passwords, which have no fixed format.

A segment starts and ends with a word that holds a digit or an at sign, or is a value assigned
to a name such as password, so each text is reduced to the windows around such words. The field is trained on at most
``TRAINING_WINDOWS`` windows, tagged with the formatted spans, with access keys and with values
assigned to names such as password or token.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateframe.llm.blocks import text_blocks
from rateframe.llm.patterns import KINDS, Span, formatted_spans, passes_luhn
from rateframe.sources.tables import table_path

ALL_KINDS = (*KINDS, "secret")
LONGEST = 6
MARGIN = 40
BUCKETS = 1 << 12
TRAINING_WINDOWS = 1500
_MARK = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_EDGES = "\"'`<>[]{},;:!?."
_ACCESS_KEY = re.compile(r"\b([A-Z]{4}[A-Z0-9]{16})\b")
_ASSIGNED = re.compile(r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\s*[=:]\s*[\"']?([^\s\"',;]{6,})")
_SECRET_NAMES = ("passw", "secret", "token", "api")


def assigned_values(text: str) -> list[tuple[int, int]]:
    """Start and end of every value assigned to the name of a secret."""
    lower = text.lower()
    if not any(name in lower for name in _SECRET_NAMES):  # much faster than the pattern
        return []
    spans = [(match.start(1), match.start(1) + len(match[1].rstrip(_EDGES))) for match in _ASSIGNED.finditer(text)]
    return [span for span in spans if span[0] < span[1]]


def marked_windows(text: str) -> list[tuple[int, int]]:
    """Stretches of whole words around every digit, at sign or value of a secret's name."""
    windows: list[tuple[int, int]] = []
    values = assigned_values(text)[::-1]

    def following(place: int) -> tuple[int, int] | None:
        while values and values[-1][0] < place:
            values.pop()
        match = _MARK.search(text, place)
        return min(([match.span()] if match else []) + values[-1:], default=None)

    mark = following(0)
    while mark:
        start, end = max(0, mark[0] - MARGIN), min(len(text), mark[1] + MARGIN)
        while start and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        if windows and start <= windows[-1][1]:
            windows[-1] = (windows[-1][0], end)
        else:
            windows.append((start, end))
        mark = following(end)
    return windows


def _segments(text: str) -> tuple[list[tuple[int, int]], dict[tuple[int, int], tuple[int, int, np.ndarray]]]:
    """The words of a window, and for each candidate (first word, words) its offsets and features."""
    words = [match.span() for match in _WORD.finditer(text)]
    candidates = {}
    values = {}  # by the word that holds them
    for value in assigned_values(text):
        values[bisect_right(words, (value[0], len(text))) - 1] = value
    marked = [place in values or bool(_MARK.search(text, *word)) for place, word in enumerate(words)]
    for first in range(len(words)):
        for count in range(1, min(LONGEST, len(words) - first) + 1):
            if not (marked[first] and marked[first + count - 1]):
                continue
            start, end = words[first][0], words[first + count - 1][1]
            if count == 1 and first in values:
                start, end = values[first]
                candidates[first, count] = start, end, _features(text[start:end], text[words[first][0]:start], text[: words[first][0]], count, True)
                continue
            while start < end and text[start] in _EDGES:
                start += 1
            while end > start and text[end - 1] in _EDGES:
                end -= 1
            own = text[start:end]
            if "=" in own[:-1] and count == 1:  # of name=value only the value is at stake
                start += own.rindex("=", 0, -1) + 1
                own = text[start:end].lstrip("\"'")
                start = end - len(own)
            candidates[first, count] = start, end, _features(own, text[words[first][0]:start], text[: words[first][0]], count)
    return words, candidates


def _features(own: str, within: str, before: str, count: int, assigned: bool = False) -> np.ndarray:
    digits, letters = sum(map(str.isdigit, own)), sum(map(str.isalpha, own))
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", "9", own[:200]))
    mixed = len(re.findall(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])", own[:200]))
    known = ["always", f"words {count}", f"shape {shape[:16]}", f"digits {min(digits, 20)}", f"length {min(len(own) // 4, 12)}",
             f"plain {own.isalnum()} {min(len(own) // 8, 4)} {min(mixed, 3)} {letters > 0}", f"start {own[:1] if not own[:1].isalnum() else ''}",
             f"luhn {letters == 0 and 16 <= digits <= 19 and passes_luhn(re.sub('[^0-9]', '', own))}",
             f"named {within[-1:] in ('=', chr(34)) or before.rstrip()[-1:] == '='}", f"at {'@' in own} {'.' in own}", f"assigned {assigned}"]
    return np.array([zlib.crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS for feature in known])


class SegmentField:
    """Weights of every feature for every kind, and inference over the candidate segments."""

    def __init__(self):
        self.weights = np.zeros((BUCKETS, len(ALL_KINDS)))

    def best(self, text: str) -> list[Span]:
        """The segments and kinds of highest total score; words outside them score 0."""
        words, candidates = _segments(text)
        total, back = [0.0] * (len(words) + 1), [None] * (len(words) + 1)
        for last in range(1, len(words) + 1):
            total[last] = total[last - 1]
            for count in range(1, min(LONGEST, last) + 1):
                if found := candidates.get((last - count, count)):
                    scores = self.weights[found[2]].sum(axis=0)
                    kind = int(scores.argmax())
                    if total[last - count] + scores[kind] > total[last]:
                        total[last], back[last] = total[last - count] + scores[kind], (count, ALL_KINDS[kind], *found[:2])
        chosen, last = [], len(words)
        while last:
            if back[last]:
                chosen.append(back[last][1:])
            last -= back[last][0] if back[last] else 1
        return chosen[::-1]

    def train(self, windows: list[str], epochs: int = 5, rate: float = 0.2) -> SegmentField:
        """Maximise the likelihood of the tagged segments, by forward-backward over segments."""
        prepared = []
        for text in windows:
            words, candidates = _segments(text)
            tagged = {(start, end): ALL_KINDS.index(kind) for kind, start, end in tagged_spans(text)}
            places = list(candidates)
            if places:
                gold = np.array([tagged.get(candidates[place][:2], -1) for place in places])
                prepared.append((len(words), places, np.stack([candidates[place][2] for place in places]), gold))
        squares, chance = np.full_like(self.weights, 0.1), np.random.default_rng(3)
        for _ in range(epochs):
            for at in chance.permutation(len(prepared)):
                length, places, features, gold = prepared[at]
                odds = np.exp(np.clip(self.weights[features].sum(axis=1), -30, 30))
                sums = odds.sum(axis=1)
                forward, backward = np.zeros(length + 1), np.zeros(length + 1)
                forward[0] = backward[length] = 1
                ends: dict[int, list[int]] = {}
                starts: dict[int, list[int]] = {}
                for place, (first, count) in enumerate(places):
                    ends.setdefault(first + count, []).append(place)
                    starts.setdefault(first, []).append(place)
                for word in range(1, length + 1):
                    forward[word] = forward[word - 1] + sum(forward[places[p][0]] * sums[p] for p in ends.get(word, ()))
                for word in range(length - 1, -1, -1):
                    backward[word] = backward[word + 1] + sum(backward[sum(places[p])] * sums[p] for p in starts.get(word, ()))
                reach = np.array([forward[first] * backward[first + count] for first, count in places]) / forward[length]
                gradient = -odds * reach[:, None]
                gradient[np.flatnonzero(gold >= 0), gold[gold >= 0]] += 1
                step = np.repeat(gradient, features.shape[1], axis=0)
                np.add.at(squares, features.ravel(), step ** 2)
                np.add.at(self.weights, features.ravel(), rate * step / np.sqrt(squares[features.ravel()]))
        return self


def tagged_spans(text: str) -> list[Span]:
    """Training tags: formatted spans, access keys, and values assigned to names of secrets."""
    formatted = formatted_spans(text)
    secrets = [("secret", *span) for span in [*assigned_values(text), *(match.span(1) for match in _ACCESS_KEY.finditer(text))]]
    return formatted + [span for span in secrets if not _touches(span, formatted)]


def _touches(span: Span, others: list[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)


def all_spans(text: str, field: SegmentField) -> tuple[list[Span], list[Span]]:
    """Formatted spans, and those with the field's added, by kind, then start."""
    if not _MARK.search(text) and not assigned_values(text):
        return [], []
    formatted = formatted_spans(text)
    added = [(kind, start + low, start + high) for start, end in marked_windows(text) for kind, low, high in field.best(text[start:end])]
    every = formatted + [span for span in added if not _touches(span, formatted)]
    return formatted, sorted(every, key=lambda span: (ALL_KINDS.index(span[0]), span[1]))


def fit_field(documents: DataFrame, key: str = "doc_id", text: str = "text", windows: int = TRAINING_WINDOWS) -> SegmentField:
    """Train on the first ``windows`` distinct windows of the corpus in the order of their hashes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches, text):
            found = [one[start:end] for one in texts for start, end in marked_windows(one) if end - start < 20 * MARGIN]
            yield pa.RecordBatch.from_pydict({"part": pa.array(found, pa.string())})

    parts = documents.select(text).mapInArrow(cut, "part string").distinct()
    sample = parts.orderBy(F.xxhash64("part"), "part").limit(windows).collect()
    return SegmentField().train([row.part for row in sample])


def find_personal_data(documents: DataFrame, field: SegmentField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``formatted`` and ``spans`` of every row: arrays of kind, start and end in code
    points of the whole text, by kind, then start. Null and empty texts have none. Other
    columns are not read."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            both = [[[dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans] for spans in all_spans(one, field)] for one in texts]
            yield pa.RecordBatch.from_arrays([part.column(key), *(pa.array(column, kind) for column in zip(*both, strict=True))],
                                             names=[key, "formatted", "spans"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return documents.select(key, text).mapInArrow(found, f"{key} {dict(documents.dtypes)[key]}, formatted {spans}, spans {spans}")


def mask_personal_data(documents: DataFrame, field: SegmentField, text: str = "text") -> DataFrame:
    """``documents`` with every span of ``text`` replaced by its kind in angle brackets.

    Of spans that overlap the first one names the whole stretch. Null texts stay null."""
    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            clean = [None if null else _masked(one, all_spans(one, field)[1])
                     for one, null in zip(texts, part.column(text).is_null().to_pylist(), strict=True)]
            yield part.set_column(part.schema.get_field_index(text), text, pa.array(clean, pa.string()))

    return documents.mapInArrow(masked, T.StructType(documents.schema.fields))


def _masked(text: str, spans: list[Span]) -> str:
    pieces, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if start >= done:
            pieces += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*pieces, text[done:]])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of formatted personal data in every document, and all spans found in it."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_personal_data(documents, fit_field(documents))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    counts = [F.size(F.array_remove(F.transform("formatted.kind", lambda found: found == F.lit(kind)), False)).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("formatted").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
