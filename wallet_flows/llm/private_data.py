"""Finds e-mail and IP addresses, card and phone numbers in texts.

Fixed patterns give the base spans. A character-level bidirectional LSTM with a CRF layer,
trained in numpy from labelled spans, adds what looks alike but breaks a pattern. It reads
the stretches around digits and at signs, which all four kinds have, in whole words and overlapping
windows; the scores of a stretch's windows are averaged and decoded as one, so no window
border cuts or doubles a span.

Cases: a null or empty text has no spans. Without labelled spans the model adds nothing.
Repeated rows are searched alike; an empty table gives an empty result. Positions count code
points, ends are exclusive. Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallet_flows.llm.columns import sample_rows

KINDS = ["email", "ip", "card", "phone"]
# Documents whose spans train the model, and the training steps.
SAMPLE_DOCS, STEPS = 3_000, 250
# Characters of a window, between window starts, and read on both sides of a digit or at sign.
WINDOW, STRIDE, REACH = 64, 32, 20
HIDDEN = 12

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_WORD_REST = re.compile(r"\S*")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (1 + i % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the fixed patterns, by kind and start."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = last + len(text[last:at].rstrip(_LOCAL)) if domain else at
        if start < at:
            spans.append((0, start, domain.end()))
            last = domain.end()
        else:
            last = at + 1
        at = text.find("@", last)
    if not re.search("[0-9]", text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((3, *m.span()))
    return spans


# Characters that the model tells apart; others are a lower-case letter, an upper-case letter or something else.
_SIGNS = " \n@.-+()_%:,/\"'"


def codes(text: str) -> np.ndarray:
    """The model's code of each character: 0 pads, 1 is a digit."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.full(len(points), 4, np.int64)
    out[(points >= 97) & (points <= 122) | (points > 191)] = 2
    out[(points >= 65) & (points <= 90)] = 3
    out[(points >= 48) & (points <= 57)] = 1
    for k, sign in enumerate(_SIGNS):
        out[points == ord(sign)] = 5 + k
    return out


N_CODES, N_TAGS = 5 + len(_SIGNS), 1 + len(KINDS)


def _sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x, axis):
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """The network: an LSTM each way over the characters, a linear layer, and CRF transitions between tags."""

    def __init__(self):
        rng = np.random.default_rng(10)
        small = lambda *shape: rng.normal(0, 0.3, shape)
        self.weights = {"out": small(2 * HIDDEN, N_TAGS), "out_bias": np.zeros(N_TAGS), "moves": np.zeros((N_TAGS, N_TAGS))}
        for way in ("f", "b"):
            self.weights |= {way + "x": small(N_CODES, 4 * HIDDEN), way + "h": small(HIDDEN, 4 * HIDDEN)}
        self.trained = False

    def _run(self, way: str, x: np.ndarray, keep: bool):
        """Hidden states of one direction for codes x (batch x time), and what the backward pass needs."""
        n, steps = x.shape
        h = c = np.zeros((n, HIDDEN))
        states, memory = np.zeros((steps, n, HIDDEN)), []
        for t in range(steps):
            z = self.weights[way + "x"][x[:, t]] + h @ self.weights[way + "h"]
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o, g = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :], np.tanh(z[:, 3 * HIDDEN :])
            before, c = (h, c), f * c + i * g
            h = o * np.tanh(c)
            states[t] = h
            if keep:
                memory.append((before, i, f, o, g, c))
        return states, memory

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores, time x batch x tags."""
        both = np.concatenate([self._run("f", x, False)[0], self._run("b", x[:, ::-1], False)[0][::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"]

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags under the CRF, and its gradients."""
        w, (n, steps) = self.weights, x.shape
        runs = {"f": self._run("f", x, True), "b": self._run("b", x[:, ::-1], True)}
        both = np.concatenate([runs["f"][0], runs["b"][0][::-1]], axis=2)
        scores = both @ w["out"] + w["out_bias"]
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + w["moves"], 1)
        for t in range(steps - 2, -1, -1):
            back[t] = _log_sum(w["moves"] + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        right, rows = tags.T, np.arange(n)
        gold = np.take_along_axis(scores, right[:, :, None], 2).sum(axis=(0, 2)) + w["moves"][right[:-1], right[1:]].sum(axis=0)
        d_scores = np.exp(ahead + back - total[None, :, None])
        np.put_along_axis(d_scores, right[:, :, None], np.take_along_axis(d_scores, right[:, :, None], 2) - 1, 2)
        pairs = np.exp(ahead[:-1, :, :, None] + w["moves"] + (scores[1:] + back[1:])[:, :, None, :] - total[None, :, None, None])
        out = {"moves": pairs.sum(axis=(0, 1))}
        np.add.at(out["moves"], (right[:-1].ravel(), right[1:].ravel()), -1)
        out["out"] = np.einsum("tnh,tnk->hk", both, d_scores)
        out["out_bias"] = d_scores.sum(axis=(0, 1))
        d_both = d_scores @ w["out"].T
        for way, d_states, seen in (("f", d_both[..., :HIDDEN], x), ("b", d_both[::-1, :, HIDDEN:], x[:, ::-1])):
            out[way + "x"], out[way + "h"] = np.zeros_like(w[way + "x"]), np.zeros_like(w[way + "h"])
            d_h = d_c = np.zeros((n, HIDDEN))
            for t in range(steps - 1, -1, -1):
                (h0, c0), i, f, o, g, c = runs[way][1][t]
                d_h = d_h + d_states[t]
                flat = np.tanh(c)
                d_c = d_c + d_h * o * (1 - flat**2)
                d_z = np.concatenate([d_c * g * i * (1 - i), d_c * c0 * f * (1 - f), d_h * flat * o * (1 - o), d_c * i * (1 - g**2)], axis=1)
                out[way + "x"] += np.eye(N_CODES)[seen[:, t]].T @ d_z
                out[way + "h"] += h0.T @ d_z
                d_h, d_c = d_z @ w[way + "h"].T, d_c * f
        return float((total - gold).mean()), {k: v / n for k, v in out.items()}

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = STEPS, batch: int = 64, rate: float = 0.02) -> None:
        """Adam on random batches of windows."""
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            own = rng.integers(0, len(x), batch)
            _, slopes = self.gradients(x[own], tags[own])
            for k, slope in slopes.items():
                slope = np.clip(slope, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                self.weights[k] = self.weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        self.trained = True

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags for the scores (time x tags) of a whole stretch."""
        best, came = scores[0], np.zeros(scores.shape, int)
        for t in range(1, len(scores)):
            ways = best[:, None] + self.weights["moves"]
            came[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + scores[t]
        tags = np.zeros(len(scores), int)
        tags[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t, tags[t]]
        return tags


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text within REACH of a digit or at sign, up to the ends of the words that they touch."""
    out: list[tuple[int, int]] = []
    for m in _SIGN.finditer(text):
        last = out[-1][1] if out else 0
        start, end = max(0, m.start() - REACH), min(len(text), m.end() + REACH)
        if end <= last:
            continue
        if not text[end - 1].isspace():
            end = _WORD_REST.match(text, end).end()
        while start > last and not (text[start].isspace() or text[start - 1].isspace()):
            start -= 1
        if out and start <= last:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def _windows(length: int) -> list[int]:
    """Starts of overlapping windows that cover a stretch."""
    return list(range(0, max(1, length - STRIDE), STRIDE))


def model_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) that the model finds in each text."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    parts = [(k, a, b) for k, text in enumerate(texts) for a, b in stretches(text)] if tagger.trained else []
    for at in range(0, len(parts), 512):
        rows, places = [], []
        for k, a, b in parts[at : at + 512]:
            own = codes(texts[k][a:b])
            for start in _windows(len(own)):
                piece = own[start : start + WINDOW]
                rows.append(np.pad(piece, (0, WINDOW - len(piece))))
                places.append((start, len(piece)))
        scores = np.concatenate([tagger.scores(np.array(rows[i : i + 2048])) for i in range(0, len(rows), 2048)], axis=1)
        row = 0
        for k, a, b in parts[at : at + 512]:
            total, times = np.zeros((b - a, N_TAGS)), np.zeros((b - a, 1))
            for _ in _windows(b - a):
                start, size = places[row]
                total[start : start + size] += scores[:size, row]
                times[start : start + size] += 1
                row += 1
            tags = tagger.decode(total / times)
            edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
            for start, end in zip(edges[:-1], edges[1:]):
                part = texts[k][a + start : a + end]
                # Fewer digits than a phone number has identify nobody.
                if tags[start] and ("@" in part if tags[start] == 1 else sum(c.isdigit() for c in part) >= 7):
                    found[k].append((int(tags[start]) - 1, a + int(start), a + int(end)))
    return found


def train(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Tagger:
    """A tagger fitted to texts with labelled spans (kind, start, end)."""
    tagger, x, tags = Tagger(), [], []
    for text, own in zip(texts, spans):
        if not stretches(text):
            continue
        code, tag = codes(text), np.zeros(len(text), int)
        for kind, start, end in own:
            tag[start:end] = kind + 1
        for a, b in stretches(text):
            for start in _windows(b - a):
                piece = slice(a + start, min(b, a + start + WINDOW))
                pad = (0, WINDOW - (piece.stop - piece.start))
                x.append(np.pad(code[piece], pad))
                tags.append(np.pad(tag[piece], pad))
    if any(t.any() for t in tags):
        tagger.fit(np.array(x), np.array(tags))
    return tagger


def train_on_sample(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Tagger:
    """A tagger fitted to the pattern spans of about SAMPLE_DOCS documents; only lines with a digit or at sign are gathered."""
    lines = sample_rows(docs.select(id_col, text_col), SAMPLE_DOCS, id_col).select(
        F.explode(F.regexp_extract_all(text_col, F.lit(r"[^0-9@]{0,60}[0-9@].{0,60}"), F.lit(0))).alias("line")
    )
    texts = [row["line"] for row in lines.distinct().orderBy("line").collect()]
    return train(texts, [pattern_spans(text) for text in texts])


def find_private_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (doc_id, base, added), arrays of spans (kind, start, end) by kind and start."""
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    rows = lambda spans: [[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in spans]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [x or "" for x in part.column(1).to_pylist()]
                base = [pattern_spans(text) for text in texts]
                added = [
                    [s for s in own if not any(s[1] < b and a < s[2] for _, a, b in sure)]
                    for own, sure in zip(model_spans(tagger, texts), base)
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows(base), span), pa.array(rows(added), span)], ["doc_id", "base", "added"])

    spans = "array<struct<kind:int,start:int,end:int>>"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(search, f"doc_id long, base {spans}, added {spans}")
