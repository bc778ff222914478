"""A small character tagger: bidirectional LSTM with a conditional random field, in numpy."""

from __future__ import annotations

import numpy as np

WINDOW, STRIDE = 64, 32
HIDDEN, EMBEDDING = 16, 8
_MARKS = "@.-+()%_:/=, \n$"


def character_classes(text: str) -> np.ndarray:
    """Letters fall into three classes, digits into one; the marks that matter have their own; 0 is padding."""
    return np.array([1 if "0" <= c <= "9" else _MARKS.index(c) + 6 if c in _MARKS else
                     (2 if c.islower() else 3) if c.isascii() and c.isalpha() else 4 if c.isalpha() else 5
                     for c in text], dtype=np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharacterTagger:
    """Tags the characters of spans of some kinds: outside, first or further character."""

    def __init__(self, kinds: tuple[str, ...], seed: int = 5):
        self.kinds = kinds
        n, rng = 2 * len(kinds) + 1, np.random.default_rng(seed)
        make = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)
        self.p = {"embed": make(6 + len(_MARKS), EMBEDDING), "input": make(2, EMBEDDING, 4 * HIDDEN),
                  "state": make(2, HIDDEN, 4 * HIDDEN), "bias": np.zeros((2, 1, 4 * HIDDEN), np.float32),
                  "out": make(2 * HIDDEN, n), "out_bias": np.zeros(n, np.float32), "links": np.zeros((n, n), np.float32)}
        self.p["bias"][:, :, HIDDEN:2 * HIDDEN] = 1  # remember at first

    def _run(self, x: np.ndarray) -> tuple[np.ndarray, dict]:
        """Tag scores (time, batch, tag) of padded classes (time, batch), and what the gradient needs."""
        p, steps = self.p, len(x)
        e = p["embed"][x]
        both = np.stack([e, e[::-1]], axis=1)
        fed = both @ p["input"] + p["bias"]
        h = np.zeros((steps + 1, 2, x.shape[1], HIDDEN), np.float32)
        c, gates = np.zeros_like(h), np.empty_like(fed)
        for t in range(steps):
            z = fed[t] + h[t] @ p["state"]
            g = gates[t]
            g[..., :3 * HIDDEN] = _sigmoid(z[..., :3 * HIDDEN])
            g[..., 3 * HIDDEN:] = np.tanh(z[..., 3 * HIDDEN:])
            i, f, o, new = np.split(g, 4, axis=-1)
            c[t + 1] = f * c[t] + i * new
            h[t + 1] = o * np.tanh(c[t + 1])
        features = np.concatenate([h[1:, 0], h[:0:-1, 1]], axis=-1)
        return features @ p["out"] + p["out_bias"], {"x": x, "both": both, "h": h, "c": c, "gates": gates, "features": features}

    def _gradients(self, kept: dict, d_scores: np.ndarray) -> dict[str, np.ndarray]:
        p, steps = self.p, len(d_scores)
        d_features = d_scores @ p["out"].T
        d_h = np.stack([d_features[..., :HIDDEN], d_features[::-1, :, HIDDEN:]], axis=1)
        d_fed, back_h, back_c = np.empty_like(kept["gates"]), 0.0, 0.0
        for t in range(steps - 1, -1, -1):
            i, f, o, new = np.split(kept["gates"][t], 4, axis=-1)
            squashed = np.tanh(kept["c"][t + 1])
            dh = d_h[t] + back_h
            dc = dh * o * (1 - squashed ** 2) + back_c
            d_fed[t] = np.concatenate([dc * new * i * (1 - i), dc * kept["c"][t] * f * (1 - f), dh * squashed * o * (1 - o),
                                       dc * i * (1 - new ** 2)], axis=-1)
            back_h, back_c = d_fed[t] @ p["state"].transpose(0, 2, 1), dc * f
        d_both = d_fed @ p["input"].transpose(0, 2, 1)
        d_embed = np.zeros_like(p["embed"])
        np.add.at(d_embed, kept["x"], d_both[:, 0] + d_both[::-1, 1])
        return {"embed": d_embed, "input": np.einsum("tdbi,tdbj->dij", kept["both"], d_fed, optimize=True),
                "state": np.einsum("tdbi,tdbj->dij", kept["h"][:-1], d_fed, optimize=True),
                "bias": d_fed.sum(axis=(0, 2))[:, None], "out": np.einsum("tbi,tbj->ij", kept["features"], d_scores, optimize=True),
                "out_bias": d_scores.sum(axis=(0, 1))}

    def _field(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log likelihood of ``tags`` by the tag scores and the links."""
        links, steps, n = self.p["links"], len(scores), scores.shape[-1]
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            forward[t] += _log_sum(forward[t - 1][:, :, None] + links, 1)
        for t in range(steps - 2, -1, -1):
            backward[t] = _log_sum(links + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        total = _log_sum(forward[-1], 1)
        expected = np.exp(forward + backward - total[None, :, None])
        pairs = np.exp(forward[:-1, :, :, None] + links + (scores[1:] + backward[1:])[:, :, None, :]
                       - total[None, :, None, None]).sum(axis=(0, 1))
        seen = np.bincount((tags[:-1] * n + tags[1:]).ravel(), minlength=n * n).reshape(n, n)
        return np.eye(n, dtype=np.float32)[tags] - expected, (seen - pairs).astype(np.float32)

    def fit(self, examples: list[tuple[str, list[tuple[str, int, int]]]], epochs: int = 6, batch: int = 64) -> None:
        """Learn from texts with labelled ``kind, start, end`` spans; longer texts are cut to a window."""
        x, y = np.zeros((WINDOW, len(examples)), np.int64), np.zeros((WINDOW, len(examples)), np.int64)
        for i, (text, spans) in enumerate(examples):
            shift = max(0, min(spans[0][1] - 12, len(text) - WINDOW)) if spans else 0
            codes = character_classes(text[shift:shift + WINDOW])
            x[:len(codes), i] = codes
            for kind, start, end in spans:
                tag = 2 * self.kinds.index(kind) + 1
                y[max(0, start - shift):max(0, end - shift), i] = tag + 1
                if start >= shift:
                    y[start - shift:start - shift + 1, i] = tag
        rng, step = np.random.default_rng(3), 0
        state = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for _ in range(epochs):
            order = rng.permutation(len(examples))
            for at in range(0, len(order), batch):
                step += 1
                chosen = order[at:at + batch]
                scores, kept = self._run(x[:, chosen])
                d_scores, d_links = self._field(scores, y[:, chosen])
                gradients = self._gradients(kept, d_scores.astype(np.float32)) | {"links": d_links}
                for k, g in gradients.items():
                    g = np.clip(g / len(chosen), -1, 1)
                    m, s = state[k]
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    self.p[k] += 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def scores(self, texts: list[str]) -> list[np.ndarray]:
        """Tag scores of every character: means over overlapping windows, which count more away from their edges."""
        codes = [character_classes(t) for t in texts]
        places = [(i, at) for i, c in enumerate(codes) for at in range(0, max(1, len(c) - WINDOW + STRIDE), STRIDE)]
        total = [np.zeros((len(c), len(self.p["out_bias"]))) for c in codes]
        weight = [np.zeros((len(c), 1)) for c in codes]
        trust = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(float)
        for start in range(0, len(places), 256):
            part = places[start:start + 256]
            x = np.zeros((WINDOW, len(part)), np.int64)
            for j, (i, at) in enumerate(part):
                piece = codes[i][at:at + WINDOW]
                x[:len(piece), j] = piece
            result, _ = self._run(x)
            for j, (i, at) in enumerate(part):
                n = min(WINDOW, len(codes[i]) - at)
                total[i][at:at + n] += result[:n, j] * trust[:n]
                weight[i][at:at + n] += trust[:n]
        return [t / w for t, w in zip(total, weight)]

    def tag(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """The spans of the best tag sequence of each whole text."""
        return [self._spans(s) if len(s) else [] for s in self.scores(texts)]

    def _spans(self, scores: np.ndarray) -> list[tuple[str, int, int]]:
        links, best, came = self.p["links"], scores[0], np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            ways = best[:, None] + links
            came[t] = ways.argmax(axis=0)
            best = ways[came[t], np.arange(len(best))] + scores[t]
        tags = [int(best.argmax())]
        for t in range(len(scores) - 1, 0, -1):
            tags.append(int(came[t][tags[-1]]))
        spans: list[tuple[str, int, int]] = []
        for i, tag in enumerate(reversed(tags)):
            if not tag:
                continue
            kind = self.kinds[(tag - 1) // 2]
            if tag % 2 == 0 and spans and spans[-1][2] == i and spans[-1][0] == kind:
                spans[-1] = (kind, spans[-1][1], i + 1)
            else:
                spans.append((kind, i, i + 1))
        return spans
