"""The models' and rules' inner steps against trying everything.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np

from parity.llm import packing, personal_data, quality

# The usual notations as plain patterns, and what a match must also be.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def allowed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in match.split(".")) or
            kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15)


def test_rule_spans_equal_the_plain_patterns():
    rng = random.Random(8)
    parts = ["4111111111111111", "4111 1111-1111 1111", "10.0.0.7", "256.1.1.1", "+1 (202) 555-0143", "a.b@c.d", "@", ".", " ", "-", "  ", "+", "x", "é", "0", "19",
             "_", "%", "@mail.example", "007.1.2.3", "\n", "(", "5500 0000 0000 0004"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 12)))
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if allowed(k, m.group())]
        want.sort(key=lambda s: (s[1], list(PLAIN).index(s[0])))
        assert personal_data.rule_spans(text) == want, text
        found += len(want)
    assert found > 10_000


def test_line_marginals_equal_all_label_sequences():
    rng = np.random.default_rng(6)
    field = quality.LineField()
    field.weights, field.links = rng.normal(size=field.weights.shape) / 3, rng.normal(size=(2, 2))
    sizes = np.array([4, 1, 6])
    columns = np.stack([rng.integers(a, b, sizes.sum()) for a, b in zip(quality._PARTS, quality._PARTS[1:])], axis=1)
    views = field.neighbours(columns, np.cumsum(sizes) - sizes)
    got, got_pairs = field.marginals(views, sizes)
    good = sum(w[v].sum(axis=1) for w, v in zip(field.weights, views))
    want, want_pairs, at = [], np.zeros((2, 2)), 0
    for n in sizes:
        total, ones, pairs = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(n)):
            steps = list(zip(labels, labels[1:]))
            weight = math.exp(sum(good[at + i] for i in range(n) if labels[i]) + sum(field.links[s] for s in steps))
            total += weight
            ones += weight * np.array(labels)
            for s in steps:
                pairs[s] += weight
        want += list(ones / total)
        want_pairs += pairs / total
        at += n
    assert np.allclose(got, want) and np.allclose(got_pairs, want_pairs)


def slow_packing(items, capacity):
    """Look at every open sequence for each item."""
    share, size = Counter(s for _, s, _ in items), sum(n for n, _, _ in items)
    slots = {s: n if 2 * n > len(items) else min(n, math.ceil(2 * n / len(items) * (len(items) * capacity / max(size, 1)))) for s, n in share.items()}
    open_, placed = [], []
    for length, source, cluster in items:
        fit = [(room, i) for i, (room, sources, clusters) in enumerate(open_)
               if room >= length and room > 0 and sources[source] < slots[source] and cluster not in clusters]
        if fit:
            i = min(fit)[1]
        else:
            i = len(open_)
            open_.append([capacity, Counter(), set()])
        open_[i][0] -= length
        if open_[i][0] == 0:
            open_[i][0] = -1
        open_[i][1][source] += 1
        open_[i][2].add(cluster)
        placed.append(i)
    return placed


def test_packing_equals_looking_at_every_sequence():
    rng = random.Random(9)
    for _ in range(60):
        capacity = rng.choice([20, 50, 100])
        items = sorted(((rng.randrange(1, capacity + 1), rng.randrange(4), rng.randrange(40)) for _ in range(rng.randrange(1, 150))), reverse=True)
        assert packing.pack_items(items, capacity) == slow_packing(items, capacity)
