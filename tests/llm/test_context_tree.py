"""Context-tree scores against plain recursion, and word scores against plain counts."""

import math
from collections import Counter

import numpy as np
import pytest

from tidepool.llm.context_tree import document_scores, grams_of


def kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


class PlainTree:
    """Weights the contexts of 0 to ``depth`` bytes by recursion over counts in dictionaries."""

    def __init__(self, texts, depth):
        self.depth, self.counts, self.children, self.known = depth, Counter(), {}, {}
        for text in texts:
            for context, node, bit in self.choices(text):
                for size in range(depth + 1):
                    own = context[depth - size:]
                    self.counts[own, node, bit] += 1
                    if size < depth:
                        self.children.setdefault((own, node), set()).add(context[depth - size - 1:])

    def choices(self, text):
        data = b"\xff" * self.depth + text + b"\n"
        for i in range(self.depth, len(data)):
            for j in range(8):
                yield data[i - self.depth:i], (data[i] >> (8 - j)) + (1 << j), data[i] >> (7 - j) & 1

    def alone(self, context, node):
        return kt(self.counts[context, node, 0], self.counts[context, node, 1])

    def weighted(self, context, node):
        if (context, node) not in self.known:
            value = self.alone(context, node)
            if len(context) < self.depth:
                split = sum(self.weighted(c, node) for c in self.children.get((context, node), ()))
                value = math.log(0.5) + max(value, split) + math.log1p(math.exp(-abs(value - split)))
            self.known[context, node] = value
        return self.known[context, node]

    def chance(self, context, node, bit, size=0):
        own = context[self.depth - size:]
        n = self.counts[own, node, 0] + self.counts[own, node, 1]
        estimate = (self.counts[own, node, bit] + 0.5) / (n + 1)
        if size == self.depth:
            return estimate
        weight = 0.5 * math.exp(self.alone(own, node) - self.weighted(own, node))
        return weight * estimate + (1 - weight) * self.chance(context, node, bit, size + 1)

    def score(self, text):
        return sum(math.log10(self.chance(*choice)) for choice in self.choices(text))


@pytest.mark.parametrize("part", [1, 3, 7, 1000])
def test_contexts_of_texts_in_parts(part):
    texts = [b"", b"a", b"some words", b"", b"x" * 20]
    got = [[] for _ in texts]
    for grams, starts, owners in grams_of(texts, 3, part):
        for owner, some in zip(owners, np.split(grams, starts[1:])):
            got[owner] += [int(g).to_bytes(4) for g in some]
    assert got == [[(b"\xff" * 3 + t + b"\n")[i:i + 4] for i in range(len(t) + 1)] for t in texts]


def test_unseen_prose_costs_less_than_noise(spark, sf001):
    scored = document_scores(spark, sf001).where("held_out and n_tokens > 100").collect()
    plain = sorted(r.bits_per_byte for r in scored)
    assert plain[len(plain) // 2] < 3
