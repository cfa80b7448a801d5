"""Probabilistic automata inferred from example strings by merging states of a prefix tree."""

from __future__ import annotations

import math
from collections import Counter


def symbols(text: str) -> str:
    """Characters by class: digits, letters that hexadecimal numbers have, other letters; the rest as they are."""
    return text.translate(_CLASSES)


_CLASSES = str.maketrans(
    "0123456789" "abcdef" "ghijklmnopqrstuvwxyz" "ABCDEF" "GHIJKLMNOPQRSTUVWXYZ", "0" * 10 + "a" * 6 + "z" * 20 + "A" * 6 + "Z" * 20)


class Automaton:
    """Transition and end probabilities; state 0 is the start.

    Starting from the prefix tree of the examples, a state is merged into an
    earlier one if both could have produced the counts seen so far (Hoeffding's
    bound at confidence ``alpha``), together with all states that then become one.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[Counter] = [Counter()]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for text in examples:
            state = 0
            for c in text:
                self.seen[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.seen.append(Counter())
                state = self.next[state][c]
            self.seen[state][""] += 1
        red, blue = [0], sorted(self.next[0].items())
        parents = [(0, c) for c, _ in blue]
        while parents:
            parent, c = parents.pop(0)
            state = self.next[parent][c]
            if state in red:
                continue
            for known in red:
                if self._alike(known, state):
                    self.next[parent][c] = known
                    self._fold(known, state)
                    break
            else:
                red.append(state)
            # States that merging has put behind accepted ones are looked at next.
            parents = [(r, x) for r in red for x, to in sorted(self.next[r].items()) if to not in red]
        self.red = red
        self.mean, self.spread = 0.0, 0.0
        scores = [self.score(x) for x in examples]
        if scores:
            self.mean = sum(scores) / len(scores)
            self.spread = math.sqrt(sum((s - self.mean) ** 2 for s in scores) / len(scores))

    def _alike(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.seen[a].values()), sum(self.seen[b].values())
            if not n or not m:
                continue
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for c in self.seen[a].keys() | self.seen[b].keys():
                if abs(self.seen[a][c] / n - self.seen[b][c] / m) > limit:
                    return False
                if c in self.next[a] and c in self.next[b]:
                    todo.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, a: int, b: int) -> None:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.seen[a].update(self.seen[b])
            for c, to in self.next[b].items():
                if c in self.next[a]:
                    todo.append((self.next[a][c], to))
                else:
                    self.next[a][c] = to

    def score(self, text: str) -> float:
        """Log-likelihood for each symbol, its end included."""
        state, total = 0, 0.0
        for c in [*text, ""]:
            seen = self.seen[state]
            if not seen[c]:
                return -math.inf
            total += math.log(seen[c] / sum(seen.values()))
            state = self.next[state].get(c, state)
        return total / (len(text) + 1)

    def typical(self, text: str, spreads: float = 3.0) -> bool:
        """Is the string as likely as the examples? Strings that are much more likely are too plain."""
        return abs(self.score(text) - self.mean) <= spreads * self.spread + 1e-9
