"""Probabilistic automata inferred from strings.

The strings form a prefix tree whose nodes count how often each symbol follows.  Nodes whose counts do not
differ beyond chance (a Hoeffding bound, also for all their successors) are merged, from the root outwards.
What is left is a small automaton that gives any string of the same format a high likelihood.

The tree of many strings is too large for one machine, so it grows in passes over all of them.  Each pass follows every
string through the automaton so far and counts what comes after the point where it leaves; the frequent nodes get their
states then, rarer and deeper ones in later passes.  The last pass finds that no string leaves, and its counts, of every symbol
of every string, are the automaton's probabilities.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.session import checkpoint_dir

#: Characters that candidates consist of, by symbol; others do not occur in them.
SYMBOLS = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+/", "_-", ".", "="]
_END = len(SYMBOLS)

#: The same as text: each character and the digit of its symbol.
CHARACTERS, DIGITS = "".join(SYMBOLS), "".join(str(i) * len(chars) for i, chars in enumerate(SYMBOLS))
_TO_DIGITS = str.maketrans(CHARACTERS, DIGITS)
#: A pass looks this many symbols beyond the automaton, at nodes that one in so many of the leaving strings reaches.
_DEPTH, _SHARE = 16, 2000
#: Frequencies closer than this count as equal, however many strings there are.
_CLOSE = 0.03

Steps = list[dict[int, int]]  # of each state: symbol -> state
Counts = dict[tuple[int, str], list[int]]  # (state, symbols since it was left) -> how often each symbol follows


@dataclass
class Automaton:
    step: np.ndarray  # state x symbol -> state; the last state is reached by what no example does
    log_p: np.ndarray  # state x symbol, with the end of the string as last symbol

    def per_character(self, strings: list[str]) -> np.ndarray:
        """Log-likelihood of each string divided by its length with the end."""
        return self.per_symbol([s.translate(_TO_DIGITS) for s in strings])

    def per_symbol(self, strings: list[str]) -> np.ndarray:
        """The same for strings given by the digits of their symbols."""
        lengths = np.array([len(s) for s in strings], np.int64)
        codes = np.frombuffer("".join(strings).encode(), np.uint8) - ord("0")
        starts = np.cumsum(lengths) - lengths
        state, total = np.zeros(len(strings), np.int64), np.zeros(len(strings))
        order = np.argsort(-lengths, kind="stable")
        live, k = len(order), 0
        while live:
            rows = order[:live]
            symbol = codes[starts[rows] + k]
            total[rows] += self.log_p[state[rows], symbol]
            state[rows] = self.step[state[rows], symbol]
            k += 1
            live = int(np.searchsorted(-lengths[order], -k, side="left"))
        return (total + self.log_p[state, _END]) / (lengths + 1)


def count_symbols(strings: Iterable[tuple[str, int]], steps: Steps) -> Counts:
    """Follow strings, given as digits with their number, through the automaton and up to ``_DEPTH`` symbols beyond it."""
    counts: Counts = {}
    for digits, n in strings:
        state, path, left = 0, "", 0
        for i, symbol in enumerate([*map(int, digits), _END]):
            if (state, path) not in counts:
                counts[state, path] = [0] * (_END + 1)
            counts[state, path][symbol] += n
            if not path and symbol in steps[state]:
                state = steps[state][symbol]
            elif len(path) < _DEPTH:
                left = i if not path else left
                path = digits[left:i + 1]
            else:
                break
    return counts


def _add_states(steps: Steps, found: Counts, confidence: float) -> Steps:
    """Merge the counted nodes beyond the automaton into its states, or make new states of them."""
    place = {(s, ""): s for s in range(len(steps))}
    for node in sorted(found, key=lambda node: (len(node[1]), node)):
        place.setdefault(node, len(place))
    children = [dict(s) for s in steps] + [{} for _ in range(len(place) - len(steps))]
    counts = [found.get(node, [0] * (_END + 1)) for node in place]
    for (state, path), node in place.items():
        if path:
            children[place[state, path[:-1]]][int(path[-1])] = node
    bound = math.sqrt(0.5 * math.log(2 / confidence))

    def compatible(a: int, b: int) -> bool:
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            n, m = sum(counts[a]), sum(counts[b])
            if not n or not m:
                continue
            most = max(bound * (1 / math.sqrt(n) + 1 / math.sqrt(m)), _CLOSE)
            if most < 1 and any(abs(x / n - y / m) > most for x, y in zip(counts[a], counts[b])):
                return False
            stack += [(children[a][s], t) for s, t in children[b].items() if s in children[a]]
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree below ``b`` to the state ``a``."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            counts[a] = [x + y for x, y in zip(counts[a], counts[b])]
            for s, t in children[b].items():
                if s in children[a]:
                    stack.append((children[a][s], t))
                else:
                    children[a][s] = t

    states = dict.fromkeys(range(len(steps)))
    while True:
        fringe = [(-sum(counts[t]), p, s, t) for p in states for s, t in children[p].items() if t not in states]
        if not fringe:
            break
        _, parent, symbol, node = min(fringe)  # the most frequent one first
        for state in states:
            if compatible(state, node):
                children[parent][symbol] = state
                fold(state, node)
                break
        else:
            states[node] = None
    number = {s: i for i, s in enumerate(states)}
    return [{symbol: number[t] for symbol, t in children[s].items()} for s in states]


def _infer(kinds: Iterable[str], count: Callable[[dict[str, Steps]], dict[str, Counts]], confidence: float) -> dict[str, Automaton]:
    growing, done = {kind: [{}] for kind in kinds}, {}
    while growing:
        found = count(growing)
        for kind, steps in [*growing.items()]:
            if any(path for _, path in found[kind]):
                growing[kind] = _add_states(steps, found[kind], confidence)
            else:
                done[kind] = _automaton(growing.pop(kind), found[kind])
    return done


def _automaton(steps: Steps, counts: Counts) -> Automaton:
    step = np.full((len(steps) + 1, _END + 1), len(steps), np.int64)
    log_p = np.full((len(steps) + 1, _END + 1), math.log(0.01))
    for i, following in enumerate(steps):
        n = np.array(counts.get((i, ""), [0] * (_END + 1)))
        log_p[i] = np.log((n + 0.01) / (n.sum() + 0.01 * (_END + 1)))
        for symbol, state in following.items():
            step[i, symbol] = state
    return Automaton(step, np.maximum(log_p, math.log(0.001)))


def infer_automaton(examples: list[str], confidence: float = 0.05) -> Automaton:
    """The automaton of a list of strings."""
    digits = [(text.translate(_TO_DIGITS), 1) for text in examples]
    return _infer([""], lambda growing: {"": count_symbols(digits, growing[""])}, confidence)[""]


def infer_automata(strings: DataFrame, confidence: float = 0.05) -> dict[str, Automaton]:
    """The automaton of each ``kind`` of ``strings``: (kind, digits, n), n strings with the same symbols.

    Every symbol of every string counts.  Only nodes that many strings reach come to the driver, so their number is bounded.
    """
    spark = strings.sparkSession
    folder = f"{checkpoint_dir(spark)}/automata-{uuid.uuid4().hex}"
    symbols = [f"s{i}" for i in range(_END + 1)]
    schema = "kind string, state int, path string, " + ", ".join(f"{s} long" for s in symbols)
    passes = 0

    def count(growing: dict[str, Steps]) -> dict[str, Counts]:
        nonlocal passes

        def follow(batches):
            for batch in batches:
                rows: dict[str, list[tuple[str, int]]] = {}
                for kind, digits, n in zip(*(c.to_pylist() for c in batch.columns)):
                    rows.setdefault(kind, []).append((digits, n))
                nodes = [(kind, *node, *n) for kind, some in rows.items() for node, n in count_symbols(some, growing[kind]).items()]
                if nodes:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*nodes)], ["kind", "state", "path", *symbols]).cast(types)

        types = pa.schema([("kind", pa.string()), ("state", pa.int32()), ("path", pa.string()), *[(s, pa.int64()) for s in symbols]])
        passes += 1
        (strings.filter(F.col("kind").isin(*growing)).select("kind", "digits", "n").mapInArrow(follow, schema)
         .groupBy("kind", "state", "path").agg(*[F.sum(s).alias(s) for s in symbols])
         .withColumn("strings", sum((F.col(s) for s in symbols[1:]), F.col(symbols[0])))
         .write.parquet(f"{folder}/{passes}"))
        nodes = spark.read.parquet(f"{folder}/{passes}")
        leaving = {r.kind: r.n for r in nodes.filter("length(path) = 1").groupBy("kind").agg(F.sum("strings").alias("n")).collect()}
        frequent = F.length("path") <= 1
        for kind, n in leaving.items():
            frequent |= (F.col("kind") == kind) & (F.col("strings") * _SHARE >= n)
        found: dict[str, Counts] = {kind: {} for kind in growing}
        for r in nodes.filter(frequent).collect():
            found[r.kind][r.state, r.path] = [r[s] for s in symbols]
        return found

    return _infer([r.kind for r in strings.select("kind").distinct().collect()], count, confidence)
