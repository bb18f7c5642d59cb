"""Toxicity from a lexicon of abusive terms, their misspellings, and the words around them.

Terms are word beginnings that are far more frequent in documents labelled
toxic. Their trie is crossed with a Levenshtein automaton into one
deterministic automaton, which all words of a batch run through at once. A
word counts if it begins with a term, or is one edit away from a whole term.
How much a misspelled term weighs is learned from the labelled texts that hold
one. Each hit weighs less inside quotation marks or near a reporting verb.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openrank.llm.batches import text_slices
from openrank.llm.samples import labelled_sample

# Labelled documents read when fitting, toxic and clean as they come.
SAMPLE_ROWS = 12_000
SHORTEST, LONGEST = 4, 12
# Shorter terms have too many neighbours among ordinary words.
EDITED_FROM = 5

QUOTED = 0.3
# So many imagined toxic texts are added to those that show how much a misspelled term tells.
PRIOR_TEXTS = 2
# Characters looked at on either side of a hit.
WINDOW = 60
_OPEN, _CLOSE = "\"“„«‘‚", "\"”“»’‘"
# Verbs that report speech, in English, German, French and Spanish.
REPORTING = re.compile(r"\b(said|says|wrote|called|quoted|sagte|schrieb|nannte|zitierte|a dit|appelait|citait|dijo|escribió|llamó)\b")

_WORD = np.fromiter((chr(c).isalnum() for c in range(0x10000)), bool, 0x10000)


class TermAutomaton:
    """Deterministic automaton for words that begin with a term or are one edit from it."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        letters = sorted({c for t in terms for c in t if ord(c) < 0x10000})
        self.symbols = np.zeros(0x10000, np.int32)
        self.symbols[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        for k, term in enumerate(terms):
            node = 0
            for c in term:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            ends.setdefault(node, k)
        editable = self._editable(children, ends)

        def closed(states: set[tuple[int, int]]) -> frozenset:
            """Also skip one letter of a term."""
            more = {(child, 1) for node, errors in states if errors == 0 for child in children[node].values() if editable[child]}
            return frozenset(s for s in states | more if s[1] == 0 or (s[0], 0) not in states)

        first = closed({(0, 0)})
        known, queue, moves = {first: 1}, [first], [np.zeros(len(letters) + 1, np.int32)]
        self.begins, self.near = [-1], [-1]
        while len(moves) <= len(queue):
            states = queue[len(moves) - 1]
            whole = [ends[n] for n, errors in states if errors == 0 and n in ends]
            self.begins.append(min(whole, default=-1))
            self.near.append(min((ends[n] for n, errors in states if errors == 1 and n in ends and len(terms[ends[n]]) >= EDITED_FROM), default=-1))
            row = np.zeros(len(letters) + 1, np.int32)
            for k, c in enumerate(["", *letters]) if not whole else ():
                after: set[tuple[int, int]] = set()
                for node, errors in states:
                    if c in children[node] and (errors == 0 or editable[children[node][c]]):
                        after.add((children[node][c], errors))
                    if errors == 0:
                        after |= {(x, 1) for x in (node, *children[node].values()) if editable[x]}
                if after:
                    target = closed(after)
                    if target not in known:
                        known[target] = len(known) + 1
                        queue.append(target)
                    row[k] = known[target]
            moves.append(row)
        self.moves, self.begins, self.near = np.array(moves), np.array(self.begins), np.array(self.near)

    @staticmethod
    def _editable(children: list[dict[str, int]], ends: dict[int, int]) -> list[bool]:
        """Whether a term of at least ``EDITED_FROM`` letters passes through each node."""
        depth, out = [0] * len(children), [False] * len(children)
        for node, after in enumerate(children):
            for child in after.values():
                depth[child] = depth[node] + 1
        for node in range(len(children) - 1, -1, -1):
            out[node] = (node in ends and depth[node] >= EDITED_FROM) or any(out[c] for c in children[node].values())
        return out

    def match(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Indices of the words that hit, the term of each, and whether it was misspelled."""
        live, state, place = np.arange(len(starts)), np.ones(len(starts), np.int32), 0
        hits: list[tuple[np.ndarray, np.ndarray, bool]] = []
        symbols = self.symbols[np.minimum(codes, 0xFFFF)]
        while len(live):
            done = lengths[live] == place
            near = done & (self.near[state] >= 0)
            hits.append((live[near], self.near[state[near]], True))
            live, state = live[~done], state[~done]
            state = self.moves[state, symbols[starts[live] + place]]
            place += 1
            whole = self.begins[state] >= 0
            hits.append((live[whole], self.begins[state[whole]], False))
            live, state = live[(state > 0) & ~whole], state[(state > 0) & ~whole]
        words, terms = (np.concatenate([h[k] for h in hits] or [np.zeros(0, np.int64)]) for k in (0, 1))
        return words, terms, np.repeat([h[2] for h in hits], [len(h[0]) for h in hits]).astype(bool)


def learn_terms(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Terms with the chance that a text holding one is toxic, from labelled texts.

    A word beginning becomes a term if chance would hardly put so many of its
    texts among the toxic ones, given how many beginnings are tried. It must
    pass twice: by texts, and by different neighbouring words, since all words
    of a toxic text that has many copies are frequent in toxic texts. Of
    nested beginnings with nearly the same texts, the longest stays.
    """
    word = re.compile(r"[^\W_]{%d,}" % SHORTEST)

    def beginnings(w: str) -> list[str]:
        return [w[:n] for n in range(SHORTEST, min(len(w), LONGEST) + 1)]

    def texts_with(texts: list[str], wanted: Counter | None = None) -> Counter:
        return Counter(b for t in texts for b in {b for w in set(word.findall(t.lower())) for b in beginnings(w)} if wanted is None or b in wanted)

    def neighbours(texts: list[str], wanted: dict[str, float]) -> Counter:
        found = set()
        for t in texts:
            words = t.lower().split()
            for k, w in enumerate(words):
                found |= {(b, *words[max(0, k - 1) : k], *words[k + 1 : k + 2]) for part in word.findall(w) for b in beginnings(part) if b in wanted}
        return Counter(f[0] for f in found)

    def telling(hits: Counter, misses: Counter) -> dict[str, float]:
        tried, totals = math.log(1000 * max(1, tests)), {b: n + misses[b] for b, n in hits.items()}
        return {b: n / (totals[b] + 1) for b, n in hits.items() if n > 0.8 * totals[b] and totals[b] * _divergence(n / totals[b], share) > tried}

    share = len(toxic) / max(1, len(toxic) + len(clean))
    hits = Counter({b: n for b, n in texts_with(toxic).items() if n >= 3})
    tests = len(hits)
    found = telling(hits, texts_with(clean, hits))
    found = telling(neighbours(toxic, found), neighbours(clean, found))
    kept: dict[str, float] = {}
    for term in sorted(found, key=lambda t: (len(t), t)):
        longer = [t for t in found if len(t) == len(term) + 1 and t.startswith(term)]
        if not any(hits[t] >= 0.9 * hits[term] for t in longer) and not any(term.startswith(k) for k in kept):
            kept[term] = found[term]
    return dict(sorted(kept.items(), key=lambda x: (-hits[x[0]], x[0])))


def _divergence(p: float, q: float) -> float:
    """Kullback-Leibler divergence of a share p from a share q, in nats."""
    return sum(a * math.log(a / b) for a, b in ((p, q), (1 - p, 1 - q)) if a > 0 and b > 0)


class ToxicityModel:
    """Scores texts with terms given as ``{term: chance that a hit means abuse}``.

    ``misspelled`` is the share of that chance which a misspelled term keeps.
    Words in ``ordinary`` never count as misspelled terms.
    """

    def __init__(self, terms: dict[str, float], ordinary: frozenset[str] = frozenset(), misspelled: float = 1.0):
        self.ordinary, self.misspelled = ordinary, misspelled
        self.terms = {t.lower(): min(max(p, 0.0), 0.999) for t, p in terms.items() if t}
        self._automaton = TermAutomaton([*self.terms])
        self._chance = np.array([*self.terms.values()], float)

    def hits(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, float]]:
        """Text number, start, end, term and weight of each hit; positions count characters of the lower-cased text."""
        joined = "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        inside = _WORD[np.minimum(codes, 0xFFFF)]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside))))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        for word, term, misspelled in zip(*self._automaton.match(codes, starts, lengths)):
            a, b = int(starts[word]), int(starts[word] + lengths[word])
            if misspelled and joined[a:b] in self.ordinary:
                continue
            number = int(np.searchsorted(bounds, a, side="right")) - 1
            before = joined[max(int(bounds[number]), a - WINDOW) : a]
            after = joined[b : min(int(bounds[number + 1]) - 1, b + WINDOW)]
            weight = self._chance[term] * (self.misspelled if misspelled else 1) * (QUOTED if quoted(before, after) else 1)
            yield number, a - int(bounds[number]), b - int(bounds[number]), self._automaton.terms[term], float(weight)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Chance that at least one hit of a text is abuse, taking hits as independent."""
        clean = np.ones(len(texts))
        for number, _, _, _, weight in self.hits(texts) if self.terms else ():
            clean[number] *= 1 - weight
        return 1 - clean


def quoted(before: str, after: str) -> bool:
    """Whether a hit stands inside quotation marks on its line, or after a reporting verb."""
    before, after = before.rpartition("\n")[2], after.partition("\n")[0]
    pairs = zip(_OPEN, _CLOSE)
    return any(before.count(o) % 2 if o == c else before.rfind(o) > before.rfind(c) for o, c in pairs if c in after) or bool(REPORTING.search(before))


def learn(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """A model from labelled texts; words of clean texts that are one edit from a term are taken as ordinary.

    A misspelled term weighs as much as the share of toxic texts among those
    that hold one, and as much as the term itself until examples say otherwise.
    Each half of the clean texts is judged by the ordinary words of the other
    half, as a new text would be.
    """
    model = ToxicityModel(learn_terms(toxic, clean))

    def misspellings(texts: list[str]) -> list[set[str]]:
        lowered = map(str.lower, texts if model.terms else ())
        return [{t[a:b] for _, a, b, term, _ in model.hits([t]) if not t.startswith(term, a)} for t in lowered]

    abusive, halves = misspellings(toxic), [misspellings(clean[k::2]) for k in (0, 1)]
    known = [frozenset().union(*half) for half in halves]
    alarms = sum(bool(words - other) for half, other in zip(halves, known[::-1]) for words in half)
    ordinary = known[0] | known[1]
    found = sum(bool(words - ordinary) for words in abusive)
    return ToxicityModel(model.terms, ordinary, (found + PRIOR_TEXTS) / (found + alarms + PRIOR_TEXTS))


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn terms from up to ``rows`` documents whose ``toxic`` label is 0 or 1; without any, all scores are 0."""
    found = labelled_sample(docs, labels.where("toxic in (0, 1)"), "toxic", rows=rows)
    return learn([t for t, v in found if v == "1"], [t for t, v in found if v == "0"])


def score(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add the toxicity of every whole text; null and empty texts give 0. Repeated rows and other columns are kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_lower"):
            found = pa.array(shared.value.scores(batch.column("_lower").to_pylist()))
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names if c != "_lower"} | {column: found})

    plain = docs.drop(column, "_lower")
    schema = plain.withColumn(column, F.lit(0.0)).schema
    return plain.withColumn("_lower", F.lower(F.coalesce("text", F.lit("")))).mapInArrow(rows, schema)
