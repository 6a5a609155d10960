"""Scores documents for toxicity with a learned lexicon that tolerates misspelling.

Labelled documents give the lexicon: word beginnings that are typical of toxic ones.
The terms form a trie, which is walked together with a Levenshtein automaton, so a
word is matched with at most ``edits`` errors in one pass over its letters.  A window
around each match tells abuse from quotation, and a logistic regression turns the
weighted matches of a document into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import map_columns, stored
from riskframe.session import bounded_broadcast

WORD = re.compile(r"[^\W\d_]+")
SHORTEST_TERM = 3
# A term must be this much more frequent among toxic documents, and have this many.
LIFT, LEAST_DOCS = 20.0, 4
# Shorter terms must match exactly.
FUZZY_FROM = 5
# Characters to each side of a match that tell how it is meant.
WINDOW = 60
QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}
REPORTING = re.compile(
    r"\b(said|says|called|calls|quote[ds]?|word|term|wrote|reported|sagte|nannte|Wort|zitiert|dit|appelé|mot|cité|dijo|llamó|palabra|cita)\b"
)
ADDRESSING = re.compile(r"\b(you|your|you're|u|du|dich|dein|ihr|tu|toi|ton|vous|tú|eres|usted)\b", re.IGNORECASE)


class FuzzyLexicon:
    """A trie of terms walked with a Levenshtein automaton.

    A state is a set of (trie node, errors so far); states and their steps are kept
    once they have been computed.  A term matches at the beginning of a word, so
    inflected forms count too.
    """

    def __init__(self, terms: list[str], edits: int = 1) -> None:
        self.edits = edits
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = len(term)
        self.steps: list[dict[str, int]] = []
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.states: list[frozenset[tuple[int, int]]] = []
        self.accepts: list[int | None] = []
        self.start = self._number({(0, 0)})

    def _number(self, state: set[tuple[int, int]]) -> int:
        """The number of a state, after letters that the word may lack are skipped."""
        waiting = list(state)
        while waiting:
            node, errors = waiting.pop()
            if errors < self.edits:
                for child in self.children[node].values():
                    if (child, errors + 1) not in state:
                        state.add((child, errors + 1))
                        waiting.append((child, errors + 1))
        key = frozenset(state)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            ends = [e for n, e in key if n in self.ends and (e == 0 or self.ends[n] >= FUZZY_FROM)]
            self.accepts.append(min(ends, default=None))
        return self.numbers[key]

    def match(self, word: str) -> int | None:
        """The fewest errors with which a term begins ``word``, or None."""
        at, best = self.start, None
        for letter in word:
            after = self.steps[at].get(letter)
            if after is None:
                state = set()
                for node, errors in self.states[at]:
                    child = self.children[node].get(letter)
                    if child is not None:
                        state.add((child, errors))
                    if errors < self.edits:
                        state.add((node, errors + 1))
                        state |= {(c, errors + 1) for c in self.children[node].values()}
                after = self.steps[at][letter] = self._number(state)
            at = after
            errors = self.accepts[at]
            if errors is not None and (best is None or errors < best):
                best = errors
            if best == 0 or not self.states[at]:
                break
        return best


def context_weight(text: str, start: int, end: int) -> float:
    """How far a match counts as abuse: less inside quotation marks or after a
    reporting word, more where somebody is addressed."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    weight = 1.0
    for left, right in QUOTES.items():
        opened = before.count(left) % 2 if left == right else before.rfind(left) > before.rfind(right)
        if opened and right in after:
            weight *= 0.3
            break
    if REPORTING.search(before):
        weight *= 0.6
    if ADDRESSING.search(before) or ADDRESSING.search(after):
        weight *= 1.4
    return weight


def learn_terms(labelled: DataFrame, text_col: str, label_col: str, longest_term: int) -> list[str]:
    """The lexicon: word beginnings of up to ``longest_term`` letters that are typical of toxic documents.

    A term is the longest beginning that as many toxic documents share as a shorter one.
    """
    sizes = range(SHORTEST_TERM, longest_term + 1)

    def count(texts: list, labels: list) -> dict[str, list]:
        toxic, clean = Counter(), Counter()
        for text, label in zip(texts, labels):
            words = set(WORD.findall((text or "").lower()))
            (toxic if label else clean).update({w[:n] for w in words for n in sizes if n <= len(w)})
        keys = list(toxic.keys() | clean.keys())
        return {"stem": keys, "toxic": [toxic[k] for k in keys], "clean": [clean[k] for k in keys]}

    total = labelled.groupBy(F.col(label_col) == 1).count().collect()
    n = {bool(k): c for k, c in total}
    share = n.get(False, 0) / max(1, n.get(True, 0))
    stems = map_columns(labelled.select(text_col, label_col), count, "stem string, toxic long, clean long")
    stems = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    typical = stems.where((F.col("toxic") >= LEAST_DOCS) & (F.col("toxic") * share >= LIFT * (F.col("clean") + 0.5)))
    # Each has several labelled documents, of which a bounded number is read.
    found = {r.stem: r.toxic for r in typical.orderBy(F.desc("toxic"), "stem").collect()}
    longer: dict[str, list[str]] = {}
    for stem in found:
        longer.setdefault(stem[:-1], []).append(stem)
    terms = []
    for stem in sorted(found, key=len):
        if any(stem[:n] in found for n in range(SHORTEST_TERM, len(stem))):
            continue  # a shorter one covers it
        while more := [s for s in longer.get(stem, ()) if found[s] >= 0.95 * found[stem]]:
            stem = more[0]
        terms.append(stem)
    return sorted(terms, key=lambda s: -found[s])


def harmless_words(clean: DataFrame, terms: list[str], text_col: str) -> set[str]:
    """Words of harmless documents that are one error away from a term."""

    def near(texts: list) -> dict[str, list]:
        lexicon = FuzzyLexicon(terms)
        words = set().union(*(WORD.findall((t or "").lower()) for t in texts))
        return {"word": [w for w in words if lexicon.match(w) == 1]}

    return {r.word for r in map_columns(clean.select(text_col), near, "word string").distinct().collect()}


def matches(
    documents: DataFrame,
    terms: list[str],
    harmless: set[str],
    id_col: str,
    text_col: str,
    *others: str,
    most: tuple[float, float],
) -> DataFrame:
    """Id, ``others`` and ``features``: exact and misspelt matches, as they are meant and per 100 words.

    ``most`` bounds the sums and the sums per 100 words.
    """
    source = documents.sparkSession.sparkContext.broadcast((terms, harmless))
    lexicons: list[FuzzyLexicon] = []

    def run(ids: list, texts: list, *more: list) -> dict[str, list]:
        terms, known = source.value
        if not lexicons:
            lexicons.append(FuzzyLexicon(terms))
        match = lexicons[0].match
        features = []
        for text in texts:
            words = WORD.findall((text or "").lower())
            errors = {w: e for w in set(words) if (e := match(w)) is not None and (e == 0 or w not in known)}
            sums = [0.0, 0.0]
            if errors:
                for m in WORD.finditer(text):
                    e = errors.get(m[0].lower())
                    if e is not None:
                        sums[e] += context_weight(text, *m.span())
            size = len(words) + 20
            features.append([*(min(s, most[0]) for s in sums), *(min(100 * s / size, most[1]) for s in sums)])
        return {id_col: ids, "features": features} | dict(zip(others, more))

    schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in (id_col, *others))
    return map_columns(documents.select(id_col, text_col, *others), run, f"{schema}, features array<double>")


def toxicity_scores(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    train_rows: int = 20_000,
    others: Sequence[str] = (),
    longest_term: int = 12,
    most: tuple[float, float] = (3.0, 5.0),
) -> DataFrame:
    """One row per row of ``documents``: its id, the columns ``others`` and ``score``, from 0 to 1.

    ``labels`` has ``id_col`` and ``label_col`` (1 is toxic) for some documents.  At
    most ``train_rows`` of them, chosen by a hash of their id, are learned from;
    all documents are scored.  Null and empty texts get the score of a text without
    matches.  If only one class is labelled, every score is the share of that class.
    Labels without an id, a label or a document are ignored; if an id has several
    labels, the greatest counts.

    Terms of the lexicon are word beginnings of up to ``longest_term`` letters.  ``most`` says from
    which sum of weighted matches, and from which sum per 100 words, further matches
    don't raise the score; ``(math.inf, math.inf)`` lets all of them count.
    """
    spark = documents.sparkSession
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(id_col, label_col)
    chosen = known.groupBy(id_col).agg(F.max(label_col).alias(label_col)).orderBy(F.xxhash64(id_col), id_col).limit(train_rows)
    train = documents.select(id_col, text_col).join(bounded_broadcast(stored(chosen, "labels")), id_col)
    train = stored(train, "labelled-texts")
    classes = [r[0] for r in train.select(label_col).distinct().collect()]
    if len(classes) < 2:
        return documents.select(id_col, *others, F.lit(float(classes[0]) if classes else 0.0).alias("score"))
    terms = learn_terms(train, text_col, label_col, longest_term)
    # Harmless words come from one half of the texts and weights from the other, so that
    # misspelt matches count for what they are worth in new texts.
    half, clean = F.pmod(F.xxhash64(id_col), F.lit(2)), train.where(F.col(label_col) == 0)
    harmless = harmless_words(clean.where(half == 0), terms, text_col)
    rows = matches(train.where(half == 1), terms, harmless, id_col, text_col, label_col, most=most)
    rows = rows.select(array_to_vector("features").alias("features"), F.col(label_col).cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(stored(rows, "features"))
    weights, base = [float(w) for w in model.coefficients], float(model.intercept)
    harmless |= harmless_words(clean.where(half == 1), terms, text_col)
    scored = matches(documents, terms, harmless, id_col, text_col, *others, most=most)
    total = sum((F.lit(w) * F.col("features")[i] for i, w in enumerate(weights)), F.lit(base))
    return scored.select(id_col, *others, (1 / (1 + F.exp(-total))).alias("score"))
