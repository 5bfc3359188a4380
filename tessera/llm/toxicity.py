"""Score texts for toxicity by insults, misspelled ones included, and by how they are used.

The lexicon is learned: word beginnings that occur almost only in documents
labelled toxic.  Its terms form a trie, and the Levenshtein automata of all
terms run over that trie together, as one automaton whose states are built
when they are first needed.  So a word is compared with the whole lexicon in
one pass over its letters.  What a match is worth is counted on labelled
documents for each term and number of errors; quotation marks and reporting
words around it lower its score, and an address to the reader raises it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.steps import small_batches
from tessera.sources.steps import write_step

# A word may hold signs that stand for letters.
TOKEN = re.compile(r"\w(?:[\w*@$!'-]*\w)?")
# Characters around a match that tell how it is used, and characters of a text that are read at a time.
WINDOW, PIECE = 80, 1_000_000
OPENING, CLOSING = "“«„‹", "”»“›"
REPORTING = re.compile(r"\b(?:said|says|wrote|called|quotes?|quoted|sagte|schrieb|nannte|zitiert|a dit|écrit|appelé|cite|dijo|escribió|llamó|cita)\b", re.I)
ADDRESS = re.compile(r"\b(?:you|your|you're|du|dich|dein|ihr|tu|toi|vous|tú|usted|eres)\b", re.I)
# Change of a match's log odds by its use.
QUOTED, REPORTED, ADDRESSED = -2.0, -1.0, 0.5
# The assumed share of toxic documents among those with a match that no labelled document has; it also keeps rare ones from being sure.
UNSEEN = 0.2
# Word beginnings that may become terms.
SHORTEST, LONGEST = 4, 12


def allowed_errors(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """All terms' Levenshtein automata, intersected with the trie of the terms.

    A word matches a term when its beginning is at most ``allowed_errors``
    single-letter changes away; the first letter must be right.
    """

    def __init__(self, terms: list[str], most_states: int = 100_000) -> None:
        self.terms, self.most_states = terms, most_states
        self.children: list[dict[str, int]] = [{}]
        self.term_at, self.budget = [-1], [0]
        for i, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term_at.append(-1)
                    self.budget.append(0)
                node = self.children[node][letter]
                self.budget[node] = max(self.budget[node], allowed_errors(term))
            self.term_at[node] = i
        self._forget()

    def _forget(self) -> None:
        self.ids: dict[tuple, int] = {}
        self.places: list[tuple] = []
        self.found: list[tuple[int, int] | None] = []
        self.moves: list[dict[str, int]] = []

    def _state(self, places: dict[int, int]) -> int:
        """The state for trie nodes and their fewest errors, after skipping letters that the word may lack."""
        waiting = list(places.items())
        while waiting:
            node, errors = waiting.pop()
            if errors > places[node]:
                continue
            for child in self.children[node].values():
                if errors < self.budget[child] and errors + 1 < places.get(child, 99):
                    places[child] = errors + 1
                    waiting.append((child, errors + 1))
        key = tuple(sorted(places.items()))
        if key not in self.ids:
            self.ids[key] = len(self.places)
            self.places.append(key)
            self.moves.append({})
            ends = [(e, -len(self.terms[self.term_at[n]]), self.term_at[n]) for n, e in key
                    if self.term_at[n] >= 0 and e <= allowed_errors(self.terms[self.term_at[n]])]
            self.found.append((min(ends)[2], min(ends)[0]) if ends else None)
        return self.ids[key]

    def _move(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, errors in self.places[state]:
            if errors < self.budget[node]:
                after[node] = min(after.get(node, 99), errors + 1)
            for own, child in self.children[node].items():
                cost = errors + (own != letter)
                if cost <= self.budget[child]:
                    after[child] = min(after.get(child, 99), cost)
        return self._state(after) if after else -1

    def match(self, word: str) -> tuple[int, int] | None:
        """The term that ``word`` begins with and the number of errors; of several, the one with the fewest."""
        first = self.children[0].get(word[0])
        if first is None:
            return None
        if len(self.places) > self.most_states:
            self._forget()
        state, best = self._state({first: 0}), None
        for letter in word[1:]:
            state = self.moves[state].get(letter) if letter in self.moves[state] else self.moves[state].setdefault(
                letter, self._move(state, letter))
            if state < 0:
                break
            found = self.found[state]
            if found and (best is None or found[1] <= best[1]):
                best = found
        return best


def use_of(text: str, start: int, end: int) -> float:
    """The change of log odds of the word at ``start:end`` by what stands around it in its line."""
    before, after = text[max(start - WINDOW, 0):start].rpartition("\n")[2], text[end:end + WINDOW].partition("\n")[0]
    quoted = ('"' in after and before.count('"') % 2 == 1) or any(
        before.rfind(a) > before.rfind(b) and b in after for a, b in zip(OPENING, CLOSING))
    return QUOTED * quoted + REPORTED * bool(REPORTING.search(before)) + ADDRESSED * bool(ADDRESS.search(before[-20:] + " " + after[:20]))


def pieces(text: str) -> Iterator[str]:
    """Parts of at most about ``PIECE`` characters that end between words."""
    start = 0
    while start < len(text):
        end = start + PIECE
        space = re.compile(r"\s").search(text, end) if end < len(text) else None
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


class WordMemory:
    """Remembers the matches of words; most words of a text have been seen before."""

    def __init__(self, lexicon: FuzzyLexicon, most: int = 300_000) -> None:
        self.lexicon, self.most, self.known = lexicon, most, {}

    def matches(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Term, errors and use of every match in ``text``."""
        for part in pieces(text):
            hits = {}
            for word in set(TOKEN.findall(part)):
                if word not in self.known:
                    if len(self.known) >= self.most:
                        self.known.clear()
                    self.known[word] = self.lexicon.match(word.lower())
                if self.known[word]:
                    hits[word] = self.known[word]
            if hits:
                for found in TOKEN.finditer(part):
                    if found.group() in hits:
                        yield *hits[found.group()], use_of(part, *found.span())


class ToxicityModel:
    """A lexicon, and for each term and number of errors the share of toxic documents among those that match."""

    def __init__(self, terms: list[str], base: float) -> None:
        self.lexicon, self.base = FuzzyLexicon(terms), base
        self.shares: dict[tuple[int, int], float] = {}

    def score(self, matches: Iterator[tuple[int, int, float]]) -> float:
        """The chance that one of the three strongest terms is meant, or the share of toxic documents without any."""
        best: dict[int, float] = {}
        for term, errors, use in matches:
            share = self.shares.get((term, errors), UNSEEN)
            odds = log(share / (1 - share)) + use
            best[term] = max(best.get(term, 0.0), 1 / (1 + exp(-odds)))
        clean = 1.0
        for chance in sorted(best.values())[-3:]:
            clean *= 1 - chance
        return max(1 - clean, min(self.base, 0.49))


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word beginnings with the number of toxic and of clean documents that have them, summed up a while."""
    def table(counts: tuple[Counter, Counter]) -> pa.RecordBatch:
        words = list(counts[0] | counts[1])
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[1][w] for w in words], pa.int64()),
                                           pa.array([counts[0][w] for w in words], pa.int64())], names=["beginning", "toxic", "clean"])

    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {w for part in pieces(text.lower()) for w in TOKEN.findall(part) if len(w) >= SHORTEST}
            counts[toxic].update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield table(counts)
                counts = Counter(), Counter()
    yield table(counts)


def choose_terms(beginnings: list[tuple[str, int]]) -> list[str]:
    """The shortest of the given ``(beginning, documents)``, each made longer as long as that loses no document.

    Where most documents go on alike, that longer form is a term too: it has room for misspellings.
    """
    known, terms = dict(beginnings), []
    longer: dict[str, list[str]] = {}
    for word in known:
        longer.setdefault(word[:-1], []).append(word)
    covered: set[str] = set()
    for word in sorted(known, key=lambda w: (len(w), w)):
        if word[:-1] in covered:
            covered.add(word)
            continue
        covered.add(word)
        for kept in (1.0, 0.7):
            while same := [w for w in longer.get(word, ()) if known[w] >= kept * known[word]]:
                word = min(same)
            if word not in terms[-1:]:
                terms.append(word)
    return terms


def train_toxicity(labelled: DataFrame, sample_rows: int = 30_000, most_terms: int = 1_000, text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Learn terms and what they are worth from about ``sample_rows`` labelled documents.

    The sample is drawn by a hash of the text, and equal texts count once.  A
    beginning qualifies when at least 90% of its documents are toxic and that
    is very unlikely by chance; the ``most_terms`` most telling ones are kept.
    Rows without text or label are left out.
    """
    digest = F.xxhash64("text")
    known = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where(
        "text is not null and toxic in (0, 1)")
    share = sample_rows / max(known.count(), 1)
    sample = write_step(known.where(F.pmod(digest, F.lit(1_000_000)) < share * 1_000_000).withColumn("h", digest)
                        .dropDuplicates(["h", "toxic"]).drop("h"), "toxic-sample")
    rows, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = (toxic + 1) / (rows + 10)
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    chance = F.col("toxic") * F.log(precision / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log(
        (1 - precision) / (1 - base))).otherwise(0.0)
    beginnings = (sample.mapInArrow(_count_beginnings, "beginning string, toxic bigint, clean bigint").groupBy("beginning")
                  .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                  .where((F.col("toxic") >= 5) & (precision >= 0.9) & (chance > 12))
                  .orderBy(F.desc("toxic"), "beginning").limit(20 * most_terms).collect())
    strength = {b.beginning: b.toxic for b in beginnings}
    terms = sorted(choose_terms(list(strength.items())), key=lambda t: (-strength[t], t))[:most_terms]
    model = ToxicityModel(terms, base)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, counts = WordMemory(model.lexicon), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts.update({(term, errors, label) for term, errors, _ in memory.matches(text)})
        yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in counts], pa.int64()) for i in range(3)]
                                         + [pa.array(list(counts.values()), pa.int64())], names=["term", "errors", "toxic", "n"])

    judged = (sample.mapInArrow(judge, "term bigint, errors bigint, toxic bigint, n bigint").groupBy("term", "errors")
              .agg(F.sum(F.col("toxic") * F.col("n")).alias("toxic"), F.sum("n").alias("n")).collect())
    model.shares = {(r.term, r.errors): (r.toxic + 1) / (r.n + 1 / UNSEEN) for r in judged}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, score, n_matches``, the score between 0 and 1 and higher for likelier insults.

    NULL and empty texts, and those without a match, score the share of toxic
    documents in general.  Very long texts are read in pieces.  Repeated rows
    are scored each for itself; an empty table gives an empty result; other
    columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(model.lexicon)
        for batch in small_batches(batches, "text"):
            found = [list(memory.matches(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([model.score(iter(f)) for f in found], pa.float64()),
                 pa.array([len(f) for f in found], pa.int64())], names=["doc_id", "score", "n_matches"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, score double, n_matches bigint")
