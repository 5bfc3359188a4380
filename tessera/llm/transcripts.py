"""Recover the turns of plain-text chat transcripts and render them in one format.

Speaker markers in transcripts vary and are sometimes missing.  A hidden
Markov model reads a transcript line by line: its states are the roles, each
split into the first line of a turn and later ones, and what it observes is
the line's marker together with a few features of the line.  The Viterbi
algorithm finds the most likely roles, and neighbouring lines of one turn are
joined and rendered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
# Names that speakers go by in transcripts.
NAMES = {"system": "system|instruction|instructions|context", "user": "user|human|customer|question|q|me",
         "assistant": "assistant|bot|ai|agent|answer|a|model"}
NAME = "|".join(NAMES.values())
MARKER = re.compile(rf"\s*(?:\[({NAME})\]:?|\(({NAME})\):?|#+\s*({NAME})\s*:?\s*$|\*\*({NAME}):?\*\*:?|({NAME})\s*[:>])\s*", re.I)
ROLE_OF = {name: role for role, names in NAMES.items() for name in names.split("|")}
# A start or end mark of a rendered turn, also one that was escaped before.
MARK = re.compile(r"<(\\*\|im_(?:start|end)\|>)")
STATES = 2 * len(ROLES)  # 2 * role for the first line of a turn, one more for the others
OBSERVED = 4 * 2 * 2 * 2


def read_line(line: str, after_blank: bool) -> tuple[int, int]:
    """The observed symbol of a line, and where its text starts behind the marker."""
    found = MARKER.match(line)
    role = 1 + ROLES.index(ROLE_OF[next(g for g in found.groups() if g).lower()]) if found else 0
    text = line.rstrip()
    return ((role * 2 + text.endswith("?")) * 2 + after_blank) * 2 + (len(text) > 80), found.end() if found else 0


def observe(transcript: str) -> tuple[list[str], np.ndarray, list[int]]:
    """Lines with text, their symbols and where their text starts."""
    lines, symbols, starts, blank = [], [], [], False
    for line in transcript.split("\n"):
        if line.strip():
            symbol, start = read_line(line, blank)
            lines.append(line)
            symbols.append(symbol)
            starts.append(start)
        blank = not line.strip()
    return lines, np.array(symbols, np.int64), starts


class RoleModel:
    """Log probabilities of the first state, of the next state and of the observed symbol."""

    def __init__(self, first: np.ndarray, following: np.ndarray, symbols: np.ndarray) -> None:
        scaled = lambda counts: np.log((counts + 0.1) / (counts + 0.1).sum(axis=-1, keepdims=True))
        self.first, self.following, self.symbols = scaled(first), scaled(following), scaled(symbols)
        # A transcript starts with a turn's first line, and a later line stays with its role.
        self.first[1::2] = -np.inf
        for role in range(len(ROLES)):
            others = np.delete(np.arange(STATES), [2 * role, 2 * role + 1])
            self.following[others, 2 * role + 1] = -np.inf

    def roles(self, symbols: np.ndarray) -> list[int]:
        """The most likely state of each line (Viterbi)."""
        if not len(symbols):
            return []
        seen = self.symbols.T[symbols]
        score, back = self.first + seen[0], np.zeros((len(symbols), STATES), np.int8)
        for i in range(1, len(symbols)):
            paths = score[:, None] + self.following
            back[i] = paths.argmax(axis=0)
            score = paths.max(axis=0) + seen[i]
        states = [int(score.argmax())]
        for i in range(len(symbols) - 1, 0, -1):
            states.append(int(back[i, states[-1]]))
        return states[::-1]


def fit_role_model(labelled: DataFrame, text_col: str = "transcript", turns_col: str = "line_turns",
                   roles_col: str = "line_roles") -> RoleModel:
    """Count states over all labelled transcripts.

    ``line_roles`` and ``line_turns`` give the role and the turn number of
    each line that has text.  Each task returns a table of counts whose size
    is fixed by the model; rows whose arrays do not fit their lines, or with an
    unknown role, are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((STATES, 1 + STATES + OBSERVED), np.int64)
        for batch in batches:
            for text, turns, roles in zip(*(batch.column(i).to_pylist() for i in range(3))):
                _, symbols, _ = observe(text or "")
                if not len(symbols) or len(symbols) != len(turns or ()) or len(turns) != len(roles or ()) or set(roles) - set(ROLES):
                    continue
                later = np.append(False, np.equal(turns[1:], turns[:-1]))
                states = 2 * np.array([ROLES.index(r) for r in roles]) + later
                totals[states[0], 0] += 1
                np.add.at(totals, (states[:-1], 1 + states[1:]), 1)
                np.add.at(totals, (states, 1 + STATES + symbols), 1)
        at = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(totals[at])], names=["i", "j", "n"])

    counts = (labelled.select(text_col, turns_col, roles_col).mapInArrow(count, "i bigint, j bigint, n bigint")
              .groupBy("i", "j").agg(F.sum("n").alias("n")).collect())
    totals = np.zeros((STATES, 1 + STATES + OBSERVED))
    for i, j, n in counts:
        totals[i, j] = n
    return RoleModel(totals[:, 0], totals[:, 1:1 + STATES], totals[:, 1 + STATES:])


def parse_transcript(model: RoleModel, transcript: str) -> tuple[list[str], list[dict]]:
    """The role of each line with text, and the turns as ``role`` and ``text``.

    Lines keep their indentation, and blank lines inside a turn stay.
    """
    _, symbols, starts = observe(transcript)
    states, turns, at, blank = model.roles(symbols), [], 0, 0
    for line in transcript.split("\n"):
        if not line.strip():
            blank += 1
            continue
        # Only a turn's first line loses its marker; later ones may look like one by chance.
        if states[at] % 2 == 0:
            turns.append({"role": ROLES[states[at] // 2], "text": line[starts[at]:]})
        else:
            turns[-1]["text"] += "\n" * (blank + 1) * bool(turns[-1]["text"]) + line
        at, blank = at + 1, 0
    return [ROLES[s // 2] for s in states], turns


def render_turns(turns: Sequence[dict]) -> str:
    """Turns between start and end marks, each with its role in the first line.

    A mark inside a text gets a backslash before its first bar, and one more
    if it has some already, so a text can neither end its turn nor start one.
    """
    return "".join(f"<|im_start|>{t['role']}\n{MARK.sub(r'<\\\g<1>', t['text'])}<|im_end|>\n" for t in turns)


def format_transcripts(transcripts: DataFrame, model: RoleModel, id_col: str = "conv_id", text_col: str = "transcript") -> DataFrame:
    """One row per transcript: ``conv_id, line_roles, turns, rendered``.

    A NULL or blank transcript has no lines, no turns and an empty rendering.
    Repeated rows are parsed each for itself; an empty table gives an empty
    result; other columns are not read.  A very long transcript is parsed
    whole; of equally likely roles the first in ``ROLES`` is taken.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            parsed = [parse_transcript(model, t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([r for r, _ in parsed], pa.list_(pa.string())),
                 pa.array([t for _, t in parsed], pa.list_(turn)), pa.array([render_turns(t) for _, t in parsed], pa.string())],
                names=["conv_id", "line_roles", "turns", "rendered"])

    kind = transcripts.schema[id_col].dataType.simpleString()
    return transcripts.selectExpr(f"`{id_col}` as conv_id", f"`{text_col}` as text").mapInArrow(
        run, f"conv_id {kind}, line_roles array<string>, turns array<struct<role:string,text:string>>, rendered string")
