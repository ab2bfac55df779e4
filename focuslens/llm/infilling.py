"""Fill-in-the-middle rearrangement of texts, for models that learn to infill.

A text is cut in a prefix, a middle and a suffix at two random places, and
written with the middle last. Places are ranks among the text's units: its code
points, or the matches of a pattern such as words. An indexable skip list finds
them: every link of its lanes tells how many units and how many code points it
passes, so a search from the sparsest lane down adds up both on its way.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = ("<P>", "<S>", "<M>")
# One node in so many of a lane also stands in the lane above.
SPACING = 16


@lru_cache(maxsize=40)
def _raised(doublings: int) -> np.ndarray:
    """Random places of the nodes that also stand in the lane above, for lanes
    of up to ``2 ** doublings`` nodes; the first always does."""
    gaps = np.random.default_rng(1990).geometric(1 / SPACING, (2 << doublings) // SPACING + SPACING)
    return np.concatenate(([0], np.cumsum(gaps)))


class SkipList:
    """Skip list over units of the given widths in code points."""

    def __init__(self, widths: np.ndarray):
        units = np.broadcast_to(np.int64(1), len(widths))
        self.lanes = [(units, widths, None)]
        while len(units) > SPACING:
            raised = _raised(len(units).bit_length())
            nodes = raised[:np.searchsorted(raised, len(units))]
            units, widths, below = np.add.reduceat(units, nodes), np.add.reduceat(widths, nodes), np.append(nodes, len(units))
            self.lanes.append((units, widths, below))

    def code_points(self, rank: int) -> int:
        """How many code points the first ``rank`` units hold."""
        node = passed = reached = 0
        for units, widths, below in reversed(self.lanes):
            while node < len(units) and passed + units[node] <= rank:
                passed += units[node]
                reached += widths[node]
                node += 1
            if below is not None:
                node = below[node]
        return int(reached)


def unit_widths(text: str, unit: str | None) -> np.ndarray:
    """Code points of each unit. What lies between two matches of ``unit``
    belongs to the later one, and what follows the last match to that one."""
    if unit is None:
        return np.broadcast_to(np.int64(1), len(text))
    ends = [m.end() for m in re.finditer(unit, text) if m.end()][:-1]
    return np.diff([0, *ends, len(text)]) if text else np.zeros(0, np.int64)


def rearranged(text: str, name: str, unit: str | None, rate: int, suffix_first: int, marks: tuple[str, str, str]) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text. The first 16
    bytes of the SHA-256 of ``name`` are its four random numbers."""
    digest = hashlib.sha256(name.encode()).digest()
    first, second, third, fourth = (int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))
    widths = unit_widths(text, unit)
    n = len(widths)
    if not text or third % 100 >= rate or any(mark in text for mark in marks):
        return n, "plain", None, None, text
    lanes = SkipList(widths)
    a, b = (lanes.code_points(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    p, s, m = marks
    if fourth % 100 < suffix_first:
        return n, "spm", a, b - a, f"{s}{text[b:]}{p}{text[:a]}{m}{text[a:b]}"
    return n, "psm", a, b - a, f"{p}{text[:a]}{s}{text[b:]}{m}{text[a:b]}"


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str | None = None, rate: int = 90, suffix_first: int = 20,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``n`` counts the text's units. ``rate`` percent of the texts are rearranged,
    ``suffix_first`` percent of these with the suffix before the prefix
    (``spm``), the others as ``psm``. Texts that are null or empty, and those
    that hold one of the three ``marks``, stay ``plain`` and have no lengths.
    Draws depend on ``seed`` and doc_id alone, so repeated rows get equal
    results; a null doc_id draws as an empty one. Other columns are not read.
    """
    if any(mark[:1] in other[1:] for mark in marks for other in marks) or not all(marks) or len(set(marks)) < 3:
        raise ValueError("marks must differ, and none may start with a character that stands later in one")

    def rearrange(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                names = part.column("doc_id")
                rows = [rearranged(text or "", f"{seed}:{'' if name is None else name}", unit, rate, suffix_first, marks)
                        for name, text in zip(names.to_pylist(), part.column("text").to_pylist(), strict=True)]
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [names, *(pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True))],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that was rearranged, from its output and form alone."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    places = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    whole = {name: F.concat(*(F.get(parts, F.lit(i)) for i in order)) for name, order in places.items()}
    return F.when(F.col(form) == "psm", whole["psm"]).when(F.col(form) == "spm", whole["spm"]).otherwise(F.col(output))
