"""Tables fit for publication: small cells are hidden so that the totals don't give them away.

A table with its totals is a network in which every count flows: from its
province to its status, on through that status's total and the grand total, and
back through the province's total.  Other values that fit the published numbers
differ from the true ones by loops through hidden cells.  So a hidden cell is safe
exactly if such a loop passes through it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labour_analytics.plans.survey_jobs import survey

MIN_N = 5
TOTAL = "Total"

Cell = tuple[int, int]


class _Loops:
    """The hidden cells of one table as arrows between its rows and columns, the last of each being the totals."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts.tolist()
        self.rows, self.columns = counts.shape
        #: For every row and column, the ones that its arrows lead to, as bits.
        self.to = [0] * (self.rows + self.columns)

    def ends(self, cell: Cell) -> tuple[int, int]:
        row, column = cell[0], self.rows + cell[1]
        whole = (cell[0] == self.rows - 1) != (cell[1] == self.columns - 1)
        return (column, row) if whole else (row, column)

    def switch(self, cell: Cell) -> None:
        """Hide a published cell, or publish a hidden one.  A count of 0 can only grow."""
        tail, head = self.ends(cell)
        self.to[tail] ^= 1 << head
        if self.counts[cell[0]][cell[1]]:
            self.to[head] ^= 1 << tail

    def _leads(self, start: int, end: int) -> bool:
        seen = new = 1 << start
        while new and not seen >> end & 1:
            node = new.bit_length() - 1
            found = self.to[node] & ~seen
            seen |= found
            new = new & ~(1 << node) | found
        return bool(seen >> end & 1)

    def safe(self, cell: Cell) -> bool:
        """Whether a hidden cell could have another value, by a loop that doesn't just go back over it."""
        tail, head = self.ends(cell)
        self.switch(cell)
        found = self._leads(head, tail) or (self.counts[cell[0]][cell[1]] > 0 and self._leads(tail, head))
        self.switch(cell)
        return found


def hidden_cells(counts: np.ndarray, min_n: int = MIN_N) -> np.ndarray:
    """Which cells of a table to hide; its last row and column are the totals.

    At first all cells are hidden.  Then each one that isn't small is published,
    totals and large counts first, with those that can't stay secret without it,
    unless that would expose a small one.
    """
    loops = _Loops(counts)
    hidden = set(np.ndindex(*counts.shape))
    small = {cell for cell in hidden if 0 < counts[cell] < min_n}
    for cell in hidden:
        loops.switch(cell)
    whole = {cell: (cell[0] == loops.rows - 1) + (cell[1] == loops.columns - 1) for cell in hidden}
    for cell in sorted(hidden - small, key=lambda c: (-whole[c], -counts[c], c)):
        if cell not in hidden:
            continue
        published, exposed = [], [cell]
        while exposed and small.isdisjoint(exposed):
            for other in exposed:
                loops.switch(other)
            hidden.difference_update(exposed)
            published += exposed
            exposed = [other for other in hidden if not loops.safe(other)]
        if exposed:
            for other in published:
                loops.switch(other)
            hidden.update(published)
    out = np.zeros(counts.shape, bool)
    for cell in hidden:
        out[cell] = True
    return out


def safe_published_tables(spark: SparkSession, tables_dir: str, min_n: int = MIN_N) -> DataFrame:
    """Respondents by province and activity status, one table a year, with small counts hidden as NULL.

    Counts from 1 to ``min_n - 1`` are hidden, and as many others as it takes that
    none can be worked out.  Each table lists all its provinces and statuses, NULL
    among them, and ``Total`` for both.  Spark counts the rows; a year's table has
    one number for each province and status.
    """

    def protect(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        places, names = [], []
        for column in ("provincia", "condicion_actividad"):
            values = [None if pd.isna(v) else v for v in cells[column]]
            listed = sorted({*values}, key=lambda v: (v is None, v or ""))
            places.append([listed.index(v) for v in values])
            names.append([*listed, TOTAL])
        counts = np.zeros((len(names[0]), len(names[1])), np.int64)
        counts[places[0], places[1]] = cells["n"]
        counts[-1] = counts.sum(axis=0)
        counts[:, -1] = counts.sum(axis=1)
        shown = pd.array(counts.ravel(), "Int64")
        shown[hidden_cells(counts, min_n).ravel()] = pd.NA
        pairs = [(p, s) for p in names[0] for s in names[1]]
        year = pd.array([None if pd.isna(key[0]) else int(key[0])] * len(pairs), "Int32")
        return pd.DataFrame({"anio": year, "provincia": [p for p, _ in pairs], "condicion_actividad": [s for _, s in pairs], "n": shown})

    counted = survey(spark, tables_dir).groupBy("anio", "provincia", "condicion_actividad").agg(F.count("*").alias("n"))
    return counted.groupBy("anio").applyInPandas(protect, "anio int, provincia string, condicion_actividad string, n long")
