"""Pairing the members of two small sets so that the sum of their weights is greatest."""

from __future__ import annotations

import math


def best_pairs(weights: dict[tuple[int, int], float], rows: int, columns: int) -> dict[int, int]:
    """Row to column, each used once at most; only pairs in ``weights`` (above 0) are allowed.

    Rows enter one by one along the cheapest augmenting path (the Hungarian method).  Every
    row has a column of its own with weight 0, which stands for being left alone.
    """
    width = columns + rows
    cost = [[-weights.get((r, c), -math.inf) for c in range(columns)]
            + [0.0 if c == r else math.inf for c in range(rows)] for r in range(rows)]
    row_price, column_price = [0.0] * rows, [0.0] * width
    owner: list[int | None] = [None] * width
    for new in range(rows):
        least, came_from, done = [math.inf] * width, [-1] * width, [False] * width
        row, column, length = new, -1, 0.0
        while row is not None:
            for c in range(width):
                if not done[c]:
                    reach = length + cost[row][c] - row_price[row] - column_price[c]
                    if reach < least[c]:
                        least[c], came_from[c] = reach, column
            column = min((c for c in range(width) if not done[c]), key=least.__getitem__)
            length, done[column] = least[column], True
            row = owner[column]
        for c in range(width):
            if done[c] and c != column:
                column_price[c] += least[c] - length
                row_price[owner[c]] += length - least[c]
        row_price[new] += length
        while column != -1:
            before = came_from[column]
            owner[column] = new if before == -1 else owner[before]
            column = before
    return {r: c for c, r in enumerate(owner[:columns]) if r is not None}
