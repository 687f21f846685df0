"""Rolling statistics over the last N rows of a series, at a fraction of the cost of N-row frames.

Spark recomputes a sliding frame for every row, so a 252-row maximum reads 252 rows each time. This
module uses frames only for short windows and composes longer windows from a few lagged shorter
ones: 90 rows from three blocks of 30, and 30 from three blocks of 10. Unlike with cumulative sums,
each value depends only on its own window: floating-point errors do not accumulate, and results are
bit-identical regardless of where the series starts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

_MAX_FRAME_ROWS = 10


class TrailingStats:
    """Builds SQL expressions for trailing statistics; ``attach`` adds them to a DataFrame.

    Means and variances are null until the window holds N non-null values. Minimums and maximums
    are also computed over partial windows.
    """

    def __init__(self, partition_by: Sequence[str], order: str):
        self._window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order}"
        self._helpers: dict[str, str] = {}
        self._step_of: dict[str, int] = {}

    def row_number(self) -> str:
        return self._over("row_number()")

    def earlier(self, column: str, rows: int) -> str:
        """Return ``column`` lagged by ``rows`` rows."""
        return self._over(f"lag({column}, {rows})", column) if rows else column

    def mean(self, column: str, rows: int) -> str:
        return f"({self._total(column, rows)} / {rows})"

    def level(self, column: str, rows: int) -> str:
        """Return the mean, or the value itself for a constant window to avoid rounding error."""
        mean = self.mean(column, rows)
        is_constant = f"{self.lowest(column, rows)} = {self.highest(column, rows)}"
        return f"if({is_constant} AND {mean} IS NOT NULL, {column}, {mean})"

    def lowest(self, column: str, rows: int) -> str:
        return self._extreme("min", "least", column, rows)

    def highest(self, column: str, rows: int) -> str:
        return self._extreme("max", "greatest", column, rows)

    def variance(self, column: str, rows: int) -> str:
        """Return the population variance, which is exactly 0 for a constant window."""
        return self.covariance(column, column, rows)

    def covariance(self, x: str, y: str, rows: int) -> str:
        """Return the population covariance: mean within-block plus between-block covariance."""
        size = _block_size(rows)
        if size == rows:
            covar = self._over(
                f"var_pop({x})" if x == y else f"covar_pop({x}, {y})", rows=rows
            )
            is_full = f"{self._total(x, rows)} + {self._total(y, rows)} IS NOT NULL"
            return self._derive(f"if({is_full}, {covar}, NULL)", covar)

        def diff_block_sums(column: str) -> list[str]:
            newest, *older = self._blocks(self._total(column, size), size, rows)
            return [f"({total} - {newest})" for total in older]

        def average(terms: list[str]) -> str:
            return f"({' + '.join(terms)}) / {rows // size}"

        within = self._blocks(self.covariance(x, y, size), size, rows)
        x_diffs = diff_block_sums(x)
        y_diffs = diff_block_sums(y)
        products = [f"{x_diff} * {y_diff}" for x_diff, y_diff in zip(x_diffs, y_diffs)]
        between = f"({average(products)} - {average(x_diffs)} * {average(y_diffs)}) / {size**2}"
        return self._derive(f"{average(within)} + {between}", *within)

    def attach(self, rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add the named expressions, which may reference any statistic from this builder."""
        steps = defaultdict(list)
        for sql, name in self._helpers.items():
            steps[self._step_of[name]].append(f"{sql} AS {name}")
        input_columns = rows.columns
        for _, helpers in sorted(steps.items()):
            rows = rows.selectExpr("*", *helpers)
        return rows.selectExpr(
            *input_columns, *(f"{sql} AS {name}" for name, sql in columns.items())
        )

    def _total(self, column: str, rows: int) -> str:
        size = _block_size(rows)
        if size == rows:
            count, total = (
                self._over(f"{func}({column})", rows=rows) for func in ("count", "sum")
            )
            return self._derive(f"if({count} = {rows}, {total}, NULL)", total)
        blocks = self._blocks(self._total(column, size), size, rows)
        return self._derive(" + ".join(blocks), *blocks)

    def _extreme(self, agg_func: str, combine_func: str, column: str, rows: int) -> str:
        if rows <= _MAX_FRAME_ROWS:
            return self._over(f"{agg_func}({column})", rows=rows)
        size = _MAX_FRAME_ROWS
        while 3 * size < rows:
            size *= 3
        blocks = self._blocks(
            self._extreme(agg_func, combine_func, column, size), size, rows
        )
        return self._derive(f"{combine_func}({', '.join(blocks)})", *blocks)

    def _blocks(self, block: str, size: int, rows: int) -> list[str]:
        """Return lagged blocks covering the window, newest first. The oldest may overlap to fit."""
        return [
            self.earlier(block, min(offset, rows - size))
            for offset in range(0, rows, size)
        ]

    def _over(self, function: str, *inputs: str, rows: int | None = None) -> str:
        frame = f" ROWS {rows - 1} PRECEDING" if rows else ""
        return self._name(
            f"{function} OVER ({self._window}{frame})", inputs, is_window=True
        )

    def _derive(self, sql: str, *inputs: str) -> str:
        return self._name(sql, inputs, is_window=False)

    def _name(self, sql: str, inputs: Sequence[str], is_window: bool) -> str:
        """Register a helper column once. Window expressions go in odd steps to share a pass."""
        name = self._helpers.setdefault(sql, f"_trailing_{len(self._helpers)}")
        step = 1 + max(
            (self._step_of.get(dependency, 0) for dependency in inputs), default=0
        )
        self._step_of[name] = step if step % 2 == is_window else step + 1
        return name


def _block_size(rows: int) -> int:
    """Return a block size that divides the window evenly, or ``rows`` to use a single frame."""
    if rows <= _MAX_FRAME_ROWS:
        return rows
    return next(
        (rows // num_blocks for num_blocks in (3, 2, 5) if rows % num_blocks == 0), rows
    )
