"""Yearly stages that share one ledger and can be restarted.

Each attempt at a stage writes into a folder of its own. Its ledger entry names
that folder, and readers see only folders of a year's latest ``ok`` entry. So a
result and its entry become visible together, a stopped or failed attempt
leaves nothing that could be read, and a repeated one replaces whole years.
Folders that no entry points to any more are left for the operator to remove.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources import ledger

#: Characters of an error's text that the ledger keeps.
ERROR_CHARS = 2000


@dataclass(frozen=True)
class Outcome:
    """What a stage reports about one finished year."""

    rows_out: int
    metrics: Mapping[str, float] = field(default_factory=dict)


#: Runs a stage for some years, writing below a new folder; a text says why a year failed.
Work = Callable[[list[int], str], Mapping[int, Outcome | str]]


class StageStore:
    """Stage results below ``root``, as the ledger there shows them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    def runs(self) -> DataFrame:
        return ledger.read_runs(self.spark, self.ledger)

    def folders(self, stage: str) -> dict[int, str]:
        """The folder that holds each finished year's current result, for years that have rows."""
        done = ledger.latest_entries(self.runs().where((F.col("stage") == stage) & (F.col("status") == "ok")))
        return {r["year"]: f"{self.root}/{dict(r['params'])['output']}" for r in done.where("rows_out > 0").select("year", "params").collect()}

    def read(self, stage: str, table: str, years: Iterable[int] | None = None) -> DataFrame:
        """A stage's table over all finished years, or those of ``years``."""
        held: dict[str, list[int]] = {}
        for year, folder in self.folders(stage).items():
            if years is None or year in years:
                held.setdefault(folder, []).append(year)
        if not held:
            raise LookupError(f"no finished year of {stage}")
        parts = [self.spark.read.parquet(f"{folder}/{table}").where(F.col("year").isin(some)) for folder, some in sorted(held.items())]
        return reduce(DataFrame.unionByName, parts)

    def record(self, rows: Sequence[tuple]) -> None:
        ledger.record_runs(self.spark, self.ledger, rows)

    def run(
        self, stage: str, years: Iterable[int], work: Work, needs: Sequence[str] = (), params: Mapping[str, object] | None = None, force: bool = False
    ) -> dict[int, str]:
        """Run ``stage`` for the years without an ``ok`` entry, or for all with ``force``.

        The years run as one batch. A batch that fails is halved until the broken
        years stand alone, so they stop no other. A year without a result of the stages
        that this one ``needs`` fails without being tried. Returns each tried year's status.
        """
        params = dict(params or {}, force=force)
        plan = ledger.pending_stage_years(self.spark, self.runs(), years=sorted(set(years)), stages=[stage], force=force)
        todo = sorted(r["year"] for r in plan.where("todo").select("year").collect())
        lacking = {year: stage for stage in reversed(needs) for year in set(todo) - set(self.folders(stage))}
        ready = [year for year in todo if year not in lacking]
        status = {}

        def finish(rows: list[tuple]) -> None:
            self.record(rows)
            status.update({row[2]: row[3] for row in rows})

        def failure(year: int, started, error: object) -> tuple:
            return ledger.run_row(stage, year, "failed", started, ledger.now(), params=params | {"error": str(error)[:ERROR_CHARS]})

        finish([failure(year, ledger.now(), f"{stage} has no result") for year, stage in lacking.items()])
        batches = [ready] if ready else []
        while batches:
            batch, started = batches.pop(), ledger.now()
            output = f"{stage}/{secrets.token_hex(8)}"
            try:
                done = work(batch, f"{self.root}/{output}")
            except Exception as error:
                if len(batch) > 1:
                    half = len(batch) // 2
                    batches += [batch[half:], batch[:half]]
                else:
                    finish([failure(batch[0], started, error)])
                continue
            rows = []
            for year in batch:
                outcome = done.get(year, "no rows to work on")
                if isinstance(outcome, str):
                    rows.append(failure(year, started, outcome))
                else:
                    rows.append(ledger.run_row(stage, year, "ok", started, ledger.now(), outcome.rows_out, params | {"output": output}, outcome.metrics))
            finish(rows)
        return status
