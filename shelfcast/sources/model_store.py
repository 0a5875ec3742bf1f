"""Storage for model sets, partitioned by calculation date."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.frames import union_all
from shelfcast.period import day_literal
from shelfcast.sources.files import Folder
from shelfcast.sources.plain import OverwriteTable
from shelfcast.sources.stored import LoadId, MissingTableError

_PARTITION_PATTERN = re.compile(r"calc_date=(\d{4}-\d\d-\d\d)")


@dataclass(frozen=True)
class ModelStore:
    spark: SparkSession
    path: str

    def table(self, calc_date: date) -> OverwriteTable:
        return OverwriteTable(self.spark, f"{self.path}/calc_date={calc_date}")

    def save(
        self, models: DataFrame, calc_date: date, load: LoadId | None = None
    ) -> None:
        """Overwrite the ``calc_date`` partition with ``models``. Its previous model set can no longer be loaded."""
        self.table(calc_date).replace(models, load)

    def latest_date(self) -> date:
        """Return the latest calculation date with a committed model set, regardless of write order."""
        for calc_date in self._dates():
            return calc_date
        raise MissingTableError(
            f"No model set has been saved under {self.path}; train one first"
        )

    def load(self, calc_date: date | None = None) -> DataFrame:
        """Load the model set for the given date (the latest by default) and add a ``calc_date`` column."""
        calc_date = calc_date or self.latest_date()
        return (
            self.table(calc_date)
            .read()
            .selectExpr("*", f"{day_literal(calc_date)} AS calc_date")
        )

    def load_all(self) -> DataFrame:
        """Load all model sets, flagging the rows of the latest set with ``is_latest``."""
        is_latest_expr = f"calc_date = {day_literal(self.latest_date())} AS is_latest"
        return union_all(map(self.load, self._dates())).selectExpr("*", is_latest_expr)

    def _dates(self) -> Iterator[date]:
        for name in reversed(Folder(self.spark, self.path).names()):
            if (match := _PARTITION_PATTERN.fullmatch(name)) and self.table(
                calc_date := date.fromisoformat(match[1])
            ).exists():
                yield calc_date
