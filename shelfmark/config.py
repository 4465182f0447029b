"""Export configuration: the target registers and the year tolerance."""

import ast
import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfmark.errors import ConfigError
from shelfmark.functions.years import DEFAULT_TOLERANCE, EXPORT_YEARS, YearBounds
from shelfmark.schema import DUMP_LIBRARY
from shelfmark.sources.tables import collect_lookup_table


@dataclass(frozen=True)
class ExportConfig:
    """A mapping of register names to years, and the tolerance in years around each.

    A register whose year is None matches undated records. Names are opaque and never parsed.

    `library` is the code prefixed to dump record ids. `skip_first_record` reproduces the rows and
    ids of legacy exports, which dropped each dump file's first record. `year_bounds` is the year range
    that the downstream importer supports; None exports all years unchanged.
    """

    registers: Mapping[str, int | None]
    tolerance: float
    library: str = DUMP_LIBRARY
    skip_first_record: bool = False
    year_bounds: YearBounds = EXPORT_YEARS

    def __post_init__(self) -> None:
        if not isinstance(self.registers, Mapping) or not self.registers:
            raise ConfigError(
                "registers must map at least one name to a year or to None"
            )
        for name, year in self.registers.items():
            if not isinstance(name, str) or not (year is None or type(year) is int):
                raise ConfigError(
                    f"register {name!r} needs a text name and a whole year or None: {year!r}"
                )
        if (
            type(self.tolerance) not in (int, float)
            or not 0 <= self.tolerance < math.inf
        ):
            raise ConfigError(
                f"the tolerance must be a number of years, zero or more: {self.tolerance!r}"
            )

    @classmethod
    def from_file(cls, path: str, library: str = DUMP_LIBRARY) -> "ExportConfig":
        """Load `{library: {"registers": {...}, "date_range": n}}` from a JSON or Python literal file."""
        parse = json.loads if str(path).endswith(".json") else ast.literal_eval
        try:
            section = parse(Path(path).read_text(encoding="utf-8"))[library]
            registers = section["registers"]
            tolerance = section["date_range"]
        except KeyError as error:
            raise ConfigError(f"{path} lacks the key {error}") from error
        except (SyntaxError, TypeError, ValueError) as error:
            raise ConfigError(f"{path} is malformed: {error}") from error
        return cls(registers, tolerance, library)

    @classmethod
    def from_table(
        cls, registers: DataFrame, tolerance: float = DEFAULT_TOLERANCE
    ) -> "ExportConfig":
        """Build a config from a DataFrame with `register` and `year` columns."""
        rows = collect_lookup_table(registers.select("register", "year"))
        return cls({row.register: row.year for row in rows}, tolerance)

    def register_table(self, spark: SparkSession) -> DataFrame:
        """Return the registers as a DataFrame with size statistics available to the query planner."""
        columns = {
            "register": pa.array(self.registers.keys(), pa.string()),
            "year": pa.array(self.registers.values(), pa.int32()),
        }
        return spark.createDataFrame(pa.table(columns))
