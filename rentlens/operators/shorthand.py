"""Dictionary-encode frequent values of string columns into one integer to reduce shuffle size."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.literals import constant

CODE_COLUMN = "_shorthand"

# The code has one digit in this base per column. Digit 0 means the value was left unencoded.
_BASE = 16
_SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class DictionaryEncoder:
    """Dictionary encoder for the ``common`` values of each column. The choice of values only
    affects compression: encoding is lossless, and encoded rows are equal iff the originals are.
    """

    common: dict[str, list[str]]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        sample_rows = df.select(*columns).take(_SAMPLE_ROWS)

        def most_common(name: str) -> list[str]:
            counts = Counter(row[name] for row in sample_rows if row[name])
            return [value for value, _ in counts.most_common(_BASE - 1)]

        return cls({name: most_common(name) for name in columns})

    def shortened(self, df: DataFrame) -> DataFrame:
        """Encode common values into ``CODE_COLUMN`` and null them out in their source columns."""
        digits = {
            f"_digit_{i}": F.coalesce(
                F.array_position(constant(values, "array<string>"), F.col(name)),
                F.lit(0),
            )
            for i, (name, values) in enumerate(self.common.items())
        }
        code = " + ".join(f"{digit} * {_BASE**i}" for i, digit in enumerate(digits))
        unencoded = {
            n: F.expr(f"if({digit} = 0, {n}, NULL)")
            for n, digit in zip(self.common, digits)
        }
        return (
            df.withColumns(digits)
            .withColumns({**unencoded, CODE_COLUMN: F.expr(code)})
            .drop(*digits)
        )

    def restored(self, df: DataFrame) -> DataFrame:
        """Decode the output of ``shortened`` back to the original columns."""
        decoded = {}
        for i, (name, values) in enumerate(self.common.items()):
            index = F.expr(f"int({CODE_COLUMN} div {_BASE**i} % {_BASE}) - 1")
            decoded[name] = F.coalesce(
                F.get(constant(values, "array<string>"), index), name
            )
        return df.withColumns(decoded).drop(CODE_COLUMN)
