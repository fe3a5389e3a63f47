"""Parse floor descriptions such as '3 out of 5'."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.literals import constant
from rentlens.functions.text import strip_whitespace

# Floor numbers for the non-numeric floor labels used in listings.
NAMED_FLOORS = {"Ground": 0, "Upper Basement": -1, "Lower Basement": -2}


def _parse_number(text: Column) -> Column:
    return F.when(
        text.rlike(r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"), text.try_cast("double")
    )


def parse_floors(df: DataFrame) -> DataFrame:
    """Parse ``floor_text`` into ``current_floor``, ``total_floors`` and ``total_raised``.

    A part that is neither a number nor a named floor parses to null. If the current floor exceeds
    the total, the total is raised to match and ``total_raised`` is set.
    """
    floor_part = F.get("_sides", 0)
    total_part = F.get("_sides", 1)
    named_floor = constant(NAMED_FLOORS, "map<string,double>")[floor_part]
    return (
        df.withColumn("_sides", F.split(strip_whitespace("floor_text"), " out of ", 2))
        .withColumns(
            {
                "current_floor": F.coalesce(named_floor, _parse_number(floor_part)),
                "_height": _parse_number(total_part),
            }
        )
        .selectExpr(
            "* EXCEPT (_sides, _height)",
            "if(current_floor > _height, current_floor, _height) AS total_floors",
            "(current_floor > _height) IS TRUE AS total_raised",
        )
    )
