"""Input schema derived from a model's training listings, used for validation and scoring."""

from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rentlens.errors import InvalidInput, MissingInputError
from rentlens.operators.features import count_categories, count_levels
from rentlens.operators.markets import locality_directory, market_medians
from rentlens.operators.ordering import with_rank
from rentlens.operators.quantiles import MIN_MEDIAN_MAX, quantiles
from rentlens.session import concurrently
from rentlens.settings import NUMBER_FIELDS
from rentlens.sources.scratch import stage
from rentlens.sources.store import Store

FORMAT_VERSION = 1

# Maximum choices listed per field in an error message; the rest are reported as a count.
MAX_LISTED_CHOICES = 20


def profile_fields(clean_df: DataFrame) -> DataFrame:
    """Rank each categorical field's choices by frequency and compute each numeric field's range.

    The most frequent choice ranks first, and range rows have ``choice_rank`` 0. Medians of room
    counts are rounded down.
    """
    levels = count_levels(count_categories(clean_df)).toDF(
        "field_name", "choice", "n_listings"
    )
    choices = with_rank(
        levels, ["field_name"], [F.desc("n_listings"), "choice"], "choice_rank"
    )
    numeric_values = clean_df.unpivot([], list(NUMBER_FIELDS), "field_name", "amount")
    ranges = quantiles(
        numeric_values, ["field_name"], "amount", MIN_MEDIAN_MAX
    ).selectExpr(
        "field_name",
        "0 AS choice_rank",
        "string(NULL) AS choice",
        "n AS n_listings",
        "quantiles[0] AS min_value",
        "quantiles[2] AS max_value",
        "if(field_name = 'size_sqft', quantiles[1], floor(quantiles[1])) AS median_value",
    )
    return ranges.unionByName(choices, allowMissingColumns=True)


class Fields:
    """Materialized ``profile_fields`` output, with the few values query plans need as literals."""

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def of(cls, clean_df: DataFrame) -> "Fields":
        return cls(stage(profile_fields(clean_df)))

    @cached_property
    def _leading(self) -> list[Row]:
        rows = self.table.where(f"choice_rank <= {MAX_LISTED_CHOICES}").collect()
        return sorted(rows, key=lambda row: row.choice_rank)

    def common_choices(self, field: str) -> list[str]:
        """Return the field's most frequent choices. The first is the default."""
        return [row.choice for row in self._leading if row.field_name == field]

    def default_choice(self, field: str) -> str | None:
        return next(iter(self.common_choices(field)), None)

    @cached_property
    def _choice_counts(self) -> dict[str, int]:
        return dict(self.table.groupBy("field_name").max("choice_rank").collect())

    def choice_count(self, field: str) -> int:
        num_listed = len(self.common_choices(field))
        return (
            num_listed
            if num_listed < MAX_LISTED_CHOICES
            else self._choice_counts[field]
        )

    @property
    def ranges(self) -> dict[str, tuple[float, float]]:
        range_rows = [row for row in self._leading if row.choice_rank == 0]
        return {row.field_name: (row.min_value, row.max_value) for row in range_rows}

    @property
    def rows_used(self) -> int:
        return max((row.n_listings for row in self._leading), default=0)


class InputSchema:
    """The published choices and ranges, known localities and market medians."""

    _JOURNAL = "input_schema"

    def __init__(self, fields: Fields, localities: DataFrame, markets: DataFrame):
        self.fields = fields
        self.localities = localities
        self.markets = markets

    @classmethod
    def publish(
        cls, store: Store, listings: DataFrame, clean_df: DataFrame
    ) -> "InputSchema":
        """Write the three tables, commit them atomically, and return the persisted schema."""
        journal = store.journal(cls._JOURNAL)
        fields, localities, markets = concurrently(
            store.spark,
            lambda: journal.write_rows(profile_fields(clean_df)),
            lambda: journal.write_rows(locality_directory(listings)),
            lambda: journal.write_rows(market_medians(clean_df)),
        )
        stored_fields = Fields(journal.read_rows(fields))
        journal.record(
            {
                "format_version": FORMAT_VERSION,
                "rows_used": stored_fields.rows_used,
                "fields": fields,
                "localities": localities,
                "markets": markets,
            }
        )
        return cls(
            stored_fields, journal.read_rows(localities), journal.read_rows(markets)
        )

    @classmethod
    def load(cls, store: Store) -> "InputSchema":
        journal = store.journal(cls._JOURNAL)
        entry = journal.entry()
        if entry is None:
            raise MissingInputError(
                f"No input schema is published in {store.folder.path}. Promote a model first."
            )
        if entry["format_version"] != FORMAT_VERSION:
            raise InvalidInput(
                f"The input schema in {store.folder.path} has format {entry['format_version']}, "
                f"but this release reads format {FORMAT_VERSION}. Publish it again."
            )
        return cls(
            Fields(journal.read_rows(entry["fields"])),
            journal.read_rows(entry["localities"]),
            journal.read_rows(entry["markets"]),
        )
