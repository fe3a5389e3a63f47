"""Text cleaning and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: skip the slow whitespace lookup when both ends are printable ASCII.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def strip_to_null(text: Column | str) -> Column:
    """Strip whitespace and convert empty strings to null."""
    return F.nullif(strip_whitespace(text), F.lit(""))


def normalise_locality(text: Column | str) -> Column:
    """Normalise to single-spaced, lowercase ASCII words so that spelling variants match."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def locality_key(city: Column | str, locality: Column | str) -> Column:
    """Build a composite key from city and locality, or null if either is null.

    The city is included because locality names are not unique across cities.
    """
    return F.concat(city, F.lit(" | "), locality)


def capitalise_if_lower(name: Column) -> Column:
    """Capitalise each run of letters, unless the name already contains a capital letter."""
    runs = F.split(name, r"(?<=\P{IsLowercase})(?=\p{IsLowercase})")
    capitalised = F.transform(
        runs,
        lambda run: F.concat(
            F.initcap(F.substring(run, 1, 1)), F.substr(run, F.lit(2))
        ),
    )
    has_capital = name.rlike(r"[\p{IsUppercase}\p{IsTitlecase}]")
    return F.when(has_capital, name).otherwise(F.array_join(capitalised, ""))
