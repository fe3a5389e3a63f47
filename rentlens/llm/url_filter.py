"""Allow or block pages by matching glob rules against the host and path of their canonical URL."""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.errors import InvalidInput
from rentlens.llm.ragged import Ragged
from rentlens.llm.tasks import prepare_tasks
from rentlens.llm.wildcards import NO_MATCH, WildcardAutomaton, escape

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Keywords that identify a site's category when they appear as whole words in its host name.
_BLOCKED_HOST_KEYWORDS = {
    "adult": ("adult", "escort", "porn", "xxx"),
    "advertising": ("ads", "adserver", "tracker"),
    "gambling": ("bets", "betting", "casino", "poker"),
    "spam": ("linkfarm", "pills", "spam", "warez"),
}


@dataclass(frozen=True)
class Rule:
    """Assigns ``verdict`` to URLs whose concatenated host and path match any of ``globs``."""

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise InvalidInput(f"The rule '{self.name}' must either allow or block.")


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[Rule]:
    """Build rules from (verdict, host, path) tuples, longest first, with block rules winning ties.

    Each rule is named after its host and path, and matches that path prefix on the host and its
    subdomains.
    """
    rules = []
    for verdict, host, path in sites:
        if not path.startswith("/"):
            raise InvalidInput(
                f"The path of the rule for '{host}' must start with a slash."
            )
        prefix = escape(host + path)
        rules.append(Rule(host + path, verdict, (f"{prefix}**", f"*.{prefix}**")))
    return sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK))


def build_host_blocklist_rules() -> list[Rule]:
    """Build rules that block adult, advertising, gambling and spam sites by host name keyword."""

    def build_globs(keyword: str) -> list[str]:
        return [
            f"{prefix}{keyword}[-.]*{path}"
            for prefix in ("", "*[-.]")
            for path in ("", "/**")
        ]

    return [
        Rule(
            category,
            BLOCK,
            tuple(glob for keyword in keywords for glob in build_globs(keyword)),
        )
        for category, keywords in _BLOCKED_HOST_KEYWORDS.items()
    ]


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (first '://' up to '/', '?' or '#'), or '' if absent."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path (end of the host up to '?' or '#'), or '' if there is no host."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) by the first matching rule.

    All rules are evaluated in a single pass over each URL, without a shuffle. Task memory depends
    only on the rules: 64 bytes per glob character.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. If no rule matches, ``rule``
    is null and ``verdict`` is ``default``. A null or empty URL, or one without '://', has an empty
    host and path. URLs are never truncated. Null ids and duplicate rows are classified normally.
    Other columns are ignored, and empty input produces an empty result.
    """
    spark = pages.sparkSession
    prepare_tasks(spark)
    automaton = WildcardAutomaton.compile(
        [glob for rule in rules for glob in rule.globs]
    )
    outcome_type = pa.struct([("rule", pa.string()), ("verdict", pa.string())])
    glob_outcomes = [(rule.name, rule.verdict) for rule in rules for _ in rule.globs]
    outcomes = pa.array([(None, default), *glob_outcomes], outcome_type)
    compiled_rules_bc = spark.sparkContext.broadcast((automaton, outcomes))

    @F.arrow_udf("rule string, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        automaton, outcomes = compiled_rules_bc.value
        return outcomes.take(automaton.first_match(Ragged.of_bytes(urls)) - NO_MATCH)

    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    classified = parsed.withColumn(
        "outcome", match_rules(F.concat("host", "path").cast("binary"))
    )
    return classified.select(*parsed.columns, "outcome.*")
