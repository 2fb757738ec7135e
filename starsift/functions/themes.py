"""Keyword rules that tag reviews with themes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    expr,
    lit,
    size,
    split,
    when,
)

from starsift.functions.expressions import (
    ColumnOrName,
    column,
    nested_literal,
    sql_string_literal,
)
from starsift.functions.ratings import is_low_rating

ACCESS_THEME = "Account Access Issues"
RELIABILITY_THEME = "Reliability & Bugs"
DEFAULT_THEME = "General/Other"

# Phrases that mark a low-rated review as a speed complaint.
SPEED_PHRASES = ("slow", "loading", "transfer", "takes time", "delay")

# Maximum number of keywords to inline in the query plan, where each is checked against every review.
MAX_INLINE_KEYWORDS = 300


@dataclass
class ThemeRules:
    """A mapping from themes, in label order, to their lowercase keywords.

    Keywords match as substrings of the lowercased text, including inside words and URLs.
    """

    keywords: Mapping[str, Sequence[str]]

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> ThemeRules:
        """Load rules from a DataFrame with ``theme_id`` (the sort order), ``theme`` and ``keywords`` columns."""
        capped_df = rules_df.select(
            "theme_id",
            "theme",
            F.slice("keywords", 1, MAX_INLINE_KEYWORDS + 1).alias("keywords"),
        )
        rows = capped_df.take(MAX_INLINE_KEYWORDS + 1)
        if sum(max(len(row.keywords), 1) for row in rows) > MAX_INLINE_KEYWORDS:
            return _TableBackedRules(rules_df)
        return cls(_group_keywords_by_theme(rows))

    @property
    def names(self) -> list[str]:
        return list(self.keywords)

    @property
    def are_few(self) -> bool:
        """Whether there are few enough keywords that inline matching is cheaper than an index."""
        return (
            sum(max(len(keywords), 1) for keywords in self.keywords.values())
            <= MAX_INLINE_KEYWORDS
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the rules as a DataFrame with ``theme_id``, ``theme`` and ``keywords`` columns."""
        return spark.tvf.posexplode(self.as_column()).selectExpr(
            "pos AS theme_id", "col.*"
        )

    def only(self, *themes: str) -> ThemeRules:
        """Return the rules filtered to the given themes."""
        return ThemeRules(
            {
                theme: keywords
                for theme, keywords in self.keywords.items()
                if theme in themes
            }
        )

    def changed(
        self,
        remove_keywords: Iterable[str] = (),
        add: Mapping[str, Sequence[str]] | None = None,
    ) -> ThemeRules:
        """Return a copy with ``remove_keywords`` removed from all themes, then ``add`` merged in.

        New themes are appended at the end.
        """
        removed = set(remove_keywords)
        updated = {
            theme: [k for k in keywords if k not in removed]
            for theme, keywords in self.keywords.items()
        }
        for theme, keywords in (add or {}).items():
            updated.setdefault(theme, []).extend(keywords)
        return ThemeRules(
            {
                theme: tuple(dict.fromkeys(keywords))
                for theme, keywords in updated.items()
            }
        )

    def as_column(self) -> Column:
        """Return the rules as an ``array<struct<theme, keywords>>`` literal."""
        rules = [
            {"theme": theme, "keywords": list(keywords)}
            for theme, keywords in self.keywords.items()
        ]
        return nested_literal(
            rules, "array<struct<theme:string,keywords:array<string>>>"
        )

    def position(self, theme: ColumnOrName) -> Column:
        """Return the 1-based position of a theme in the rules."""
        return array_position(
            nested_literal(self.names, "array<string>"), column(theme)
        )

    def themes_in(self, text_col: str) -> Column:
        """Return the themes matching a lowercased text column, in rule order; empty (never null) if none match."""
        array_exprs = ["CAST(array() AS ARRAY<STRING>)"]
        for theme, keywords in self.keywords.items():
            predicate = " OR ".join(
                f"contains(`{text_col}`, {sql_string_literal(keyword)})"
                for keyword in keywords
            )
            array_exprs.append(
                f"IF({predicate or 'false'}, array({sql_string_literal(theme)}), array())"
            )
        return expr(f"concat({', '.join(array_exprs)})")


class _TableBackedRules(ThemeRules):
    """Rules kept in a DataFrame for tagging, and collected to the driver only for reports on the rules."""

    are_few = False

    def __init__(self, rules_df: DataFrame):
        self._table = rules_df

    @cached_property
    def keywords(self) -> Mapping[str, Sequence[str]]:
        return _group_keywords_by_theme(
            self._table.select("theme_id", "theme", "keywords").collect()
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        return self._table.selectExpr(
            "min(theme_id) OVER (PARTITION BY theme) AS theme_id", "theme", "keywords"
        )


def _group_keywords_by_theme(
    rows: Iterable[tuple[int, str, list[str | None]]],
) -> dict[str, tuple[str, ...]]:
    keywords_by_theme: dict[str, list[str]] = {}
    for _, theme, keywords in sorted(rows, key=lambda row: row[0]):
        keywords_by_theme.setdefault(theme, []).extend(
            keyword for keyword in keywords if keyword is not None
        )
    return {
        theme: tuple(dict.fromkeys(keywords))
        for theme, keywords in keywords_by_theme.items()
    }


# Default themes and keywords for banking-app reviews, in label order.
BANKING_THEMES = ThemeRules(
    {
        ACCESS_THEME: ("login", "fingerprint", "password", "otp", "access", "username"),
        "Transaction Performance": (
            "slow",
            "transfer",
            "fast",
            "loading",
            "takes time",
            "delay",
            "transaction",
        ),
        "User Interface & Experience": (
            "ui",
            "interface",
            "design",
            "easy",
            "confusing",
            "complicated",
        ),
        RELIABILITY_THEME: (
            "crash",
            "bug",
            "error",
            "reliable",
            "stable",
            "not working",
        ),
        "Customer Support": ("support", "customer care", "help", "call center"),
    }
)


def format_theme_label(themes: ColumnOrName) -> Column:
    """The stored form of a theme list: the names joined with commas, or ``General/Other``."""
    return when(size(themes) > 0, array_join(themes, ", ")).otherwise(DEFAULT_THEME)


def parse_theme_label(label: ColumnOrName) -> Column:
    """Parse a stored label into a theme array. Theme names must not contain commas."""
    label = column(label)
    return when(label != DEFAULT_THEME, split(label, r",\s*")).otherwise(
        array().cast("array<string>")
    )


def is_speed_complaint(text: ColumnOrName, rating: ColumnOrName) -> Column:
    """Return whether a review has three stars or fewer and contains a speed phrase (case-insensitive); never null."""
    # A lookahead on the first letter skips the phrase alternation at most positions.
    first_letters = "".join(sorted({phrase[0] for phrase in SPEED_PHRASES}))
    mentions_speed = column(text).rlike(
        f"(?i)(?=[{first_letters}])(?:{'|'.join(SPEED_PHRASES)})"
    )
    return coalesce(is_low_rating(rating) & mentions_speed, lit(False))
