"""Estimate the effect of each theme on the star rating, per bank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from starsift.functions.expressions import nested_literal, named_exprs
from starsift.functions.ratings import is_valid_rating
from starsift.functions.themes import ThemeRules
from starsift.operators.themes import theme_pair_totals

_ZERO_TOLERANCE = 1e-9

# Gauss-Jordan elimination on the augmented matrix `equations`. The system is positive definite, so no pivot is zero.
_LINEAR_SOLVER_SQL = """
    aggregate(
        sequence(0, size(equations) - 1),
        equations,
        (m, k) -> transform(m, (line, i) -> zip_with(line, m[k], (x, y) ->
                      IF(i = k, x / m[k][k], x - line[k] * y / m[k][k]))),
        m -> transform(m, line -> element_at(line, -1)))"""


def estimate_theme_effects(
    tagged: DataFrame, rules: ThemeRules, reg_param: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of rating on theme indicators for each bank. The intercept is not penalised.

    The normal equations are built from sums, so a bank of any size aggregates to one row with a small matrix.
    """
    pair_totals = theme_pair_totals(
        tagged.filter(is_valid_rating("rating")),
        rules,
        "bank",
        reviews="1",
        stars="rating",
    )
    indices_sql = f"sequence(0, {len(rules.names)})"
    equations_sql = f"""
        transform({indices_sql}, i -> array_append(
            transform({indices_sql}, j -> coalesce(sums[array(least(i, j), greatest(i, j))].reviews, 0)
                                        + IF(i = j AND i > 0, {reg_param!r}D, 0)),
            double(coalesce(sums[array(0, i)].stars, 0))))"""
    return (
        pair_totals.groupBy("bank")
        .agg(
            *named_exprs(
                sums="map_from_entries(collect_list(struct(array(a, b), struct(reviews, stars))))"
            )
        )
        .withColumn("equations", expr(equations_sql))
        .withColumn("fit", expr(_LINEAR_SOLVER_SQL))
        .select(
            "*",
            posexplode(nested_literal(rules.names, "array<string>")).alias(
                "i", "theme"
            ),
        )
        .selectExpr(
            "bank",
            "theme",
            "coalesce(sums[array(0, i + 1)].reviews, 0) AS mentions",
            f"IF(abs(fit[i + 1]) <= {_ZERO_TOLERANCE}, 0, fit[i + 1]) AS coefficient",
            "fit[0] AS intercept",
        )
    )
