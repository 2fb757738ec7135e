"""Markdown rendering of the report text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starsift.operators.ranking import add_row_numbers


def outline(complaints: DataFrame, top_themes: DataFrame) -> DataFrame:
    """Render the header and one section per bank as ``line_no`` and ``line`` rows, most speed complaints first.

    Takes the per-bank results of ``insights.speed_complaints`` and ``insights.get_top_themes``.
    """
    header = """array(
        '# Customer experience report',
        '',
        format_string('%d reviews with three stars or fewer complain about speed.', total_complaints))"""
    section = """array(
        '',
        '## ' || bank,
        '',
        '- Speed complaints: ' || complaints,
        '- Most praised: ' || coalesce(driver_theme || ' (' || driver_reviews || ')', 'no theme'),
        '- Main pain point: ' || coalesce(pain_theme || ' (' || pain_reviews || ')', 'no theme'))"""
    banks = add_row_numbers(
        complaints.join(top_themes, "bank"), [desc("complaints"), "bank"], "place"
    )
    header_lines = banks.filter("place = 0").selectExpr(
        "0 AS above", f"posexplode({header}) AS (i, line)"
    )
    section_lines = banks.selectExpr(
        f"size({header}) + place * size({section})", f"posexplode({section})"
    )
    return header_lines.union(section_lines).selectExpr(
        "int(above + i + 1) AS line_no", "line"
    )
