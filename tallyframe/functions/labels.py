"""Chart titles, captions, and output file and folder names."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    format_string,
    lit,
    regexp_replace,
    sha1,
    substring,
    when,
)

NATION = "US"

_FOLDER_SLUG_LENGTH = 48
_FOLDER_DIGEST_LENGTH = 12


@dataclass(frozen=True)
class LabelStyle:
    """Label templates for a chart type. `caption` is a printf format string taking total, metric and run time."""

    cases_title: str
    deaths_title: str
    caption: str
    spell_time: Callable[[datetime], str]


# Label templates for the daily and cumulative charts, which differ in capitalization and spacing.
DAILY_LABELS = LabelStyle(
    cases_title=" - New Cases per Day",
    deaths_title=" - Deaths per Day",
    caption="Cumulative:  %s %s\nUpdated:  %s",
    spell_time=lambda time: time.strftime("%B %d, %Y %I:%M%p"),
)
CUMULATIVE_LABELS = LabelStyle(
    cases_title=" - New Cases Per Day",
    deaths_title=" - Deaths per Day",
    caption="Cumulative: %s %s\nUpdated: %s",
    spell_time=datetime.ctime,
)
CUMULATIVE_SUBTITLE = "with smoothed trend line"

# Map labels by metric: (rate name, unit, legend title).
_MAP_LABELS = {
    "incidence": ("Incidence Rate", "cases per 100k population", "Case Rate"),
    "mortality": ("Mortality Rate", "deaths per 100 cases", "Mortality Rate"),
}


def format_total(total: Column) -> Column:
    """Format a count with thousands separators, such as `1,234,567`; `NA` if it is null."""
    return coalesce(format_number(total, 0), lit("NA"))


def build_chart_labels(
    style: LabelStyle, run_time: datetime, source: str | None = None
) -> dict[str, Column]:
    """Build `title`, `caption` and `output_name` from the `metric`, `level`, `state`, `county` and `total` columns.

    If `source` is given, an attribution line is appended to the caption.
    """
    footer = style.spell_time(run_time) + (f"\nSource: {source}" if source else "")
    name = coalesce("county", "state", lit(NATION))
    folder = when(col("level") == "county", concat("state", lit("/"))).otherwise("")

    def select_by_metric(cases: str, deaths: str) -> Column:
        return when(col("metric") == "cases", cases).otherwise(deaths)

    return {
        "title": concat(name, select_by_metric(style.cases_title, style.deaths_title)),
        "caption": format_string(
            style.caption, format_total(col("total")), "metric", lit(footer)
        ),
        "output_name": concat(
            folder, name, select_by_metric("Confirmed.png", "Deaths.png")
        ),
    }


def map_labels(metric: str, disease: str) -> dict[str, str]:
    """Return `title`, `subtitle`, `legend_title` and `output_name` for the `incidence` or `mortality` map."""
    rate, unit, legend = _MAP_LABELS[metric]
    file_name = f"{NATION}{rate.replace(' ', '')}.png"
    return {
        "title": f"{NATION} {disease} {rate}",
        "subtitle": unit,
        "legend_title": legend,
        "output_name": file_name,
    }


def folder_name(name: Column) -> Column:
    """Convert an arbitrary place name to a filesystem-safe folder name.

    A hash of the full name avoids collisions between names that differ only in case, punctuation or a truncated suffix.
    """
    slug = substring(regexp_replace(name, "[^A-Za-z0-9]+", "_"), 1, _FOLDER_SLUG_LENGTH)
    return concat(slug, lit("-"), substring(sha1(name), 1, _FOLDER_DIGEST_LENGTH))
