"""Batch job that builds a data profile and all leaderboards from daily CSV chart snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.profiling import duplicate_counts
from tallyhouse.plans.charts import entries, leaderboards
from tallyhouse.sources.csv_files import read_lines
from tallyhouse.sources.outputs import publishing
from tallyhouse.sources.scratch import materialize


def run_chart_reports(
    spark: SparkSession,
    csv_path: str,
    output: str | None = None,
    countries: Sequence[str] = leaderboards.COUNTRIES,
    artist: str = leaderboards.FEATURED_ARTIST,
    export_cleaned: bool = False,
    stop_on_unreadable: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Publish the data profile and leaderboards, and return the leaderboards.

    The CSV is parsed once. Duplicate rows are reported but not removed. ``stop_on_unreadable``
    fails the job on non-numeric audio measures; otherwise they are logged and read as null.
    Lines with the wrong number of fields are written to ``quarantine``.
    """
    lines = read_lines(spark, csv_path, multiline=multiline)
    with publishing(spark, output) as run:
        flagged = run.set_aside_malformed(
            entries.parse_entries(lines, mark_unreadable=True)
        )
        entries.check_measures(flagged, stop_on_unreadable)
        parsed = flagged.drop(entries.INVALID_MEASURES_COLUMN)
        cleaned = entries.filter_valid_entries(parsed)
        totals = materialize(leaderboards.song_totals(cleaned))
        output_tables = run.write_tables(
            {
                "leaderboards": leaderboards.build_leaderboards(
                    totals, countries, artist
                ),
                "missing_values": entries.count_missing_values(parsed),
                "duplicate_rows": duplicate_counts(parsed),
                "countries": leaderboards.country_summary(cleaned),
                "release_dates": leaderboards.release_date_counts(cleaned),
                "artists": leaderboards.unique_artists(totals),
            }
        )
        if export_cleaned:
            run.write_csv("cleaned_entries", cleaned)
    return output_tables["leaderboards"]
