"""Weekly top songs per country, from daily chart snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_divide

from tallyhouse.operators.ranking import top_per_group
from tallyhouse.plans.charts.entries import clean_entries
from tallyhouse.plans.charts.leaderboards import POPULARITY, popularity_sort_order
from tallyhouse.plans.charts.trends import filter_dated_entries
from tallyhouse.sources.bucketed import Batch
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.base import StreamingJob, merge_batch_into_totals

_LEADERBOARD_KEYS = {"country": "string", "week_start": "date"}
_SUM_COLUMNS = ("points", "rated", "entries")

SONG_TOTALS = Table(
    "song_totals",
    {
        **_LEADERBOARD_KEYS,
        "song_name": "string",
        **dict.fromkeys(_SUM_COLUMNS, "bigint"),
    },
)
LEADERBOARDS = Table(
    "boards",
    {
        **_LEADERBOARD_KEYS,
        "position": "int",
        "song_name": "string",
        POPULARITY: "double",
        "entries": "bigint",
    },
)


class WeeklyLeaderboards(StreamingJob):
    """Track the ``k`` most popular songs per country and week. Late rows update their own week.

    Totals are kept for all songs, since any of them may later enter the top ``k``.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 10) -> None:
        super().__init__(spark, folder)
        self._k = k
        four_week_bucket = expr("unix_date(week_start) div 28")
        self._totals = self._table(SONG_TOTALS, four_week_bucket)
        self._boards = self._table(LEADERBOARDS, four_week_bucket)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_dated_entries(clean_entries(stream_df)).selectExpr(
            "country",
            "trunc(day, 'week') AS week_start",
            "song_name",
            f"{POPULARITY} AS points",
            f"int({POPULARITY} IS NOT NULL) AS rated",
            "1 AS entries",
        )

    def apply(self, batch: Batch, rows: DataFrame) -> None:
        affected_buckets = merge_batch_into_totals(
            self._totals, batch, rows, [*_LEADERBOARD_KEYS, "song_name"]
        )
        averages_df = self._totals.read(affected_buckets).withColumn(
            POPULARITY, try_divide("points", "rated")
        )
        top_songs_df = top_per_group(
            averages_df,
            list(_LEADERBOARD_KEYS),
            popularity_sort_order("song_name"),
            self._k,
        )
        self._boards.replace(batch, affected_buckets, top_songs_df)

    def read(self) -> DataFrame:
        return self._boards.read()
