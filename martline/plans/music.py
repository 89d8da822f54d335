"""Music-chart queries over `artists` (id, name, followers) and `songs`.

Both feeds carry numbers as text ('n/a', '12345.0', empty ...). Text is
converted explicitly, never by implicit casts: malformed values become NULL
and fractions are truncated toward zero.
"""

from __future__ import annotations

import contextlib
import io
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.functions.cleaning import suffix_with_id
from martline.functions.numbers import to_decimal, to_long
from martline.operators.joins import match
from martline.operators.schema import conform
from martline.session import load

POPULAR_FOLLOWERS = 50_000_000

# The typed top-song record; song_id and title are required.
SONG_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("artist_id", T.StringType(), True),
    T.StructField("song_duration", T.LongType(), True),
])

_WS = r"[\s\pZ\x{85}\x{0B}]"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _long_sql(c: str) -> str:
    t = _trim(c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")


def _decimal_sql(c: str) -> str:
    t = _trim(c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DECIMAL(38,10)) END")


FOLLOWERS_TO_NUMBER_SQL = f"SELECT id, followers, {_long_sql('followers')} AS followers_count FROM artists"

NAMED_ID_LABELS_SQL = "SELECT id, coalesce(name, '') || '-' || id AS label FROM artists"

CONFORM_SCHEMA_SQL = f"""SELECT song_id, title, artist_id, {_long_sql('song_duration')} AS song_duration
FROM songs"""

JOIN_ARTIST_SONGS_SQL = """SELECT s.song_id, s.title, s.artist_id, s.song_duration, a.name, a.followers
FROM songs s JOIN artists a ON s.artist_id = a.id"""

# CSV round trips read empty text as NULL, hence the NULLIFs.
ARTIST_SONG_TIME_SQL = f"""SELECT a.name, CAST(trunc(sum(s.d)) AS BIGINT) AS total_duration
FROM (SELECT nullif(artist_id, '') AS artist_id, {_decimal_sql("nullif(song_duration, '')")} AS d FROM songs) s
JOIN (SELECT nullif(id, '') AS id, nullif(name, '') AS name,
             {_decimal_sql("nullif(followers, '')")} AS f FROM artists) a
  ON s.artist_id = a.id
WHERE a.f > {POPULAR_FOLLOWERS}
GROUP BY a.name"""


def _artists(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "artists")


def _songs(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "songs")


def followers_to_number(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's follower text as a 64-bit count (NULL when not a number)."""
    a = _artists(spark, root)
    return a.select("id", "followers", to_long("followers").alias("followers_count"))


def named_id_labels(spark: SparkSession, root: str) -> DataFrame:
    """'name-id' per artist; a missing name leaves '-id'."""
    a = _artists(spark, root)
    return a.select("id", suffix_with_id("name", "id").alias("label"))


def conform_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs bound to the typed record; fails if song_id or title is NULL anywhere."""
    return conform(_songs(spark, root), SONG_SCHEMA, casts={"song_duration": to_long})


def artist_songs(songs: DataFrame, artists: DataFrame, strategy: str | None = None) -> DataFrame:
    """Songs with their artist's name and followers (inner join on artist id)."""
    a = artists.select(F.col("id"), F.col("name"), F.col("followers"))
    joined = match(songs, a, songs["artist_id"] == a["id"], "inner", strategy)
    return joined.select("song_id", "title", "artist_id", "song_duration", "name", "followers")


def join_artist_songs(spark: SparkSession, root: str) -> DataFrame:
    """Top songs joined to their artists; the artist side is broadcast after a size check."""
    return artist_songs(_songs(spark, root), _artists(spark, root), strategy="broadcast")


def song_time(artists: DataFrame, songs: DataFrame, strategy: str | None = None,
              min_followers: int = POPULAR_FOLLOWERS) -> DataFrame:
    """Total song duration per name of artists with more than `min_followers` followers.

    Namesakes merge and NULL names form one group. The sum is exact
    (decimal) and truncated toward zero to a long; NULL when no duration parses.
    The follower filter runs on the artist side before the join.
    """
    popular = (artists.select("id", "name", to_decimal("followers").alias("_followers"))
               .where(F.col("_followers") > F.lit(min_followers)).drop("_followers"))
    durations = songs.select("artist_id", to_decimal("song_duration").alias("_ms"))
    joined = match(durations, popular, durations["artist_id"] == popular["id"], "inner", strategy)
    return joined.groupBy("name").agg(F.sum("_ms").cast("bigint").alias("total_duration"))


def artist_song_time(spark: SparkSession, root: str, strategy: str | None = None) -> DataFrame:
    """Song time per popular artist name from the Parquet copies of the feeds."""
    return song_time(_artists(spark, root), _songs(spark, root), strategy)


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """The text of `df.explain(mode)`: the physical plan with scan details."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def join_strategy_comparison(spark: SparkSession, root: str, repeats: int = 3) -> DataFrame:
    """Run the song-time query under sort-merge and broadcast joins; report best times.

    Rows: (strategy, seconds, result_rows, join_operator). Each run executes
    the whole plan into Spark's no-op sink, so only query work is timed.
    """
    out = []
    for strategy in ("merge", "broadcast"):
        df = artist_song_time(spark, root, strategy)
        plan = physical_plan(df)
        op = "BroadcastHashJoin" if "BroadcastHashJoin" in plan else (
            "SortMergeJoin" if "SortMergeJoin" in plan else "other")
        best = None
        for _ in range(repeats):
            t0 = time.perf_counter()
            df.write.format("noop").mode("overwrite").save()
            dt = time.perf_counter() - t0
            best = dt if best is None else min(best, dt)
        out.append((strategy, float(best), df.count(), op))
    return spark.createDataFrame(
        out, "strategy string, seconds double, result_rows bigint, join_operator string")
