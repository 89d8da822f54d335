"""Physical plans: pushdown, pruning, bounded top-k, join strategies, no Python."""

import contextlib
import io

from martline.plans import music, numbers, people, text
from martline.plans.music import physical_plan


def plan(df):
    return physical_plan(df)


def test_filters_reach_the_scan(spark, root):
    p = plan(people.people_filter(spark, root))
    assert "PushedFilters" in p and "StringStartsWith(city,г.)" in p
    assert "Python" not in p


def test_projection_prunes_columns(spark, root):
    p = plan(people.project_columns(spark, root))
    assert "ReadSchema: struct<fio:string,age:bigint,phone:string>" in p


def test_top_k_is_a_bounded_take(spark, root):
    assert "TakeOrderedAndProject" in plan(numbers.largest_values(spark, root))


def test_join_strategies_give_the_same_rows(spark, root):
    merge = sorted((tuple(r) for r in music.artist_song_time(spark, root, "merge").collect()), key=repr)
    broadcast = sorted((tuple(r) for r in music.artist_song_time(spark, root, "broadcast").collect()), key=repr)
    assert merge == broadcast and merge


def test_explain_capture_is_quiet(spark, root):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        plan(text.words(spark, root))
    assert buf.getvalue() == ""
