"""Each query equals its reference SQL (run by DuckDB over the same tables)."""

import os

import pytest

from compare import assert_same
from martline.plans import  music, text


def _id(case):
    return case[0].__name__


ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_conform_songs_typed(spark, root):
    assert_same(music.conform_songs(spark, root), music.CONFORM_SCHEMA_SQL, root)


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd-row tables")
def test_conform_songs_fails_on_null_title(spark):
    with pytest.raises(Exception, match="required"):
        music.conform_songs(spark, ODD).collect()
