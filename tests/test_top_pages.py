import os

import pytest
from pyspark.sql import functions as F

from postlake.config import new_work_dir
from postlake.plans import top_pages
from postlake.plans.feed import top_posts_paged
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(top_pages.next_top_page(spark, d), d, top_pages.NEXT_TOP_PAGE_SQL)


def test_following_cursors_reads_every_post_once(spark, sf001):
    paged = top_posts_paged(spark, sf001).where("topic IN ('movies', 'boardgames')").cache()
    path = f"{new_work_dir(spark, 'test_top_pages')}/pages"
    top_pages.store_pages(paged, path)
    pages = spark.read.parquet(path)
    cursor, seen = None, []
    while True:
        rows = top_pages.page_after(pages, "boardgames", cursor).orderBy("page_row").collect()
        seen += [r.name for r in rows]
        cursor = rows[0].cursor
        if cursor is None:
            break
    assert seen == [r.name for r in paged.where("topic = 'boardgames'").orderBy("page", "page_row").collect()]
    assert top_pages.page_after(pages, "boardgames", "t3_unknown").count() == 0
    assert top_pages.page_after(pages, "no such topic").count() == 0
    places = pages.select("topic", "page", F.input_file_name()).distinct()
    assert places.count() == places.select("topic", "page").distinct().count()
    plan = top_pages.page_after(pages, "movies")._jdf.queryExecution().toString()
    assert "EqualTo(topic,movies)" in plan and "EqualTo(page,0)" in plan
