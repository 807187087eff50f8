"""Display columns of an item card: store link, publisher text and release date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_STORE_URL = "https://store.example.com/app/"

# Day, English three-letter month, comma, four-digit year, e.g. "3 Nov, 2016".
RELEASE_DATE_PATTERN = r"^[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec), [0-9]{4}$"


def item_url(item_id: Column, base_url: str = DEFAULT_STORE_URL) -> Column:
    return F.concat(F.lit(base_url), item_id.cast("string"))


def join_publishers(publishers: Column) -> Column:
    return F.array_join(publishers, ", ")


def release_date(text: Column) -> Column:
    return F.when(text.rlike(RELEASE_DATE_PATTERN), F.try_to_date(text, "d MMM, yyyy"))
