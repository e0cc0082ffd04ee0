"""Answers to photo requests that owners write, such as 'photos of Olive at the
beach in 2025'.

A request is read into a name, a place and a year.  These choose the photos by
joins on the owner's pets and on pet, place and year together, so a photo only
meets requests that it answers; the text of the request then ranks them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetlake.functions.dates import utc_date
from vetlake.functions.embedding import embed_text
from vetlake.functions.text import norm_key
from vetlake.functions.vectors import score
from vetlake.operators.retrieval import photo_text

# Name, place and year: the year follows the last ' in ', the place the last ' at ' before it.
REQUEST = r"(?s)^photos of (.*) at (.*) in ([0-9]{1,4})\s*\z"


def photo_requests(requests: DataFrame, pets: DataFrame, assets: DataFrame) -> DataFrame:
    """Photos for each request (owner_id, request), ranked by similarity.

    Names and places are compared without regard to case and white space.
    Returns owner_id, request, rank, asset_id and score; a photo without a
    caption or tags has score 0.  Requests of another form, and those that fit
    no pet or photo, have no rows.
    """
    def part(number: int) -> Column:
        return F.regexp_extract("request", REQUEST, number)

    read = requests.select("owner_id", "request").distinct().where(F.col("request").rlike(REQUEST)).select(
        "owner_id", "request", norm_key(part(1)).alias("name"), norm_key(part(2)).alias("place"), part(3).cast("int").alias("year"),
        embed_text("request").alias("asked"))
    named = pets.select("owner_id", norm_key("name").alias("name"), "pet_id")
    photos = assets.where("asset_type = 'photo'").select(
        "asset_id", "pet_id", norm_key("location").alias("place"), F.year(utc_date("taken_at")).alias("year"),
        embed_text(photo_text(F.col("caption"), F.col("auto_tags"))).alias("shown"))
    found = read.join(named, ["owner_id", "name"]).join(photos, ["pet_id", "place", "year"])
    found = found.select("owner_id", "request", "asset_id", F.coalesce(score("asked", "shown"), F.lit(0.0)).alias("score"))
    order = Window.partitionBy("owner_id", "request").orderBy(F.desc("score"), "asset_id")
    return found.select("owner_id", "request", F.row_number().over(order).cast("int").alias("rank"), "asset_id", "score")
