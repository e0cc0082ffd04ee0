"""Written photo requests over a small table of photos."""

import datetime as dt

from vetlake.operators.photo_requests import photo_requests


def test_requests(spark):
    # Pets, photos and requests made up for the test.
    pets = spark.createDataFrame([("p1", "o1", "Olive "), ("p2", "o2", "olive"), ("p3", "o1", "Kit at Sea in Port")], "pet_id string, owner_id string, name string")
    at = lambda year, hour=12: dt.datetime(year, 1, 1, hour, tzinfo=dt.timezone.utc)
    photo = lambda i, pet, place, when, caption, kind="photo": (i, pet, kind, place, when, caption, [])
    assets = spark.createDataFrame([
        photo("a", "p1", "The  Beach", at(2025), "photos beach"), photo("b", "p1", "the beach", at(2025), None), photo("c", "p1", "the beach", at(2025), ""),
        photo("d", "p1", "the beach", at(2024), "beach"), photo("e", "p1", None, at(2025), "beach"), photo("f", "p1", "the beach", None, "beach"),
        photo("g", "p2", "the beach", at(2025), "beach"), photo("h", "p1", "the beach", at(2025), "beach", "video"), photo("i", "p3", "home in town", at(2023), "x")],
        "asset_id string, pet_id string, asset_type string, location string, taken_at timestamp, caption string, auto_tags array<string>")
    beach, kit = "photos of OLIVE at the beach in 2025", "photos of Kit at Sea in Port at home in town in 2023"
    requests = [("o1", beach), ("o1", beach), ("o1", kit), ("o3", beach), ("o1", "a walk"), ("o1", None), ("o1", "photos of Olive at the beach in May")]
    got = photo_requests(spark.createDataFrame(requests, "owner_id string, request string"), pets, assets).collect()
    assert sorted((r.request, r.rank, r.asset_id) for r in got) == [(kit, 1, "i"), (beach, 1, "a"), (beach, 2, "b"), (beach, 3, "c")]
    scores = {r.asset_id: r.score for r in got}
    # Two of the request's eight words are the caption's, if no two share a component.
    assert 0 < scores["a"] <= 1 and scores["b"] == scores["c"] == 0
