"""Small listing files built by the tests. All names, hosts and places are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import os

COLUMNS = [
    "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude", "longitude",
    "room_type", "price", "minimum_nights", "number_of_reviews", "last_review", "reviews_per_month",
    "calculated_host_listings_count", "availability_365", "file_name", "file_time",
]


def row(id, file_name, file_time, host=7, lat=47.1, lon=8.5, room="Private room", price=120, nights=2, reviews=3,
        last="2020-05-01", rate=0.5, avail=100, name="Quiet room", area="Harbourside"):
    return {
        "id": id, "name": name, "host_id": host, "host_name": "Host", "neighbourhood_group": area,
        "neighbourhood": "Old Quay", "latitude": lat, "longitude": lon, "room_type": room, "price": price,
        "minimum_nights": nights, "number_of_reviews": reviews, "last_review": last, "reviews_per_month": rate,
        "calculated_host_listings_count": 1, "availability_365": avail, "file_name": file_name, "file_time": file_time,
    }


def _text(v):
    if v is None:
        return ""
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%dT%H:%M:%S.%f")
    if isinstance(v, float) and v != v:
        return "NaN"
    return str(v)


def land(folder: str, name: str, rows: list[dict], order: int) -> str:
    """Write one landing CSV file; its modification time sets its place in the arrival order."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        w.writerow(COLUMNS)
        for r in rows:
            w.writerow([_text(r[c]) for c in COLUMNS])
    t = 1_700_000_000 + order
    os.utime(path, (t, t))
    return path


def at(day: int) -> dt.datetime:
    return dt.datetime(2023, 1, day, 12, 0, 0, 123456)
