"""Results whose row order is part of their meaning come back in that order."""

from quarry.plans import listing_etl, listings, transactions


def test_null_counts_largest_first(spark, sf001):
    rows = listings.listing_null_counts(spark, sf001).collect()
    assert len(rows) == 18
    keys = [(-r.missing_count, r.column_name) for r in rows]
    assert keys == sorted(keys)


def test_transactions_per_user_most_active_first(spark, sf001):
    rows = transactions.transactions_per_user(spark, sf001).collect()
    keys = [(-r.transaction_count, r.user_id) for r in rows]
    assert keys == sorted(keys)


def test_segment_ranking_order(spark, sf001):
    rows = listings.segment_ranking(spark, sf001).collect()
    keys = [(-r.mean_price, r.mean_number_of_reviews) for r in rows]
    assert rows and keys == sorted(keys)


def test_reports_are_single_sorted_files(spark, sf001, scratch):
    import glob

    per_area = listing_etl.listings_per_area(spark, sf001, out_dir=f"{scratch}/per_area").collect()
    keys = [(-r.listing_count, r.neighbourhood_group is not None, r.neighbourhood_group or "") for r in per_area]
    assert keys == sorted(keys)
    assert len(glob.glob(f"{scratch}/per_area/part-*.parquet")) == 1
    top = listing_etl.top_priced_listings(spark, sf001, out_dir=f"{scratch}/top").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) == 10
    assert [r.price for r in top] == sorted((r.price for r in top), reverse=True)


def test_command_line_lists_jobs():
    from quarry.__main__ import jobs

    found = jobs()
    assert {"segment_ranking", "listing_batch_load", "matrix_totals", "resent_listing_files"} <= set(found)
