"""Plan shape: filters reach the scan, no Python in the hot path, no cartesian products."""

from hammerprice.plans import analysis, ingest, quality

from .conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_history_age_filter_reaches_the_scan(spark):
    df = analysis.listing_history(spark, data_root("sf0.001"))
    pushed = [line for line in _formatted(df).splitlines() if line.startswith("PushedFilters")]
    assert any("LessThan(first_seen," in line for line in pushed)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_history_reads_only_needed_columns(spark):
    plan = _plan(analysis.times_seen(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<auction_id:bigint,snapshot_ts:timestamp>" in plan


def test_entry_validity_reaches_the_scan(spark):
    plan = _formatted(ingest.live_listings(spark, data_root("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(buyout)" in line and "In(time_left" in line for line in pushed)


def test_no_query_uses_a_cartesian_product(spark):
    root = data_root("sf0.001")
    for job in [analysis.training_set, analysis.describe_listings, quality.poll_gaps, quality.late_documents,
                quality.duplicate_documents, ingest.underpriced_listings]:
        plan = _plan(job(spark, root))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_median_queries_never_gather_into_one_partition(spark):
    root = data_root("sf0.001")
    for job in [analysis.listing_history, analysis.historical_price, analysis.hourly_competitor_prices,
                analysis.training_set, analysis.describe_listings, ingest.live_competitor_prices]:
        plan = _formatted(job(spark, root))
        assert "SinglePartition" not in plan, job.__name__


def test_live_market_skips_older_polls(spark):
    plan = _formatted(ingest.live_listings(spark, data_root("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 1 and "GreaterThanOrEqual(snapshot_ts," in pushed[0]


def test_training_rows_read_the_listings_once(spark):
    plan = _formatted(analysis.training_set(spark, data_root("sf0.001")))
    assert "auctions.parquet" not in plan and "labelled-listings" in plan
