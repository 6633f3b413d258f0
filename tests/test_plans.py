"""Physical plan shape: one JSON parse, no Python rows, pruned scans, partial aggregation."""

from __future__ import annotations

from feedmill.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_report_parses_once_and_stays_in_the_jvm(spark, sf001):
    plan = plan_text(reports.influential_users(spark, sf001))
    assert plan.count("from_json(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_word_count_combines_map_side(spark, sf001):
    plan = plan_text(reports.word_count(spark, sf001))
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_global_top_k_limits_before_the_single_partition_window(spark, sf001):
    df = reports.top_words(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_order_totals_read_two_columns(spark, sf001):
    plan = plan_text(reports.item_quantity(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan or "ReadSchema: struct<line:string>" in plan


def test_file_statistics_count_words_without_cutting_lines_again(spark, sf001):
    plan = plan_text(reports.words_per_file(spark, sf001))
    above = plan[: plan.index("Generate explode")]
    assert "regexp" not in above.lower() and "rlike" not in above.lower()


def test_reports_scan_their_table_once(spark, sf001):
    for name in ("deleted_statuses", "influential_users_distinct", "duplicate_deliveries", "words_per_file"):
        assert plan_text(getattr(reports, name)(spark, sf001)).count("FileScan parquet") == 1, name
