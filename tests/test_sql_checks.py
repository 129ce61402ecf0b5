import pytest

from tablegate.operators.sql_checks import SqlCheck, run_checks
from tablegate.operators.verdicts import VerdictError
from tests.helpers import make_df, collect_sorted_rows


def test_each_check_is_evaluated_independently_on_its_first_row(spark):
    checks = [
        SqlCheck("a_broken", "SELECT no_such_column FROM sales"),
        SqlCheck("b_band", "SELECT 90, 110, 111, NULL", expected=100, tolerance=0.1),
        SqlCheck(
            "c_first",
            "WITH named AS (TABLE sales) SELECT shop FROM named ORDER BY n DESC;",
            expected="{b}",
        ),
        SqlCheck("d_empty", "SELECT n, n FROM sales WHERE shop = '{}' -- none"),
        SqlCheck("e_truthy", "SELECT '0', true, min(n) FROM sales"),
    ]
    tables = {
        "sales": make_df(spark, "shop string, n int", ("a", -1), ("{b}", 5), ("c", 2))
    }
    assert collect_sorted_rows(run_checks(spark, checks, tables)) == [
        ("a_broken", 1, None, None, False, "error"),
        ("b_band", 1, 90.0, None, True, "error"),
        ("b_band", 2, 110.0, None, True, "error"),
        ("b_band", 3, 111.0, None, False, "error"),
        ("b_band", 4, None, None, False, "error"),
        ("c_first", 1, None, "{b}", True, "success"),
        ("d_empty", 1, None, None, False, "error"),
        ("e_truthy", 1, None, "0", True, "success"),
        ("e_truthy", 2, None, None, True, "success"),
        ("e_truthy", 3, -1.0, None, True, "success"),
    ]


def test_strict_mode_raises_on_error_verdict(spark):
    assert (
        run_checks(spark, [SqlCheck("one", "SELECT 1")], {}, strict=True).count() == 1
    )
    with pytest.raises(VerdictError):
        run_checks(spark, [SqlCheck("zero", "SELECT 0")], {}, strict=True)
