from helpers import assert_same_rows
from seasonvault.plans.history import HISTORY_LOAD_SQL, history_load


def test_history_lands_whole_and_again(spark, landing, lake):
    for _ in range(2):
        assert_same_rows(history_load(spark, landing, lake=lake), landing, HISTORY_LOAD_SQL)
