from clickloom.models import growing
from clickloom.models.tuning import FeatureRows
from clickloom.session import BRANCH_ROWS
from tests.helpers import assert_rows_equal, rows_of, create_session_with_conf


def test_partitions_per_level_depend_on_binned_size_not_input_splits(
    spark, monkeypatch
):
    def grow_nodes(session):
        df = session.range(0, 600, 1, 12).selectExpr(
            "double(id % 7 > 2 AND id % 5 > 0) AS label",
            "array(double(id % 7), id % 5) AS features",
        )
        return growing.grow_tree(
            df.select("label", *FeatureRows.columns(df)), 600, 2, "gini", 3, 10
        ).drop("branch")

    def spy_split_level(binned_df, *args):
        partition_counts.append(binned_df.rdd.getNumPartitions())
        return original_split_level(binned_df, *args)

    single_task_nodes = rows_of(grow_nodes(spark))
    partition_counts = []
    original_split_level = growing._split_level
    monkeypatch.setattr(growing, "_split_level", spy_split_level)
    assert_rows_equal(
        grow_nodes(create_session_with_conf(spark, {BRANCH_ROWS.key: 300})),
        single_task_nodes,
    )
    assert partition_counts == [1, 1]
