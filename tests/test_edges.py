"""Empty inputs and zero sizes."""

from larder.operators import cleaning, clustering
from larder.operators.sampling import head_rows, sample_exact
from larder.sources.catalog import with_file_position


def test_zero_head_and_zero_sample(spark, scratch):
    spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string").write.parquet(f"{scratch}/t")
    df = with_file_position(spark.read.parquet(f"{scratch}/t"))
    assert head_rows(df, 0).count() == 0
    assert head_rows(df, 0).columns == ["row_position", "k", "v"]
    assert sample_exact(spark.range(5), 0, 1, ["id"]).count() == 0


def test_lloyd_on_no_points_keeps_the_start(spark):
    empty = spark.createDataFrame([], "scaled_features array<double>")
    centres, sizes, iterations = clustering.lloyd_kmeans(empty, [[0.0, 0.0], [1.0, 1.0]])
    assert centres == [[0.0, 0.0], [1.0, 1.0]] and sizes == [0, 0] and iterations == 1


def test_sparse_pruning_of_an_empty_table_keeps_nothing(spark):
    empty = spark.createDataFrame([], "a double, b string")
    assert cleaning.drop_sparse_columns(empty).columns == []
    assert cleaning.drop_incomplete_rows(empty).count() == 0


def test_cleaning_when_every_column_is_sparse(spark):
    from larder.plans.subset import clean_columns

    df = spark.createDataFrame(
        [(None, None, None), ("1", None, None), (None, "x", 2.0)], "code string, product_name string, a double"
    )
    clean, kept = clean_columns(df)
    assert kept == [] and clean.count() == 3 and clean.columns == []
