"""Jobs share staged intermediates only while their inputs are unchanged."""

from salesrecon.plans import jobs
from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder
from salesrecon.sources.tables import INPUT_TABLES, input_version, read_table


def test_same_inputs_share_a_pipeline_and_new_files_do_not(spark, data_dir):
    source = str(data_dir / "sf0.001")
    assert jobs._pipe(spark, source) is jobs._pipe(spark, source)
    copy = new_run(f"{shared_folder(spark)}/tests/inputs")
    for name in INPUT_TABLES:
        read_table(spark, source, name).write.parquet(f"{copy}/{name}.parquet")
    first = jobs._pipe(spark, copy)
    version = input_version(spark, copy)
    read_table(spark, source, "drop_files").limit(1).write.mode("append").parquet(
        f"{copy}/drop_files.parquet")
    assert input_version(spark, copy) != version
    assert jobs._pipe(spark, copy) is not first
