from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import get_query_plan
from tests.llm.corpus import generate_text
from tickloom.llm.frames import ensure_parallelism

TEXTS = [generate_text(Random(seed), 100) for seed in range(400)]


@pytest.mark.parametrize(
    "n_files, rows_per_group, is_dealt",
    [(1, 400, True), (1, 10, False), (8, 400, False)],
)
def test_repartitions_only_scans_with_few_row_groups(
    spark, tmp_path, n_files, rows_per_group, is_dealt
):
    for file_index in range(n_files):
        pq.write_table(
            pa.table({"text": TEXTS}),
            tmp_path / f"{file_index}.parquet",
            row_group_size=rows_per_group,
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    docs = ensure_parallelism(session.read.parquet(str(tmp_path)))
    texts, partition_ids = zip(*docs.select("text", spark_partition_id()).collect())
    assert ("Exchange" in get_query_plan(docs)) == is_dealt
    assert (
        sorted(texts) == sorted(TEXTS * n_files)
        and len(set(partition_ids)) >= spark.sparkContext.defaultParallelism
    )
